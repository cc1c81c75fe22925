import re

import numpy as np
import pytest
from tabspark.plans import passenger_features
from tabspark.plans.inputs_sql import ALL_PASSENGERS
from tests.helpers import collect_rows, run_sql


def make_points_with_ties(rng, n, missing_fraction):
    """Generate points with many ties, about a third of them identical, then set random values to NaN."""
    points = np.column_stack(
        [rng.exponential(30, n).round(1), rng.integers(0, 3, n), rng.integers(0, 2, n)]
    )
    points[rng.random(n) < 1 / 3] = [8.0, 1, 0]
    return np.where(rng.random(points.shape) < missing_fraction, np.nan, points)


def test_approx_knn_imputation_has_high_neighbour_recall(spark, small_dir):
    has_valid_features = "pclass + sib_sp + parch IS NOT NULL AND isfinite(fare)"
    passengers_pdf = run_sql(
        small_dir, f"FROM {ALL_PASSENGERS} WHERE {has_valid_features}"
    ).to_pandas()
    passengers_pdf = passengers_pdf.set_index(["origin", "passenger_id"]).sort_index()
    points_pdf = passengers_pdf[["pclass", "sib_sp", "parch", "fare"]].astype(float)
    donors_pdf = points_pdf[passengers_pdf["age"].notna()].loc["train"]

    imputed = collect_rows(passenger_features.approx_knn_impute(spark, small_dir))
    assert len(imputed) == passengers_pdf["age"].isna().sum()
    hits, ages = 0, passengers_pdf["age"].loc["train"]
    for origin, passenger_id, donor_ids, age in imputed:
        distances = np.linalg.norm(
            donors_pdf.to_numpy() - points_pdf.loc[origin, passenger_id].to_numpy(),
            axis=1,
        )
        neighbour_distances = distances[donors_pdf.index.get_indexer(donor_ids)]
        assert len(set(donor_ids)) == 5
        assert (np.diff(neighbour_distances) > -1e-9).all()
        assert age == pytest.approx(ages[donor_ids].mean())
        hits += (neighbour_distances <= np.sort(distances)[4] + 1e-9).sum()
    assert hits >= 0.97 * 5 * len(imputed)
