import math

import numpy as np
import pytest

from tabspark.operators import splits
from tabspark.plans import validation
from tabspark.sources.tables import HOUSES
from tests.helpers import get_physical_plan, collect_rows


def collect_held_out_ids(df):
    return {key for (key,) in collect_rows(df.where("held_out").select("id"))}


@pytest.mark.parametrize(
    ("n", "share", "expected"),
    [(891, 0.2, 179), (100, 0.07, 7), (1, 0.2, 1), (0, 0.2, 0)],
)
def test_holdouts_have_exact_sizes(spark, n, share, expected):
    assert (
        len(
            collect_held_out_ids(
                splits.exact_holdout(spark.range(n), "id", share, seed=3)
            )
        )
        == expected
    )
    assert collect_held_out_ids(
        splits.tail_holdout(spark.range(n), "id", share)
    ) == set(range(n - expected, n))


@pytest.mark.parametrize("top_k_rows", [10_000, 1], ids=["one look", "several looks"])
def test_holdout_is_exact_when_cutoff_falls_inside_hash_range(
    spark, monkeypatch, top_k_rows
):
    monkeypatch.setattr(splits, "TOP_K_ROWS", top_k_rows)
    assert (
        splits.exact_holdout(spark.range(2_000_003), "id", 0.2, seed=0)
        .where("held_out")
        .count()
        == 400_001
    )


def test_holdout_depends_on_seed_not_partitioning(spark):
    df = spark.range(500)
    held_out_ids = collect_held_out_ids(splits.exact_holdout(df, "id", 0.2, seed=1))
    assert held_out_ids == collect_held_out_ids(
        splits.exact_holdout(df.repartition(7), "id", 0.2, seed=1)
    )
    assert held_out_ids != collect_held_out_ids(
        splits.exact_holdout(df, "id", 0.2, seed=2)
    )


def test_stable_holdout_preserves_assignments_when_rows_are_added(spark):
    ids_before, ids_after = (
        collect_held_out_ids(splits.stable_holdout(spark.range(n), "id", 0.2, seed=1))
        for n in (1000, 5000)
    )
    assert ids_before == {key for key in ids_after if key < 1000}


@pytest.mark.parametrize(
    ("n", "expected"), [(10, [0, 0, 0, 1, 1, 1, 2, 2, 3, 3]), (2, [0, 1]), (0, [])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, n, expected):
    folds_df = splits.assign_contiguous_folds(
        spark.range(-50, -50 + 13 * n, 13), "id", 4
    )
    assert [fold for _, fold in sorted(collect_rows(folds_df))] == expected
    assert "Exchange" not in get_physical_plan(folds_df)


def test_house_holdout_is_not_biased_by_id_or_price(spark, small_dir, tmp_path):
    houses_pdf = validation.house_holdout_split(spark, small_dir, tmp_path).toPandas()
    assert houses_pdf["held_out"].sum() == math.ceil(len(houses_pdf) / 5)
    for column in ("house_id", "sale_price"):
        quartiles = np.array_split(
            houses_pdf.sort_values(column)["held_out"].to_numpy(), 4
        )
        assert all(0.14 < quartile.mean() < 0.26 for quartile in quartiles)
    validation_df = spark.read.parquet(str(tmp_path / "valid"))
    assert validation_df.count() == houses_pdf["held_out"].sum()
    assert set(HOUSES.schema.names) <= set(validation_df.columns)


def test_passenger_holdout_is_about_20_percent_of_each_subset(spark, small_dir):
    passengers_pdf = (
        validation.approx_holdout_split(spark, small_dir)
        .orderBy("passenger_id")
        .toPandas()
    )
    is_held_out = passengers_pdf["held_out"].to_numpy()
    is_odd = passengers_pdf["passenger_id"].to_numpy() % 2 == 1
    for subset in (
        is_held_out,
        is_held_out[is_odd],
        is_held_out[~is_odd],
        *np.array_split(is_held_out, 4),
    ):
        assert abs(subset.sum() - 0.2 * len(subset)) <= 2 * math.sqrt(len(subset)) + 1
