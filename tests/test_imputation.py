import shutil

import numpy as np
import pytest
from pyspark.sql.functions import col, transform
from tabspark.ml.imputation.summary import (
    ORIGINAL_FEATURES,
    validate_only_missing_changed,
)
from tabspark.operators.checks import DataValidationError
from tabspark.plans import passenger_features
from tabspark.plans.passenger_features_sql import PASSENGER_FEATURE_MATRIX
from tabspark.sources.outputs import read_report
from tests import brute_force
from tests.helpers import make_feature_df, collect_rows, run_sql

N_TRAIN = 300


@pytest.fixture(scope="module")
def truth():
    """Return a matrix of three correlated numeric features and two indicators that sum to 1."""
    rng = np.random.default_rng(4)
    base = rng.normal(50, 10, 400)
    flag = rng.integers(0, 2, 400)
    correlated = [
        2 * base + 9 * flag + rng.normal(0, 2, 400),
        base - 5 * flag + rng.normal(0, 3, 400),
    ]
    return np.column_stack([base, *correlated, flag, 1 - flag])


@pytest.fixture(scope="module")
def gappy(truth):
    """Return a copy of `truth` with missing values. The third column has none in the training rows."""
    matrix = truth.copy()
    matrix[np.random.default_rng(5).random(matrix.shape) < [0.3, 0.15, 0, 0, 0]] = (
        np.nan
    )
    matrix[N_TRAIN::3, 2] = np.nan
    return matrix


def fit(spark, imputer, matrix):
    df = make_feature_df(spark, matrix)
    return imputer.fit(df.filter(col("id") < N_TRAIN)), df


def save_and_reload(model, directory):
    model.save(str(directory / "imputer"))
    return type(model).load(str(directory / "imputer"))


def test_validation_detects_changed_values_changed_ids_and_dropped_rows(spark, gappy):
    df = make_feature_df(spark, gappy).withColumn(ORIGINAL_FEATURES, col("features"))
    perturbed_df = df.withColumn("features", transform("features", lambda x: x + 1e-9))
    for modified_df in (
        perturbed_df,
        df.withColumn("id", col("id") + 1),
        df.filter("id > 0"),
    ):
        with pytest.raises(DataValidationError, match="more than gaps"):
            validate_only_missing_changed(df, modified_df, ["id"])


def load_passenger_matrix(data_dir, origin):
    query = f"FROM ({PASSENGER_FEATURE_MATRIX}) WHERE origin = '{origin}' ORDER BY passenger_id"
    rows = collect_rows(run_sql(data_dir, query))
    return np.array([row[1] for row in rows]), np.array(
        [[*row[2:-1], *row[-1]] for row in rows], float
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_passenger_knn_imputation_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    (ids, train), (_, test) = load_passenger_matrix(
        data_dir, "train"
    ), load_passenger_matrix(data_dir, "test")
    clean_train, clean_test = (
        np.where(np.isinf(matrix), np.nan, matrix) for matrix in (train, test)
    )
    expected = np.where(
        np.isnan(test), brute_force.knn_impute(clean_train, ids, clean_test, 5), test
    )
    imputed = np.array(
        sorted(collect_rows(passenger_features.passenger_knn_impute(spark, data_dir))),
        float,
    )
    assert imputed[:, 1:] == pytest.approx(expected[:, :7])


def test_imputed_passenger_ages_are_close_to_least_squares(spark, small_dir, tmp_path):
    result_df = passenger_features.passenger_iterative_impute(
        spark, small_dir, tmp_path
    ).filter("origin = 'train'")
    imputed = np.array([row[2:] for row in sorted(collect_rows(result_df))], float)
    _, train = load_passenger_matrix(small_dir, "train")
    n_missing = np.isnan(train).sum(axis=1)
    assert np.isfinite(imputed).all()
    assert (imputed[:, -1] == n_missing).all()

    complete_rows = train[n_missing == 0]
    weights = np.linalg.lstsq(complete_rows[:, 1:], complete_rows[:, 0])[0]
    only_age_missing = (
        np.isnan(train[:, 0])
        & (n_missing == 1)
        & (train[:, 7:] @ complete_rows[:, 7:].sum(axis=0) >= 100)
    )
    assert (
        np.abs(
            imputed[only_age_missing, 0] - train[only_age_missing, 1:] @ weights
        ).max()
        < 0.5
    )
    report = read_report(spark, str(tmp_path))
    assert report["rounds_run"] == len(report["largest_changes"]) < 10
