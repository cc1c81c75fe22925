"""Tests for user-supplied stages, estimators and regressors against hand-computed or NumPy reference results."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression

from tabspark.ml.branches import (
    ListToVector,
    Branch,
    FeatureUnion,
    FeatureUnionModel,
    RandomRotation,
    Standardiser,
)
from tabspark.ml.chain import Chain, ChainModel
from tabspark.ml.encoding import AutoFeatureAssembler
from tabspark.ml.imputation.custom import CustomImputer, CustomImputerModel
from tabspark.plans import passenger_features
from tests import brute_force
from tests.helpers import collect_column_by_id, make_feature_df, collect_rows
from tests.test_imputation import load_passenger_matrix


def least_squares(inputs, outputs, wanted):
    feature_means = inputs.mean(axis=0)
    return (
        outputs.mean()
        + (wanted - feature_means)
        @ np.linalg.lstsq(inputs - feature_means, outputs - outputs.mean())[0]
    )


def test_chain_ending_in_spark_ml_estimator_saves_and_loads(spark, tmp_path):
    df = spark.range(40).selectExpr(
        "id", "string(id % 2) AS kind", "3 * id + 10 * (id % 2) AS y"
    )
    steps = {
        "features": AutoFeatureAssembler(columns=["id", "kind"], threshold=0),
        "vector": ListToVector(),
    }
    Chain(steps=steps | {"model": LinearRegression(labelCol="y")}).fit(df).save(
        str(tmp_path / "model")
    )
    scored_df = ChainModel.load(str(tmp_path / "model")).transform(df)
    assert collect_column_by_id(scored_df, "prediction") == pytest.approx(
        collect_column_by_id(df, "y"), abs=1e-9
    )


def test_each_branch_receives_original_columns_and_names_its_features(spark, tmp_path):
    df = spark.range(1, 4).selectExpr(
        "id AS x", "7 AS flat", "double(NULL) AS absent", "'no' AS unlisted"
    )
    polynomial_stages = [
        VectorAssembler(inputCols=["x"], outputCol="v"),
        PolynomialExpansion(inputCol="v", outputCol="powers"),
    ]
    branches = {
        "scaled": Branch(
            ["x", "flat", "absent"], Standardiser(columns=["x", "flat", "absent"])
        ),
        "powers": Branch(["x"], Pipeline(stages=polynomial_stages), "powers"),
        "plain": Branch(["flat"]),
    }
    FeatureUnion(branches=branches).fit(df).save(str(tmp_path / "model"))
    model = FeatureUnionModel.load(str(tmp_path / "model"))
    assert model.feature_names == [
        "x",
        "flat",
        "absent",
        "powers_0",
        "powers_1",
        "flat",
    ]
    assert collect_rows(model.transform(df).filter("x = 3")) == [
        (3, 7, None, "no", [1, 0, 0, 3, 9, 7])
    ]


def test_imputer_stops_at_convergence_and_imputes_new_data_after_reload(
    spark, tmp_path
):
    train_df = make_feature_df(
        spark, np.array([[1, 10], [2, 20], [3, np.nan], [4, 40]])
    )
    CustomImputer(regressor=LinearRegression()).fit(train_df).save(
        str(tmp_path / "imputer")
    )
    model = CustomImputerModel.load(str(tmp_path / "imputer"))
    imputed_df = model.transform(
        make_feature_df(spark, np.array([[7, np.nan], [np.nan, 90], [5, 5]]))
    )
    assert collect_column_by_id(imputed_df, "features") == pytest.approx(
        np.array([[7, 70], [9, 90], [5, 5]])
    )
    assert model.options.changes == pytest.approx([30 - 70 / 3, 0], abs=1e-9)


def test_passenger_linear_imputation_matches_least_squares_and_tree_stays_in_range(
    spark, tiny_dir
):
    (train_ids, train), (test_ids, test) = load_passenger_matrix(
        tiny_dir, "train"
    ), load_passenger_matrix(tiny_dir, "test")
    matrix = np.vstack([train, test])[:, :7]
    keys = [("train", key) for key in train_ids] + [("test", key) for key in test_ids]
    feature_names = [
        "age",
        "pclass",
        "sib_sp",
        "parch",
        "fare",
        "sex_code",
        "embarked_code",
    ]
    imputed, _ = brute_force.iterative_impute(matrix, len(train), least_squares, 2, 0)
    expected = {
        (*keys[row], feature_names[column]): imputed[row, column]
        for row, column in np.argwhere(np.isnan(matrix))
    }
    actual = collect_rows(
        passenger_features.passenger_custom_impute(
            spark, tiny_dir, max_rounds=2, tolerance=0
        )
    )
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected)
    train_values = dict(zip(feature_names, train.T))
    assert all(
        np.nanmin(train_values[name]) <= tree_value <= np.nanmax(train_values[name])
        for _, _, name, _, tree_value in actual
    )


def test_rotation_gives_fast_convergence_despite_rare_indicators(spark):
    rng = np.random.default_rng(0)
    categories = np.repeat(np.arange(14), 2 ** np.arange(14))
    x = np.column_stack([rng.normal(size=len(categories)), np.eye(14)[categories]])
    y = (x[:, 0] + categories % 2 + rng.normal(size=len(x)) > 0).astype(float)
    params = {"regParam": 0.01, "standardization": False, "tol": 1e-12, "maxIter": 60}
    estimator = LogisticRegression(featuresCol="rotated", labelCol="y", **params)
    chain_model = Chain(steps={"rotation": RandomRotation(), "model": estimator}).fit(
        make_feature_df(spark, x, y)
    )
    weights = (
        chain_model["rotation"].options.axes
        @ chain_model["model"].coefficients.toArray()
    )
    residuals = 1 / (1 + np.exp(-chain_model["model"].intercept - x @ weights)) - y
    assert [
        residuals.mean(),
        *(x.T @ residuals / len(x) + 0.01 * weights),
    ] == pytest.approx([0] * 16, abs=1e-6)


def test_imputer_deduplicates_training_rows_and_weights_them_by_count(spark):
    matrix = np.repeat(
        [[1, 10], [2, 25], [3, np.nan], [4, 37], [np.nan, 20], [9, 11]],
        [50, 7, 20, 3, 9, 1],
        axis=0,
    )
    df = make_feature_df(spark, matrix)
    model = CustomImputer(
        regressor=LinearRegression(), max_rounds=2, tolerance=0, merge_equal_rows=True
    ).fit(df)
    expected, _ = brute_force.iterative_impute(matrix, len(matrix), least_squares, 2, 0)
    assert collect_column_by_id(model.transform(df), "features") == pytest.approx(
        expected
    )
    assert [regressor.summary.numInstances for _, regressor in model.options.steps] == [
        5
    ] * 4
