"""Tests comparing sparse feature vectors with dense arrays and SQL, and wide logistic regression with Newton's method."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from tabspark.ml import vocabulary
from tabspark.ml.branches import Branch, FeatureUnion, FeatureUnionModel, Standardiser
from tabspark.ml.chain import Chain
from tabspark.ml.encoding import (
    NUMERIC,
    ONE_HOT,
    ORDINAL,
    AutoFeatureAssembler,
    FeatureAssembler,
)
from tabspark.ml.wide_logistic import WideLogisticRegression
from tabspark.operators.checks import DataValidationError
from tabspark.operators.metrics import accuracy
from tests.helpers import (
    collect_column_by_id,
    make_feature_df,
    get_physical_plan,
    collect_rows,
)


def collect_feature_matrix(df):
    return np.array([row.features.toArray() for row in df.orderBy("id").collect()])


def test_sparse_features_match_dense_features(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "LISTED_VALUES", 5)
    df = (
        spark.range(40)
        .selectExpr(
            "id",
            "nullif(id % 4, 3) / 2 AS x",
            "string(nullif(id % 25, 1)) AS many",
            "string(id DIV 15) AS few",
        )
        .selectExpr("*", "few AS code")
    )
    layout = {"many": ONE_HOT, "x": NUMERIC, "code": ORDINAL, "few": ONE_HOT}
    dense_model, sparse_model = (
        FeatureAssembler(layout=layout, sparse=is_sparse).fit(df.filter("id < 20"))
        for is_sparse in (False, True)
    )
    np.testing.assert_array_equal(
        collect_feature_matrix(sparse_model.transform(df)),
        collect_column_by_id(dense_model.transform(df), "features"),
    )
    assert sorted(collect_rows(sparse_model.name_table(spark))) == list(
        enumerate(dense_model.feature_names)
    )
    assert "Python" not in get_physical_plan(sparse_model.transform(df))


def test_high_cardinality_feature_union_works_with_spark_ml_estimator(spark, tmp_path):
    df = spark.range(200_000).selectExpr(
        "id", "lpad(string(id), 6, '0') AS tag", "int(hash(id) > 0) AS y"
    )
    tag_encoder = Chain(
        steps={
            "indicators": AutoFeatureAssembler(
                columns=["tag"], threshold=10**9, sparse=True
            )
        }
    )
    branches = {
        "size": Branch(["id"], Standardiser(columns=["id"])),
        "tags": Branch(["tag"], tag_encoder),
    }
    FeatureUnion(branches=branches, sparse=True).fit(df).save(
        str(tmp_path / "features")
    )
    union_model = FeatureUnionModel.load(str(tmp_path / "features"))
    encoded_df = union_model.transform(df).checkpoint()
    last_vector = encoded_df.filter("id = 199999").first().features
    assert (last_vector.size, list(last_vector.indices)) == (
        union_model.width,
        [0, 200_000],
    )
    assert last_vector.values == pytest.approx([3**0.5, 1], abs=1e-4)

    model = LogisticRegression(labelCol="y", maxIter=5).fit(encoded_df)
    assert model.transform(encoded_df).agg(accuracy("y", "prediction")).first()[0] == 1
    names_df = union_model.name_table(spark).filter("feature_no % 100000 = 0")
    assert sorted(collect_rows(names_df)) == [
        (0, "id"),
        (10**5, "tag_099999"),
        (2 * 10**5, "tag_199999"),
    ]
    with pytest.raises(DataValidationError, match="table of names"):
        list(union_model.feature_names)


def test_wide_logistic_regression_converges_on_unscaled_features(spark):
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(0, 30, 400), np.arange(400) < 6])
    y = ((x[:, 1] > 0) | (rng.random(400) < 0.02)) & (np.arange(400) > 0)
    model = (
        WideLogisticRegression(label="y", penalty=0.01)
        .fit(make_feature_df(spark, x, y.astype(float)))
        .options
    )
    weights = np.array([weight for _, weight in sorted(collect_rows(model.weights))])
    residuals = 1 / (1 + np.exp(-model.intercept - x @ weights)) - y
    assert [residuals.sum(), *(x.T @ residuals + 0.01 * weights)] == pytest.approx(
        [0, 0, 0], abs=1e-8
    )


@pytest.mark.parametrize("outcome", [0.0, 1.0])
def test_wide_logistic_regression_handles_single_class_training_data(spark, outcome):
    df = make_feature_df(spark, np.eye(3), np.full(3, outcome))
    predictions = WideLogisticRegression(label="y").fit(df).transform(df).collect()
    assert [(row.probability[1], row.prediction) for row in predictions] == [
        (outcome, outcome)
    ] * 3
