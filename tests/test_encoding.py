"""Tests for encoders, simple imputation, and chaining, copying and saving stages."""

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from tabspark.ml import encoding, vocabulary
from tabspark.ml.chain import Chain, ChainModel
from tabspark.ml.encoding import (
    AutoFeatureAssembler,
    FeatureModel,
    SparseOneHotEncoder,
    OrdinalEncoder,
)
from tabspark.ml.imputation.simple import StatisticImputer
from tabspark.ml.names import SurnameExtractor, FamilyGrouper
from tabspark.operators import joins
from tabspark.operators.checks import DataValidationError
from tabspark.plans import house_features, house_features_sql, passenger_features
from tabspark.sources.outputs import read_report
from tabspark.sources.tables import HOUSES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)


def letters(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "`a.b` string")


def test_ordinal_codes_follow_sort_order_not_frequency(spark):
    test_df = letters(spark, "a", "b", "z", None)
    without_null_df = letters(spark, "b", "b", "a")
    with_null_df = letters(spark, "b", None, "a")
    encoder = OrdinalEncoder(columns=["a.b"])
    assert collect_rows(encoder.fit(without_null_df).transform(test_df)) == [
        (0,),
        (1,),
        (-1,),
        (-1,),
    ]
    assert collect_rows(encoder.fit(with_null_df).transform(test_df)) == [
        (0,),
        (1,),
        (-1,),
        (None,),
    ]


def test_strict_encoder_error_includes_unseen_value(spark):
    model = OrdinalEncoder(columns=["a.b"], on_unseen=encoding.FAIL).fit(
        letters(spark, "a")
    )
    assert collect_rows(model.transform(letters(spark, "a"))) == [(0,)]
    with pytest.raises(PySparkException, match="never saw this value of a.b: z"):
        model.transform(letters(spark, "z")).collect()


@pytest.mark.parametrize("listed_values", [500, 1], ids=["listed", "in a table"])
def test_unseen_values_set_no_indicator(spark, monkeypatch, listed_values):
    monkeypatch.setattr(vocabulary, "LISTED_VALUES", listed_values)
    model = SparseOneHotEncoder(columns=["a.b"]).fit(letters(spark, "b", "a"))
    assert [feature.name for feature in model.features] == ["a.b_a", "a.b_b"]
    assert collect_rows(model.transform(letters(spark, "b", "z", None))) == [
        ("b", [1]),
        ("z", []),
        (None, []),
    ]


def test_columns_are_encoded_by_type_and_cardinality(spark):
    schema = "few string, many string, x float, flag boolean, empty int"
    train_df = spark.createDataFrame(
        [
            ("p", "a", 1.0, True, None),
            ("q", "b", 2.0, True, None),
            (None, "c", None, True, None),
        ],
        schema,
    )
    model = AutoFeatureAssembler(columns=train_df.columns, threshold=3).fit(train_df)
    assert model.feature_names == ["x", "many", "few_p", "few_q", "few_nan"]
    encoded_df = model.transform(
        spark.createDataFrame([("new", None, float("nan"), None, 4)], schema)
    )
    assert encoded_df.first().features == [1.5, -1, 0, 0, 0]
    assert "Exchange" not in get_physical_plan(encoded_df)


@pytest.mark.parametrize(
    ("strategy", "fill"),
    [("median", 5.0), ("mean", 8.0), ("most_frequent", 1), ("constant", 0)],
)
def test_imputation_strategies(spark, strategy, fill):
    train_df = spark.createDataFrame(
        [(value,) for value in (1, 1, 5, 5, 28, None)], "x long"
    )
    model = StatisticImputer(columns=["x"], strategy=strategy, count_column="n").fit(
        train_df
    )
    assert collect_rows(model.transform(train_df))[-2:] == [(28, 0), (fill, 1)]


def test_large_vocabularies_produce_same_features_with_salted_join(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(vocabulary, "LISTED_VALUES", 16)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    features_df = house_features.house_feature_matrix(spark, awkward_dir, tmp_path)
    assert "SortMergeJoin" in get_physical_plan(features_df)
    assert_matches_sql(
        features_df, awkward_dir, house_features_sql.HOUSE_FEATURE_MATRIX
    )

    report = read_report(spark, str(tmp_path))
    loaded_model = FeatureModel.load(report["encoder"])
    assert loaded_model.feature_names == report["feature_names"]
    query = f"SELECT house_id, features FROM ({house_features_sql.HOUSE_FEATURE_MATRIX}) WHERE origin = 'test'"
    encoded_df = loaded_model.transform(HOUSES.test(spark, awkward_dir))
    assert_matches_sql(encoded_df.select("house_id", "features"), awkward_dir, query)


def test_unseen_house_categories_are_quarantined_and_fail_the_job(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(DataValidationError, match="column_name.*category"):
        house_features.house_strict_encode(
            spark, awkward_dir, tmp_path, stop_on_unseen=True
        )
    unseen_df = spark.read.parquet(str(tmp_path / "quarantine")).selectExpr(
        "inline(unseen_values)"
    )
    assert "Unseen " in {category for _, category in collect_rows(unseen_df)}


def test_unseen_passenger_categories_are_reported(spark, awkward_dir, tmp_path):
    passenger_features.passenger_feature_matrix(spark, awkward_dir, tmp_path)
    unseen_df = spark.read.parquet(str(tmp_path / "unseen_values"))
    assert collect_rows(unseen_df.select("column_name", "category")) == [("sex", "Don")]


@pytest.fixture
def names(spark):
    return spark.createDataFrame(
        [("Roe, Al",), ("Roe, Bo",), ("Vel, Cy",)], "full_name string"
    )


def test_chain_with_mixed_stages_saves_and_loads(spark, names, tmp_path):
    uppercase = SQLTransformer(
        statement="SELECT *, upper(family) AS loud FROM __THIS__"
    )
    chain = Chain(
        steps={
            "inner": Chain(steps={"surname": SurnameExtractor()}),
            "family": FamilyGrouper(),
            "shout": uppercase,
        }
    )
    chain.fit(names).save(str(tmp_path / "model"))
    loaded_model = ChainModel.load(str(tmp_path / "model"))
    assert_same_rows(
        collect_rows(loaded_model["family"].options.counts), [("Roe", 2), ("Vel", 1)]
    )
    assert sorted(collect_rows(loaded_model.transform(names).select("loud"))) == [
        ("ROE",),
        ("ROE",),
        ("SINGLE",),
    ]
    with pytest.raises(FileExistsError):
        loaded_model.save(str(tmp_path / "model"))


def test_chain_row_count_check_detects_dropped_rows(names):
    row_filter = SQLTransformer(
        statement="SELECT * FROM __THIS__ WHERE surname = 'Roe'"
    )
    with pytest.raises(DataValidationError, match="step 'lossy' has 2 rows, not 3"):
        Chain(
            steps={"surname": SurnameExtractor(), "lossy": row_filter}, check_rows=True
        ).fit(names)


def test_stages_work_in_spark_ml_pipeline(names, tmp_path):
    Pipeline(stages=[SurnameExtractor(), OrdinalEncoder(columns=["surname"])]).fit(
        names
    ).save(str(tmp_path / "model"))
    assert collect_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(names).select("surname")
    ) == [(0,), (0,), (1,)]


def test_invalid_options_are_rejected():
    with pytest.raises(
        TypeError, match=r"unknown options \['colums'\], missing options \['columns'\]"
    ):
        OrdinalEncoder(colums=["a"])
