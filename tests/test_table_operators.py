"""Test column, profiling, validation, metric and distribution operators against hand-computed results."""

import math

import pytest
from pyspark.sql.functions import col

from tabspark.operators import checks, columns, distributions, metrics, profiles
from tabspark.operators.checks import DataValidationError
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture
def people(spark):
    rows = [
        (1, "S", 10.0, True),
        (2, None, math.nan, False),
        (3, "Q", None, None),
        (4, "S", 30.0, True),
    ]
    return spark.createDataFrame(
        rows, "id int, port string, fare double, `is.new` boolean"
    )


def numbers(spark, values):
    return spark.createDataFrame(
        [("all", float(value)) for value in values], "team string, x double"
    )


def test_selects_columns_by_type(people):
    assert columns.text_columns(people) == ["port"]
    assert columns.numeric_columns(people, exclude=["id"]) == ["fare"]


def test_drop_columns_raises_on_missing_column_unless_ignored(people):
    assert columns.drop_columns(
        people, ["is.new", "typo"], ignore_absent=True
    ).columns == ["id", "port", "fare"]
    with pytest.raises(DataValidationError, match="typo"):
        columns.drop_columns(people, ["typo"])


def test_splits_labelled_rows_into_features_and_labels(people):
    features_df, labels_df = columns.split_label(
        columns.drop_unlabelled(people, "fare"), "id", "fare"
    )
    assert features_df.columns == ["id", "port", "is.new"]
    assert collect_rows(labels_df) == [(1, 10.0), (4, 30.0)]


def test_missing_counts_cover_every_column_even_for_empty_input(people):
    assert profiles.complete_columns(people, people.columns) == ["id"]
    assert collect_rows(profiles.missing_counts(people, ["fare", "is.new"])) == [
        ("fare", 4, 2),
        ("is.new", 4, 1),
    ]
    assert collect_rows(profiles.missing_counts(people.limit(0), ["fare"])) == [
        ("fare", 0, 0)
    ]
    assert collect_rows(profiles.distinct_counts(people.limit(0), ["port"])) == [
        ("port", 0, 0)
    ]


@pytest.mark.parametrize(
    "keys",
    [[1, 2, 3], [1, 2, 3, 4, 4], [1, 2, 3, 5]],
    ids=["lost", "doubled", "swapped"],
)
def test_require_same_keys_raises_on_mismatch(spark, people, keys):
    with pytest.raises(DataValidationError, match="wrong keys"):
        checks.require_same_keys(
            spark.createDataFrame([(key,) for key in keys], "id int"),
            people,
            ["id"],
            "it",
        )


def test_metrics(spark):
    predictions_df = spark.createDataFrame([(1, 1), (2, 2), (3, 4)], "y int, p int")
    metric_exprs = [
        metric("y", "p")
        for metric in (metrics.mean_absolute_error, metrics.r_squared, metrics.accuracy)
    ]
    assert tuple(predictions_df.agg(*metric_exprs).first()) == pytest.approx(
        (1 / 3, 0.5, 2 / 3)
    )
    assert predictions_df.filter("y = 3").agg(metric_exprs[1]).first()[0] is None


def test_last_unit_bin_includes_upper_bound(spark):
    bins_df = numbers(spark, [0, 1, 9.5, 10, 11, 12]).select(
        distributions.unit_bin(col("x"), 1, 11)
    )
    assert [bin_id for (bin_id,) in collect_rows(bins_df)] == [None, 1, 9, 10, 10, None]


def test_box_plot_whiskers_end_at_extreme_values_within_iqr_fences(spark):
    df = numbers(spark, [1, 2, 3, 4, 100, math.nan, math.inf])
    assert_same_rows(
        collect_rows(distributions.box_statistics(df, "x", ["team"])),
        [("all", 5, 2, 3, 4, 1, 4, 1)],
    )
    assert collect_rows(distributions.find_outliers(df, "x", ["team"])) == [
        ("all", 100.0, "high")
    ]


def test_density_curve_integrates_to_one_and_requires_two_distinct_values(spark):
    curve = (
        distributions.density_curve(numbers(spark, [0, 0, 1, 3, 8]), "x")
        .orderBy("point_no")
        .collect()
    )
    assert sum(row.density for row in curve) * (
        curve[1].point - curve[0].point
    ) == pytest.approx(1, abs=0.002)
    assert distributions.density_curve(numbers(spark, [5, 5]), "x").isEmpty()
