"""Jobs for inspecting how titles are extracted from passenger names and normalized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc

from tabspark.functions import titles
from tabspark.operators.frequencies import value_counts, values_by_first_appearance
from tabspark.operators.ranking import add_row_number
from tabspark.plans.inputs import load_train_and_test, is_training, train_test_order
from tabspark.sources.tables import PASSENGERS


def title_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every passenger's title with each of the three rules for comparison."""
    return load_train_and_test(spark, data_dir, PASSENGERS).select(
        "origin",
        "passenger_id",
        titles.extract_title_greedy("full_name").alias("title_greedy"),
        titles.title_word("full_name").alias("title_word"),
        titles.title_phrase("full_name").alias("title_phrase"),
    )


def raw_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw titles by frequency, alongside their normalized forms."""
    titles_df = load_train_and_test(spark, data_dir, PASSENGERS).select(
        titles.extract_title_greedy("full_name").alias("raw_title")
    )
    counts = value_counts(titles_df, "raw_title", "n_passengers")
    ranked = add_row_number(
        counts, [desc("n_passengers"), "raw_title"], "place", start=1
    )
    normalized_title = titles.normalize_eda_title(col("raw_title")).alias("title")
    return ranked.select("place", "raw_title", normalized_title, "n_passengers")


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each normalized title with its count, in order of first appearance."""
    title = titles.normalize_eda_title(titles.extract_title_greedy("full_name"))
    titles_df = load_train_and_test(spark, data_dir, PASSENGERS).withColumn(
        "title", title
    )
    return values_by_first_appearance(
        titles_df, "title", train_test_order(PASSENGERS), "n_passengers"
    )


def title_rare_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each test passenger's reporting title, normalizing variants and bucketing rare titles."""
    return (
        PASSENGERS.test(spark, data_dir)
        .select("passenger_id", titles.title_phrase("full_name").alias("raw_title"))
        .withColumn("title", titles.normalize_report_title(col("raw_title")))
    )


def title_indicator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and test passengers for each one-hot title indicator derived from the training data.

    An extra row with ``indicator_no`` -1 counts the test passengers whose title was not seen in training.
    """
    counts = (
        load_train_and_test(spark, data_dir, PASSENGERS)
        .groupBy(titles.extract_model_title("full_name").alias("title"))
        .agg(
            count_if(is_training()).alias("n_train"),
            count_if(~is_training()).alias("n_test"),
        )
    )
    indexed = add_row_number(
        counts, [col("n_train") == 0, asc_nulls_last("title")], "indicator_no"
    )
    indicators = indexed.filter("n_train > 0").selectExpr(
        "int(indicator_no) AS indicator_no",
        "concat('title_', coalesce(title, 'nan')) AS feature",
        "n_train",
        "n_test",
    )
    unseen = indexed.filter("n_train = 0").selectExpr(
        "-1", "string(NULL)", "0L", "coalesce(sum(n_test), 0)"
    )
    return indicators.union(unseen)
