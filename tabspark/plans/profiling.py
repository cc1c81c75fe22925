"""Column profiling jobs: missing values, cardinality, frequencies, summary statistics and unseen categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabspark.ml.encoding import NUMERIC, ONE_HOT, ORDINAL
from tabspark.operators import profiles, sketches
from tabspark.operators.columns import numeric_columns, stack
from tabspark.operators.frequencies import rank_categories
from tabspark.sources.tables import HOUSES, PASSENGERS, TEST, TRAIN


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the training and test tables."""
    tables = {}
    for dataset in (PASSENGERS, HOUSES):
        tables[f"{dataset.name}_{TRAIN}"] = dataset.train(spark, data_dir)
        tables[f"{dataset.name}_{TEST}"] = dataset.test(spark, data_dir)
    counts = stack(
        {name: profiles.missing_counts(df, df.columns) for name, df in tables.items()},
        "table_name",
    )
    return counts.withColumn("has_missing", col("n_missing") > 0)


def house_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each house feature's type, exact cardinality, and encoding at cardinality thresholds of 10 and 15."""
    houses = HOUSES.train(spark, data_dir)
    is_numeric = col("column_name").isin(numeric_columns(houses))
    encodings = (
        when(is_numeric, NUMERIC)
        .when(col("n_distinct") < threshold, ONE_HOT)
        .otherwise(ORDINAL)
        .alias(f"route_{threshold}")
        for threshold in (10, 15)
    )
    feature_type = when(is_numeric, "numeric").otherwise("text").alias("kind")
    counts = profiles.distinct_counts(houses, HOUSES.features)
    return counts.select(
        "column_name", "column_no", feature_type, "n_distinct", *encodings
    )


def house_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of every text feature of the houses by frequency."""
    return rank_categories(HOUSES.train(spark, data_dir), HOUSES.text_features)


def house_fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, mean and mode of every numeric house feature."""
    return profiles.numeric_statistics(
        HOUSES.train(spark, data_dir), HOUSES.numeric_features
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories, including null, that appear in the test houses but not in the training data."""
    train = HOUSES.train(spark, data_dir)
    test = HOUSES.test(spark, data_dir)
    unseen = profiles.unseen_values(train, test, HOUSES.text_features, HOUSES.key)
    return unseen.withColumnRenamed("first_key", "first_house_id")


def approx_house_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median of every numeric house column in a single scan."""
    houses = HOUSES.train(spark, data_dir)
    return sketches.estimate_medians(
        houses, numeric_columns(houses, exclude=[HOUSES.key]), rank_error
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every training column, including names and tickets."""
    tables = {
        f"{dataset.name}_{TRAIN}": dataset.train(spark, data_dir)
        for dataset in (PASSENGERS, HOUSES)
    }
    estimates = {
        name: sketches.estimate_distinct_counts(df, df.columns)
        for name, df in tables.items()
    }
    return stack(estimates, "table_name")
