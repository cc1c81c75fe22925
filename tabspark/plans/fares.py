"""Distributions of fares and other numeric passenger features, and the imputations based on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark.functions.missing import is_missing
from tabspark.operators import distributions
from tabspark.operators.corrections import fill_with_median, propose_category
from tabspark.operators.sketches import estimate_quantiles
from tabspark.plans.inputs import load_train_and_test
from tabspark.sources.tables import PASSENGERS

PORT_AND_CLASS = ("embarked", "pclass")


def _load_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_train_and_test(spark, data_dir, PASSENGERS).select(
        "origin", "passenger_id", *PORT_AND_CLASS, "fare"
    )


def fare_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the fare for each port and class."""
    box_stats = distributions.box_statistics(
        _load_fares(spark, data_dir), "fare", PORT_AND_CLASS
    )
    return box_stats.withColumnsRenamed(
        {"n_values": "n_fares", "median": "median_fare"}
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passengers whose fare lies outside the IQR fences for their port and class."""
    return distributions.find_outliers(
        _load_fares(spark, data_dir), "fare", PORT_AND_CLASS
    )


def approx_fare_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the fare quartiles of each port and class in a single scan."""
    fares = distributions.filter_plottable_rows(
        _load_fares(spark, data_dir), "fare", PORT_AND_CLASS
    )
    estimates = estimate_quantiles(
        fares, "fare", distributions.QUARTILES, PORT_AND_CLASS, rank_error
    )
    return estimates.withColumnsRenamed(
        {"n_values": "n_fares", "median": "median_fare"}
    )


def fare_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of all fares, with the median fare for reference."""
    curve = distributions.density_curve(_load_fares(spark, data_dir), "fare")
    return curve.withColumnsRenamed({"point": "fare", "median": "median_fare"})


def feature_histograms_by_survival(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compute a histogram of every numeric passenger feature, grouped by survival."""
    passengers = PASSENGERS.train(spark, data_dir).filter("survived IS NOT NULL")
    counts = distributions.histograms(
        passengers, PASSENGERS.numeric_features, "survived", n_bins
    )
    return counts.withColumnsRenamed(
        {"column_name": "feature", "n_rows": "n_passengers"}
    )


def fare_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test fares with the median training fare."""
    test = PASSENGERS.test(spark, data_dir)
    fares = test.select(
        "passenger_id", "fare", is_missing(test.schema["fare"]).alias("was_missing")
    )
    return fill_with_median(fares, "fare", source=PASSENGERS.train(spark, data_dir))


def port_from_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each passenger missing a port, propose the one whose median fare for their class is closest to their fare."""
    proposals = propose_category(
        _load_fares(spark, data_dir),
        ["origin", "passenger_id"],
        "embarked",
        "fare",
        "pclass",
    )
    return proposals.withColumnsRenamed(
        {"proposed": "proposed_port", "median": "port_median"}
    )
