"""Surname, family and deck features, and how survival varies with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, try_divide, when

from tabspark.functions.text import MISSING_DECK, WHITE_SPACE, deck, surname
from tabspark.functions.user import apply_function
from tabspark.ml.chain import Chain
from tabspark.ml.names import SINGLE, SurnameExtractor, FamilyGrouper
from tabspark.operators.distributions import unit_bin
from tabspark.operators.frequencies import (
    attach_group_size,
    most_frequent,
    replace_if_singleton,
)
from tabspark.operators.sketches import estimate_frequent_values
from tabspark.plans.inputs import load_train_and_test, has_outcome, is_training
from tabspark.session import ship_package
from tabspark.sources.tables import PASSENGERS

# Lower and upper bounds of the family size histogram.
SMALLEST_FAMILY, LARGEST_FAMILY = 1, 11


def _load_named_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    passengers = load_train_and_test(spark, data_dir, PASSENGERS).filter(
        "full_name IS NOT NULL"
    )
    return passengers.withColumn("surname", surname("full_name"))


def family_size_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training passengers by family size and survival.

    Families are identified across train and test, but their sizes count training rows only. Unique surnames are
    grouped into one 'Single' family, which usually exceeds the bin range. Passengers are aggregated by surname
    up front and never joined back, so very common surnames do not cause skew.
    """
    counts = (
        _load_named_passengers(spark, data_dir)
        .groupBy("surname", "survived")
        .agg(count("*").alias("n_rows"), count_if(is_training()).alias("n_train"))
    )
    surname_window = Window.partitionBy("surname")
    family = replace_if_singleton(
        "surname", F.sum("n_rows").over(surname_window), SINGLE
    )
    counts_by_size = (
        counts.withColumn(
            "own_size", when(family != SINGLE, F.sum("n_train").over(surname_window))
        )
        .groupBy("own_size", "survived")
        .agg(F.sum("n_train").alias("n_train"))
    )
    family_size = coalesce(
        "own_size", F.sum("n_train").over(Window.partitionBy("own_size"))
    )
    return (
        counts_by_size.withColumn(
            "size_bin", unit_bin(family_size, SMALLEST_FAMILY, LARGEST_FAMILY)
        )
        .dropna(subset=["size_bin", "survived"])
        .groupBy("size_bin", "survived")
        .agg(F.sum("n_train").alias("n_passengers"))
    )


def family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers per family, grouping surnames that occur only once as 'Single'."""
    counts = (
        _load_named_passengers(spark, data_dir)
        .groupBy("surname")
        .agg(count("*").alias("n_passengers"), count_if(is_training()).alias("n_train"))
    )
    return counts.groupBy(
        replace_if_singleton("surname", "n_passengers", SINGLE).alias("family")
    ).agg(
        F.sum("n_passengers").alias("n_passengers"), F.sum("n_train").alias("n_train")
    )


def top_surnames(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the most frequent surnames among all passengers."""
    return most_frequent(
        _load_named_passengers(spark, data_dir), "surname", k, "n_passengers"
    )


def approx_frequent_surnames(
    spark: SparkSession,
    data_dir: str,
    always_above: float = 0.002,
    never_below: float = 0.001,
) -> DataFrame:
    """Find surnames above a relative frequency threshold, using a sketch instead of counting every surname."""
    return estimate_frequent_values(
        _load_named_passengers(spark, data_dir), "surname", always_above, never_below
    )


def group_sizes_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the surname group size and ticket group size to each training passenger."""
    passengers = PASSENGERS.train(spark, data_dir).select(
        "passenger_id", surname("full_name").alias("surname"), "ticket"
    )
    with_family_size = attach_group_size(passengers, "surname", "family_size")
    with_group_sizes = attach_group_size(
        with_family_size, "ticket", "ticket_size", among=passengers
    )
    return with_group_sizes.select(*passengers.columns, "family_size", "ticket_size")


def deck_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival counts and rates by deck and class."""
    return (
        PASSENGERS.train(spark, data_dir)
        .filter("pclass IS NOT NULL")
        .groupBy(deck("cabin").alias("deck"), "pclass")
        .agg(
            count("*").alias("n_passengers"),
            count_if(has_outcome()).alias("n_labelled"),
            count_if(col("survived") == 1).alias("n_survived"),
        )
        .withColumn("survival_rate", try_divide("n_survived", "n_labelled"))
    )


def _extract_surname(full_name: str | None) -> str | None:
    return full_name and full_name.partition(",")[0].strip(WHITE_SPACE)


def _extract_deck(cabin: str | None) -> str:
    return cabin[0] if cabin else MISSING_DECK


def user_function_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate Python UDFs by extracting the surname and deck with plain Python functions."""
    ship_package(spark)
    return PASSENGERS.train(spark, data_dir).select(
        "passenger_id",
        apply_function("full_name", _extract_surname, "string").alias("surname"),
        apply_function("cabin", _extract_deck, "string").alias("deck"),
    )


def custom_stage_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign test passengers to families learned in training, by chaining a stateless transformer and an estimator."""
    chain = Chain(
        steps={"surname": SurnameExtractor(), "family": FamilyGrouper()},
        check_rows=True,
    )
    model = chain.fit(
        PASSENGERS.train(spark, data_dir).select("passenger_id", "full_name")
    )
    families = model.transform(
        PASSENGERS.test(spark, data_dir).select("passenger_id", "full_name")
    )
    return families.select("passenger_id", "surname", "n_train", "family")
