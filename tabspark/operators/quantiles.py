"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory. This module
aggregates to value counts first, then ranks them across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when

from tabspark.functions.missing import value_or_null
from tabspark.operators.ranking import rank_in_groups


def rank_distinct_values(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct non-missing ``value`` per group, with its count ``n`` and the ``rank_in_groups`` columns."""
    values = df.select(*by, expr(value_or_null(df.schema[column])).alias("value"))
    counts = (
        values.filter("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(count("*").alias("n"))
    )
    return rank_counts(counts, by)


def rank_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank like ``rank_distinct_values``, for input already aggregated to each distinct ``value`` and count ``n``."""
    return rank_in_groups(counts, ["value"], by, weight="n")


def quantile(probability: float) -> Column:
    """Build an aggregate over ``rank_distinct_values`` output: the linearly interpolated value at position p(n - 1)."""
    position = (col("total") - 1) * float(probability)

    def value_at(index: Column) -> Column:
        return F.max(when(col("before") <= index, col("value").cast("double")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles: one row per group with non-missing values, and one column per named probability."""
    aggregates = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return rank_distinct_values(df, column, by).groupBy(*by).agg(*aggregates)


def median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of the non-missing values, or ``None`` if there are none."""
    return quantiles(df, column, {"median": 0.5}).first()["median"]
