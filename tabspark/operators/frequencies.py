"""Value counts and frequency-based features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from tabspark.functions.missing import is_missing
from tabspark.operators.columns import unpivot_columns, column_name
from tabspark.operators.joins import lookup_join
from tabspark.operators.ranking import Order, top_n_rows, add_row_number, rank_in_groups


def value_counts(df: DataFrame, column: str, count_col: str = "n_rows") -> DataFrame:
    """Count the rows for each distinct non-missing value."""
    return (
        df.filter(~is_missing(df.schema[column]))
        .groupBy(column)
        .agg(count("*").alias(count_col))
    )


def most_frequent(
    df: DataFrame, column: str, k: int, count_col: str = "n_rows"
) -> DataFrame:
    """Return the ``k`` most frequent values with a 1-based rank in ``place``. Ties go to the lower value."""
    top_k = top_n_rows(
        value_counts(df, column, count_col),
        [desc(count_col), column],
        k,
        "place",
        start=1,
    )
    return top_k.select(col("place").cast("int"), column, count_col)


def rank_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each string column's non-null values by descending count (``n_rows``), with the rank in ``place``."""
    non_null = unpivot_columns(df, columns, "STRING").filter("value IS NOT NULL")
    counts = non_null.groupBy("column_no", "value").agg(count("*").alias("n_rows"))
    ranked = rank_in_groups(counts, [desc("n_rows"), "value"], by=["column_no"])
    return ranked.select(
        column_name(columns),
        col("value").alias("category"),
        "n_rows",
        (col("position") + 1).alias("place"),
    )


def values_by_first_appearance(
    df: DataFrame, column: str, order: Order, count_col: str = "n_rows"
) -> DataFrame:
    """Count each distinct value, including null, with a 1-based ``seen_no`` by first occurrence in ascending ``order``."""
    counts = df.groupBy(column).agg(
        count("*").alias(count_col), F.min(struct(*order)).alias("_first")
    )
    numbered = add_row_number(counts, ["_first"], "seen_no", start=1)
    return numbered.select(col("seen_no").cast("int"), column, count_col)


def attach_group_size(
    df: DataFrame, column: str, count_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Add the frequency of each row's value, counted in ``among`` if given and in ``df`` otherwise.

    The count is null if the value is missing or does not occur in ``among``.
    """
    return lookup_join(
        df, value_counts(df if among is None else among, column, count_col), [column]
    )


def replace_if_singleton(
    value: Column | str, group_size: Column | str, replacement: str
) -> Column:
    """Return the value if it occurs more than once, otherwise ``replacement``. Nulls are preserved."""
    value, group_size = (
        col(c) if isinstance(c, str) else c for c in (value, group_size)
    )
    return when(value.isNull() | (group_size > 1), value).otherwise(replacement)


def collapse_singletons(df: DataFrame, column: str, replacement: str) -> DataFrame:
    """Replace values that occur only once with ``replacement``."""
    repeated = value_counts(df, column, "_size").filter("_size > 1")
    return (
        lookup_join(df, repeated, [column])
        .withColumn(column, replace_if_singleton(column, "_size", replacement))
        .select(df.columns)
    )
