"""Exact column profiling statistics, each computed for many columns in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    posexplode,
)
from pyspark.sql.types import IntegralType

from tabspark.functions import sql
from tabspark.functions.missing import value_or_null
from tabspark.operators.columns import unpivot_columns, column_name, stack
from tabspark.operators.quantiles import quantile, rank_counts, rank_distinct_values


def missing_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count missing values per group and column, returning ``column_name``, ``n_rows`` and ``n_missing``."""
    non_null_counts = sql.array(
        (f"count({value_or_null(df.schema[name])})" for name in columns), "BIGINT"
    )
    return (
        df.groupBy(*by)
        .agg(count("*").alias("n_rows"), expr(non_null_counts).alias("present"))
        .select(*by, "n_rows", posexplode("present").alias("column_no", "n_present"))
        .select(
            *by, column_name(columns), "n_rows", expr("n_rows - n_present AS n_missing")
        )
    )


def complete_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that have no missing values, in the given order."""
    complete = {
        row.column_name
        for row in missing_counts(df, columns).filter("n_missing = 0").collect()
    }
    return [name for name in columns if name in complete]


def reindex_by_columns(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``column_name`` to a DataFrame keyed by ``column_no``, with a row of nulls for each missing column."""
    column_indices = stats.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS column_no"
    )
    return column_indices.join(broadcast(stats), "column_no", "left").select(
        column_name(columns), "*"
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count distinct non-missing values per column, returning ``column_name``, ``column_no`` and ``n_distinct``."""
    values = (
        unpivot_columns(df, columns, "STRING").filter("value IS NOT NULL").distinct()
    )
    counts = values.groupBy("column_no").agg(count("*").alias("n_distinct"))
    return reindex_by_columns(counts, columns).fillna({"n_distinct": 0})


def common_numeric_type(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a common SQL type for the numeric columns: BIGINT if all are integral, otherwise DOUBLE."""
    return (
        "BIGINT"
        if all(isinstance(df.schema[name].dataType, IntegralType) for name in columns)
        else "DOUBLE"
    )


def numeric_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_present``, ``median_value``, ``mean_value`` and ``most_frequent`` for each numeric column.

    Ties for the mode go to the lowest value.
    """
    ranked = rank_distinct_values(
        unpivot_columns(df, columns, common_numeric_type(df, columns)),
        "value",
        by=["column_no"],
    )
    statistics = ranked.groupBy("column_no").agg(
        F.sum("n").alias("n_present"),
        quantile(0.5).alias("median_value"),
        expr("sum(double(value) * n) / sum(n)").alias("mean_value"),
        expr("min_by(value, struct(-n, value))").alias("most_frequent"),
    )
    return (
        reindex_by_columns(statistics, columns)
        .drop("column_no")
        .fillna({"n_present": 0})
    )


def unseen_values(
    reference_df: DataFrame, other_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return the values in ``other_df``, including null, that are absent from the same string column of ``reference_df``.

    ``n_rows`` and ``first_key`` refer to ``other_df``. Partial aggregation reduces both inputs to their distinct
    values before the shuffle.
    """
    sides = {
        "known": unpivot_columns(reference_df, columns, "STRING"),
        "other": unpivot_columns(other_df, columns, "STRING", keep=[key]),
    }
    return (
        stack(sides, "_side")
        .groupBy("column_no", "value")
        .agg(
            bool_or(col("_side") == "known").alias("_seen"),
            count("*").alias("n_rows"),
            F.min(key).alias("first_key"),
        )
        .filter("NOT _seen")
        .select(
            column_name(columns), col("value").alias("category"), "n_rows", "first_key"
        )
    )


def columns_with_unseen_values(
    reference_df: DataFrame,
    other_df: DataFrame,
    columns: Sequence[str],
    key: str,
    null_is_a_value: bool,
) -> list[str]:
    """Return the string columns in which ``other_df`` has a value that is absent from ``reference_df``."""
    unseen = unseen_values(reference_df, other_df, columns, key)
    if not null_is_a_value:
        unseen = unseen.filter("category IS NOT NULL")
    affected = {
        row.column_name for row in unseen.select("column_name").distinct().collect()
    }
    return [name for name in columns if name in affected]


def values_unique_to_folds(
    df: DataFrame, columns: Sequence[str], fold: str = "fold"
) -> DataFrame:
    """Per fold and string column, count the values found in no other fold (``n_unseen_values``) and their ``n_rows``."""
    counts = (
        unpivot_columns(df, columns, "STRING", keep=[fold])
        .groupBy("column_no", "value", fold)
        .count()
    )
    folds_with_value = count("*").over(Window.partitionBy("column_no", "value"))
    return (
        counts.withColumn("_unseen", col("value").isNotNull() & (folds_with_value == 1))
        .groupBy(fold, "column_no")
        .agg(
            count_if("_unseen").alias("n_unseen_values"),
            expr("sum(if(_unseen, count, 0)) AS n_rows"),
        )
        .select(fold, column_name(columns), "n_unseen_values", "n_rows")
    )


def out_of_fold_medians(
    df: DataFrame, columns: Sequence[str], n_folds: int, fold: str = "fold"
) -> DataFrame:
    """Per fold and numeric column, compute out-of-fold ``n_learned`` and ``median_value``, and in-fold ``n_to_fill``.

    Out-of-fold value counts for all folds come from one aggregation, which avoids a separate scan per fold.
    """
    out_of_fold_counts = sql.array(
        (f"count_if({sql.quote(fold)} != {fold_no})" for fold_no in range(n_folds)),
        "BIGINT",
    )
    counts = (
        unpivot_columns(df, columns, common_numeric_type(df, columns), keep=[fold])
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(expr(out_of_fold_counts).alias("outside"))
        .select("column_no", "value", posexplode("outside").alias(fold, "n"))
        .filter("n > 0")
    )
    medians = (
        rank_counts(counts, by=[fold, "column_no"])
        .groupBy(fold, "column_no")
        .agg(F.sum("n").alias("n_learned"), quantile(0.5).alias("median_value"))
        .select(fold, column_name(columns), "n_learned", "median_value")
    )
    return (
        missing_counts(df, columns, by=[fold])
        .join(broadcast(medians), [fold, "column_name"], "left")
        .select(
            fold,
            "column_name",
            "n_learned",
            "median_value",
            col("n_missing").alias("n_to_fill"),
        )
        .fillna({"n_learned": 0})
    )
