"""Approximate aggregates from fixed-size sketches, computed in a single scan that shuffles only the sketches.

Sketches are merged in two stages. With a million partitions, merging every sketch in one task would take longer
than the scan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    when,
)

from tabspark.functions import sql
from tabspark.functions.missing import value_or_null
from tabspark.operators.columns import column_name
from tabspark.operators.metrics import with_summary

# Number of partitions whose sketches are merged together in the first stage.
PARTITIONS_PER_MERGE = 500

# A KLL sketch of size k has a rank error of at most about 3 / k; doubling the size leaves a wide safety margin.
_SIZE_TIMES_ERROR = 6

# A frequent-items sketch with m counters has a count error below this many rows per m input rows.
_COUNTER_ERROR = 3.5


def _group_by_partitions(df: DataFrame, *by: str) -> GroupedData:
    return df.withColumn(
        "_part", expr(f"spark_partition_id() DIV {PARTITIONS_PER_MERGE}")
    ).groupBy("_part", *by)


def _sketch_columns(
    df: DataFrame, columns: Sequence[str], sketch_template: str, merge_agg: Column
) -> DataFrame:
    """Return ``column_name``, ``n_present`` and the merged ``sketch``. The SQL template uses ``{0}`` for the column."""
    values = [value_or_null(df.schema[column]) for column in columns]
    partial_sketches = _group_by_partitions(df).agg(
        expr(sql.array((f"count({value})" for value in values), "BIGINT")).alias(
            "counts"
        ),
        expr(sql.array(map(sketch_template.format, values), "BINARY")).alias(
            "sketches"
        ),
    )
    return (
        partial_sketches.select(
            "counts", posexplode("sketches").alias("column_no", "sketch")
        )
        .groupBy("column_no")
        .agg(expr("sum(counts[column_no]) AS n_present"), merge_agg.alias("sketch"))
        .select(column_name(columns), "n_present", "sketch")
    )


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Compute each column's ``distinct_estimate`` with HyperLogLog; the standard error is 1.04 / sqrt(2 ** precision).

    Values are hashed first, because the sketch does not support doubles and would skip empty strings.
    """
    sketch_template = (
        f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {precision})"
    )
    merged = _sketch_columns(df, columns, sketch_template, hll_union_agg("sketch"))
    return merged.withColumn("distinct_estimate", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def _quantile_sketch(rank_error: float) -> str:
    return f"kll_sketch_agg_double(double({{0}}), {max(8, math.ceil(_SIZE_TIMES_ERROR / rank_error))})"


def _sketched_quantile(probability: float, count: str) -> Column:
    return when(
        col(count) > 0,
        kll_sketch_get_quantile_double("sketch", lit(float(probability))),
    )


def estimate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each column's ``median_estimate``: an observed value ranked within ``rank_error`` of the median."""
    merged = _sketch_columns(
        df, columns, _quantile_sketch(rank_error), kll_merge_agg_double("sketch")
    )
    return merged.withColumn(
        "median_estimate", _sketched_quantile(0.5, "n_present")
    ).drop("sketch")


def estimate_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each named quantile per group to within ``rank_error``, along with the exact count ``n_values``."""
    value = value_or_null(df.schema[column])
    return (
        _group_by_partitions(df, *by)
        .agg(
            expr(f"count({value}) AS n"),
            expr(_quantile_sketch(rank_error).format(value)).alias("sketch"),
        )
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n_values"), kll_merge_agg_double("sketch").alias("sketch")
        )
        .select(
            *by,
            "n_values",
            *(
                _sketched_quantile(p, "n_values").alias(name)
                for name, p in probabilities.items()
            ),
        )
    )


def estimate_frequent_values(
    df: DataFrame, column: str, always_above: float, never_below: float
) -> DataFrame:
    """Return the frequent values (heavy hitters) with their ``count_estimate``.

    Every value whose relative frequency among non-missing rows reaches ``always_above`` is reported, and none below
    ``never_below``. The count error is less than a quarter of the gap between the two thresholds.
    """
    if not 0 < never_below < always_above:
        raise ValueError("the shares must satisfy 0 < never_below < always_above")
    max_items = math.ceil(1 / never_below)
    n_counters = max(
        max_items, math.ceil(4 * _COUNTER_ERROR / (always_above - never_below))
    )
    values = df.selectExpr(f"{value_or_null(df.schema[column])} AS value").filter(
        "value IS NOT NULL"
    )

    # A null sentinel item carries the row count, so the total is summed in the same aggregation as the estimates.
    estimates_sql = f"array_append(approx_top_k(value, {n_counters}, {n_counters}), (NULL AS item, count(*) AS count))"
    top_items = (
        _group_by_partitions(values)
        .agg(expr(estimates_sql).alias("estimates"))
        .select(inline("estimates"))
        .groupBy("item")
        .agg(F.sum("count").alias("count_estimate"))
        .orderBy(desc("count_estimate"), "item")
        .limit(max_items + 1)
    )
    is_frequent = col("count_estimate") >= col("n") * ((always_above + never_below) / 2)
    return (
        with_summary(top_items, {"n": expr("max(if(item IS NULL, count_estimate, 0))")})
        .filter(col("item").isNotNull() & is_frequent)
        .select(col("item").alias(column), "count_estimate")
    )
