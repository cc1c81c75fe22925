"""Summary statistics for histograms, box plots and density curves."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from tabspark.functions.missing import is_finite
from tabspark.operators.columns import unpivot_columns, column_name
from tabspark.operators.joins import lookup_join
from tabspark.operators.quantiles import quantile, quantiles, rank_distinct_values

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges beyond the quartiles; the tolerance absorbs rounding error.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

# A density curve extends this many bandwidths past the data, and densities below the floor are reported as 0.
CURVE_MARGIN = 3
DENSITY_FLOOR = 1e-15

# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


def unit_bin(value: Column, low: int, high: int) -> Column:
    """Return the lower edge of the value's unit-width bin between ``low`` and ``high``, or null if out of range.

    The last bin is right-inclusive, so ``high`` falls in the same bin as ``high - 1``.
    """
    return when(
        value.between(low, high), least(floor(value), lit(high - 1)).cast("int")
    )


def histograms(
    df: DataFrame, columns: Sequence[str], hue: str, n_bins: int
) -> DataFrame:
    """Count each column's finite values by ``hue`` in equal-width bins between its minimum and maximum.

    Bins are numbered from 1 and the last is right-inclusive. All values of a constant column fall in bin 1.
    """
    values = unpivot_columns(df, columns, "DOUBLE", keep=[hue]).filter(
        is_finite("value")
    )
    ranges = values.groupBy("column_no").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    low = col("low")
    value_range = col("high") - col("low")
    bin_index = coalesce(
        floor(try_divide(n_bins * (col("value") - low), value_range)), lit(0)
    )
    return (
        values.join(broadcast(ranges), "column_no")
        .withColumn("bin_no", least(bin_index + 1, lit(n_bins)).cast("int"))
        .groupBy("column_no", "low", "high", "bin_no", hue)
        .agg(count("*").alias("n_rows"))
        .select(
            column_name(columns),
            "bin_no",
            hue,
            (low + (col("bin_no") - 1) * value_range / n_bins).alias("bin_low"),
            (low + col("bin_no") * value_range / n_bins).alias("bin_high"),
            "n_rows",
        )
    )


def filter_plottable_rows(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Keep rows with a finite value and no missing grouping keys."""
    return df.dropna(subset=list(by)).filter(is_finite(column))


def _outlier_side(value: Column) -> Column:
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    too_low = value < col("q1") - fence_offset - FENCE_TOLERANCE
    too_high = value > col("q3") + fence_offset + FENCE_TOLERANCE
    return when(too_low, "low").when(too_high, "high")


def box_statistics(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute ``n_values``, exact quartiles, whiskers and ``n_outliers`` per group in a single scan."""
    ranked = rank_distinct_values(filter_plottable_rows(df, column, by), column, by)
    quartiles = ranked.groupBy(*by).agg(
        *(quantile(p).alias(name) for name, p in QUARTILES.items())
    )
    is_inlier = _outlier_side(col("value")).isNull()
    return (
        lookup_join(ranked.select(*by, "value", "n"), quartiles, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n_values"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("n"))).alias("n_outliers"),
        )
    )


def find_outliers(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's IQR fences, with ``side`` set to 'low' or 'high'."""
    valid_df = filter_plottable_rows(df, column, by)
    quartiles = quantiles(
        valid_df, column, {name: QUARTILES[name] for name in ("q1", "q3")}, by
    )
    flagged = lookup_join(valid_df, quartiles, by).select(
        *df.columns, _outlier_side(col(column)).alias("side")
    )
    return flagged.filter("side IS NOT NULL")


def density_curve(df: DataFrame, column: str, n_points: int = 200) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth, returning ``point_no``, ``point``, ``density`` and ``median``.

    Each distinct value contributes only to the grid points within its kernel cutoff. The result is empty if
    there are fewer than two distinct values, as the density is then undefined.
    """
    spark = df.sparkSession
    values = df.filter(is_finite(column)).select(
        col(column).cast("double").alias("value")
    )
    n, stddev, min_value, max_value = values.agg(
        count("*"), stddev_samp("value"), F.min("value"), F.max("value")
    ).first()
    if n == 0 or min_value == max_value:
        return spark.createDataFrame(
            [], "point_no int, point double, density double, median double"
        )

    ranked = rank_distinct_values(values, "value")
    median = ranked.agg(quantile(0.5)).first()[0]
    bandwidth = stddev * n**-0.2
    start = min_value - CURVE_MARGIN * bandwidth
    step = (max_value + CURVE_MARGIN * bandwidth - start) / (n_points - 1)
    point = start + col("point_no") * step

    nearest = F.round((col("value") - start) / step).cast("int")
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step)
    support = sequence(
        greatest(nearest - radius, lit(0)), least(nearest + radius, lit(n_points - 1))
    )
    distance = (point - col("value")) / bandwidth
    weights = ranked.select("value", "n", explode(support).alias("point_no")).select(
        "point_no", (col("n") * exp(-0.5 * distance * distance)).alias("weight")
    )
    grid = spark.range(n_points, numPartitions=1).selectExpr(
        "int(id) AS point_no", "0D AS weight"
    )
    density = F.sum("weight") / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        weights.unionByName(grid)
        .groupBy("point_no")
        .agg(when(density < DENSITY_FLOOR, 0.0).otherwise(density).alias("density"))
        .select(
            "point_no", point.alias("point"), "density", lit(median).alias("median")
        )
    )
