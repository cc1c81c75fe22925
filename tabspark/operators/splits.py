"""Deterministic holdout and fold assignment that depends only on keys, never on partitioning or row order.

Exact-size splits scan only the key column to find the few boundary keys between splits. The full table is never
shuffled: each row is assigned by comparing its key with those boundaries.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, shiftright, xxhash64

from tabspark.functions import sql
from tabspark.operators.checks import DataValidationError
from tabspark.operators.ranking import TOP_K_ROWS, add_row_number, rank_in_groups

HELD_OUT = "held_out"
FOLD = "fold"

# Stratifying by a column with more classes than this is assumed to be a mistake.
MAX_CLASSES = 1_000

# Hashes are uniform, so this many leading bits split any table into 2 ** _RANGE_BITS buckets of nearly equal size.
_RANGE_BITS = 10


def _seeded_hash(key: str, seed: int) -> Column:
    return xxhash64(lit(seed).cast("long"), sql.quote(key))


def _validate_fraction(fraction: float) -> None:
    if not 0 < fraction < 1:
        raise ValueError(f"the share must lie strictly between 0 and 1, not {fraction}")


def _holdout_size(fraction: float, n_rows: int) -> int:
    """Return the holdout row count, rounded up. Uses exact arithmetic because 0.07 * 100 > 7 in floating point."""
    return math.ceil(Fraction(str(fraction)) * n_rows)


def stable_holdout(
    df: DataFrame, key: str, fraction: float, seed: int, name: str = HELD_OUT
) -> DataFrame:
    """Flag about ``fraction`` of the rows. A row's assignment depends only on its own key, so it never changes."""
    _validate_fraction(fraction)
    return df.withColumn(name, _seeded_hash(key, seed) < int(fraction * 2**64) - 2**63)


def exact_holdout(
    df: DataFrame, key: str, fraction: float, seed: int, name: str = HELD_OUT
) -> DataFrame:
    """Flag exactly ``fraction`` of the rows, rounded up, choosing those with the lowest seeded key hash.

    The cutoff row is found by counting rows per hash bucket and repeatedly narrowing to the bucket that contains it.
    """
    _validate_fraction(fraction)
    key_hash = _seeded_hash(key, seed)
    key_col = col(sql.quote(key))
    candidates = df.select(key_hash.alias("draw"), key_col.alias("key"))
    rows_needed = None
    for shift in range(64 - _RANGE_BITS, -1, -_RANGE_BITS):
        buckets = (
            candidates.groupBy(shiftright("draw", shift).alias("range"))
            .count()
            .toArrow()
            .sort_by("range")
        )
        if not len(buckets):
            return df.withColumn(name, lit(False))
        bucket_sizes = buckets["count"].to_numpy()
        rows_needed = rows_needed or _holdout_size(fraction, int(bucket_sizes.sum()))
        cutoff_index = int(bucket_sizes.cumsum().searchsorted(rows_needed))
        rows_needed -= int(bucket_sizes[:cutoff_index].sum())
        candidates = candidates.filter(
            shiftright("draw", shift) == buckets["range"][cutoff_index].as_py()
        )
        if bucket_sizes[cutoff_index] <= TOP_K_ROWS:
            break
    cutoff = candidates.orderBy("draw", "key").take(rows_needed)[-1]
    return df.withColumn(
        name,
        (key_hash < cutoff.draw)
        | ((key_hash == cutoff.draw) & (key_col <= cutoff.key)),
    )


def tail_holdout(
    df: DataFrame, key: str, fraction: float, name: str = HELD_OUT
) -> DataFrame:
    """Flag ``fraction`` of the rows, rounded up, choosing those with the highest keys."""
    _validate_fraction(fraction)
    ranked_keys = add_row_number(df.select(key), [desc(key)], "_place", start=1)
    cutoff_rows = ranked_keys.filter(
        col("_place") == _holdout_size(fraction, ranked_keys.count())
    ).collect()
    return df.withColumn(
        name, col(key) >= cutoff_rows[0][key] if cutoff_rows else lit(False)
    )


def split_by_flag(df: DataFrame, flag: str = HELD_OUT) -> tuple[DataFrame, DataFrame]:
    """Split into training (unflagged) and holdout (flagged) DataFrames."""
    return df.filter(~col(flag)), df.filter(col(flag))


def assign_contiguous_folds(
    df: DataFrame, key: str, n_folds: int, stratify: str | None = None
) -> DataFrame:
    """Add a zero-based ``fold`` of contiguous rows in key order. The first folds each take one remainder row.

    With ``stratify``, each class of that column is split separately, so every fold preserves the class proportions.
    """
    if n_folds < 2:
        raise ValueError("at least two folds are needed")
    stratum = sql.quote(stratify) if stratify else "0"
    keys = df.selectExpr(f"{stratum} AS stratum", f"{sql.quote(key)} AS key")
    fold_starts = ", ".join(
        f"{fold} * (size DIV {n_folds}) + least({fold}, size % {n_folds})"
        for fold in range(1, n_folds)
    )
    max_bounds = MAX_CLASSES * (n_folds - 1)
    bounds = (
        rank_in_groups(keys, ["key"], by=["stratum"])
        .filter(f"position IN ({fold_starts})")
        .take(max_bounds + 1)
    )
    if len(bounds) > max_bounds:
        raise DataValidationError(
            f"{stratify} has more than {MAX_CLASSES} classes to stratify by"
        )
    bound_indicators = (
        f"int({stratum} <=> {sql.literal(bound.stratum)} AND {sql.quote(key)} >= {sql.literal(bound.key)})"
        for bound in bounds
    )
    return df.withColumn(FOLD, expr(" + ".join(["0", *bound_indicators])))
