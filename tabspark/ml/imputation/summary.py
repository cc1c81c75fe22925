"""Shared helpers for model-based imputers: training feature statistics and output validation.

These imputers fill null and NaN entries of ``features``. Infinite entries are preserved but excluded from fitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    isnan,
    lit,
    posexplode,
    when,
    xxhash64,
    zip_with,
)

from tabspark.functions import sql
from tabspark.functions.missing import is_finite
from tabspark.ml import FEATURES
from tabspark.operators.checks import DataValidationError
from tabspark.operators.joins import lookup_join

# Column holding a copy of the input feature array, so that imputation can be validated without a join.
ORIGINAL_FEATURES = "original_features"


def is_gap(entry: Column) -> Column:
    """Return whether a feature array entry is missing (null or NaN)."""
    return entry.isNull() | isnan(entry)


def has_missing_features() -> Column:
    """Return whether a row's feature array has any missing entry."""
    return exists(FEATURES, is_gap).eqNullSafe(True)


def fill_missing_features(fill_col: str) -> Column:
    """Return the feature array with missing entries taken from the array column ``fill_col``."""
    return zip_with(
        FEATURES,
        fill_col,
        lambda entry, fill: when(is_gap(entry), fill).otherwise(entry),
    )


@dataclass(frozen=True)
class FeatureSummary:
    """Counts and statistics of each feature's finite values; all 0 for a feature with no finite values."""

    n_rows: int
    n_known: np.ndarray
    mean: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> FeatureSummary:
        """Compute the summary in a single scan."""
        finite_value = when(is_finite("col"), col("col"))
        statistics = (
            coalesce(agg_fn(finite_value), lit(0.0)) for agg_fn in (avg, F.min, F.max)
        )
        per_feature = df.select(posexplode(FEATURES)).groupBy("pos")
        rows = sorted(
            per_feature.agg(count("*"), count(finite_value), *statistics).collect()
        )
        if not rows:
            raise DataValidationError("there are no training rows to learn fills from")
        _, n_rows, *columns = map(np.array, zip(*rows))
        return cls(int(n_rows[0]), *columns)

    @property
    def width(self) -> int:
        return len(self.mean)

    @property
    def magnitude(self) -> float:
        """The largest absolute value of any feature."""
        return float(np.abs([self.lowest, self.highest]).max())

    @property
    def fewest_gaps_first(self) -> list[int]:
        """The indices of features with at least one finite value, in imputation order."""
        return [
            int(feature)
            for feature in np.argsort(-self.n_known, kind="stable")
            if self.n_known[feature]
        ]

    def filled_with_means(self) -> Column:
        """Return the feature array with each non-finite entry replaced by the feature's mean."""
        means = expr(sql.literal_array(self.mean.tolist(), "DOUBLE"))
        return zip_with(
            FEATURES,
            means,
            lambda entry, mean: when(is_finite(entry), entry).otherwise(mean),
        )


def count_missing_by_feature(df: DataFrame) -> dict[int, int]:
    """Count missing values by feature index, omitting complete features."""
    return dict(
        df.select(posexplode(FEATURES))
        .filter(is_gap(col("col")))
        .groupBy("pos")
        .count()
        .collect()
    )


def distinct_incomplete_features(df: DataFrame) -> DataFrame:
    """Return the distinct incomplete feature arrays, so that duplicates are imputed once and consistently."""
    return df.select(FEATURES).filter(has_missing_features()).distinct()


def join_imputed_features(
    df: DataFrame, lookup_df: DataFrame, imputed: Column
) -> DataFrame:
    """Replace feature arrays matched in ``lookup_df`` with the ``imputed`` expression. Complete rows skip the join."""
    joined_df = lookup_join(
        df.filter(has_missing_features()),
        lookup_df.select(FEATURES, imputed.alias("_completed")),
        [FEATURES],
    )
    imputed_df = joined_df.withColumn(FEATURES, coalesce("_completed", FEATURES)).drop(
        "_completed"
    )
    return df.filter(~has_missing_features()).unionByName(imputed_df)


def validate_only_missing_changed(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> None:
    """Raise unless ``after`` has the rows of ``before`` and differs from ``ORIGINAL_FEATURES`` only in missing entries.

    Each DataFrame is scanned once and neither is shuffled: they are compared by row count and checksum.
    """

    def compute_fingerprint(df: DataFrame, original_col: str) -> tuple:
        changed_flags = zip_with(
            original_col,
            FEATURES,
            lambda old, new: ~(is_gap(old) | old.eqNullSafe(new)),
        )
        checksum = F.sum(xxhash64(*key, original_col).cast("decimal(20)"))
        return tuple(
            df.agg(
                count("*"), checksum, count_if(array_contains(changed_flags, True))
            ).first()
        )

    expected = compute_fingerprint(before, FEATURES)
    actual = compute_fingerprint(after, ORIGINAL_FEATURES)
    if actual != expected:
        raise DataValidationError(
            f"filling changed more than gaps: rows, checksum and altered rows are {actual}, not {expected}"
        )
