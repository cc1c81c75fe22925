"""Training data preparation for tree learners, with duplicate rows collapsed into counts.

A boosted tree usually only needs the bin that a value falls in, so rows with the same bins and label are deduplicated
before training. With a few dozen features, the number of distinct rows soon plateaus as the table grows, and
duplicates add no training cost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode

from tabspark.functions import sql
from tabspark.functions.matrices import to_matrix
from tabspark.functions.missing import is_finite
from tabspark.ml import FEATURES, PREDICTION, PROBABILITY
from tabspark.operators.checks import DataValidationError
from tabspark.operators.ranking import rank_in_groups
from tabspark.session import ship_package
from tabspark.storage import cached, checkpoint

# A bin index must fit in one byte.
MAX_BINS = 255


def features_or_constant(features_col: str) -> Column:
    """Replace an empty feature array with one constant, so that a model with no features predicts the mean."""
    return expr(f"if(array_size({features_col}) = 0, array(0D), {features_col})").alias(
        features_col
    )


def copy_count(count_col: str | None) -> Column:
    """Return each row's frequency weight: the value of ``count_col``, or 1 if no column is given."""
    return (
        (lit(1) if count_col is None else col(count_col)).cast("long").alias("copies")
    )


def select_labelled_rows(
    df: DataFrame, label_col: str, count_col: str | None = None
) -> DataFrame:
    """Select ``label``, ``features`` and ``copies`` from the rows with a finite label and a positive count."""
    rows = df.select(
        col(label_col).cast("double").alias("label"),
        features_or_constant(FEATURES),
        copy_count(count_col),
    )
    return rows.filter(is_finite("label") & (col("copies") > 0))


@dataclass(frozen=True)
class LabelSummary:
    """Row count, feature count, label range and label mean of the output of ``select_labelled_rows``."""

    n_rows: int
    width: int
    lowest: float
    highest: float
    mean: float

    @classmethod
    def of(cls, df: DataFrame, label_col: str, binary: bool) -> LabelSummary:
        """Compute the summary in one scan, raising ``DataValidationError`` if the data is unusable for training."""
        *summary, all_binary, min_width = df.selectExpr(
            "count(*)",
            f"max(array_size({FEATURES}))",
            "min(label)",
            "max(label)",
            "sum(copies * label) / sum(copies)",
            "bool_and(label IN (0, 1))",
            f"min(coalesce(array_size({FEATURES}), 0))",
        ).first()
        summary = cls(*summary)
        if not summary.n_rows:
            raise DataValidationError(f"no row has a {label_col} to learn from")
        if binary and not all_binary:
            raise DataValidationError(f"{label_col} must be 0 or 1")
        if min_width != summary.width:
            raise DataValidationError("feature lists must be equally long")
        return summary


def _capped_weight(counts: DataFrame, width: int, max_bins: int) -> Column:
    """Cap each value's count ``n`` at the size of one bin, scaled so that the weight remains an integer."""
    ranked = counts.selectExpr(
        "feature",
        "n",
        "row_number() OVER (PARTITION BY feature ORDER BY n DESC) AS place",
    )
    remaining_rows = dict.fromkeys(range(width), 0) | dict(
        counts.groupBy("feature").sum("n").collect()
    )
    remaining_bins = dict.fromkeys(range(width), max_bins)
    for feature, n, _ in sorted(
        ranked.filter(f"place < {max_bins}").collect(), key=lambda row: row.place
    ):
        if n * remaining_bins[feature] > remaining_rows[feature] > n:
            remaining_rows[feature] -= n
            remaining_bins[feature] -= 1
    n_bins, n_rows = (
        sql.literal_array(remaining.values(), "BIGINT")
        for remaining in (remaining_bins, remaining_rows)
    )
    return expr(f"least(n * {n_bins}[feature], {n_rows}[feature])")


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges per feature. A value's bin is the number of edges below it; missing values go to bin 0."""

    edges: list[np.ndarray]

    @classmethod
    def learn(
        cls, df: DataFrame, width: int, max_bins: int, count_expr: str = "1"
    ) -> Bins:
        """Fit one bin per value for low-cardinality features, and ``max_bins`` exact quantile bins for the rest.

        A frequent value's weight is capped at the size of one bin, so that the other values share all remaining bins.
        No sampling is used, so the edges do not depend on partitioning or row order.
        """
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(
                f"max_bins must lie between 2 and {MAX_BINS}, not {max_bins}"
            )
        exploded = df.select(
            posexplode(FEATURES).alias("feature", "value"), expr(count_expr).alias("n")
        )
        counts = checkpoint(
            exploded.filter(is_finite("value"))
            .groupBy("feature", "value")
            .agg(F.sum("n").alias("n"))
        )
        weighted = counts.withColumn("weight", _capped_weight(counts, width, max_bins))
        is_bin_boundary = f"((before + weight) * {max_bins}) DIV total > (before * {max_bins}) DIV total"
        boundaries = (
            rank_in_groups(weighted, ["value"], by=["feature"], weight="weight")
            .filter(f"size <= {max_bins} OR {is_bin_boundary}")
            .select("feature", "value", "size")
            .toArrow()
        )
        feature, value, n_distinct = (
            column.to_numpy() for column in boundaries.columns
        )
        edges = []
        for feature_idx in range(width):
            upper_bounds = np.sort(value[feature == feature_idx])
            has_bin_per_value = (
                n_distinct[feature == feature_idx] == len(upper_bounds)
            ).all()
            midpoints = upper_bounds[:-1] / 2 + upper_bounds[1:] / 2
            edges.append(
                np.where(
                    has_bin_per_value & (midpoints < upper_bounds[1:]),
                    midpoints,
                    upper_bounds[:-1],
                )
            )
        return cls(edges)

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.edges)

    @property
    def counts(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array([len(edges) + 1 for edges in self.edges])

    def of(self, features_col: str) -> Column:
        """Encode a column of feature arrays as bin indices, one byte per feature."""

        def to_bins(feature_arrays: pa.Array) -> pa.Array:
            columns = np.fmax(
                to_matrix(feature_arrays, self.width).T, -np.inf, order="C"
            )
            bins = np.array(
                [
                    edges.searchsorted(column)
                    for edges, column in zip(self.edges, columns)
                ],
                np.uint8,
            )
            rows = pa.Array.from_buffers(
                pa.binary(self.width),
                len(feature_arrays),
                [None, pa.py_buffer(bins.T.tobytes())],
            )
            return rows.cast(pa.binary())

        return arrow_udf(to_bins, "binary")(features_or_constant(features_col))

    def to_matrix(self, bins: pa.ChunkedArray) -> np.ndarray:
        """Convert the output of ``of`` to a ``uint8`` matrix of shape (rows, features)."""
        rows = bins.combine_chunks().cast(pa.binary(self.width))
        flat_bins = np.frombuffer(
            rows.buffers()[1],
            np.uint8,
            len(rows) * self.width,
            rows.offset * self.width,
        )
        return flat_bins.reshape(len(rows), self.width)

    def thresholds(self, features: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Convert split bin indices to thresholds in the original feature units. The last bin maps to infinity."""
        upper_edges = np.full((self.width, MAX_BINS + 1), np.inf)
        for feature, edges in enumerate(self.edges):
            upper_edges[feature, : len(edges)] = edges
        return upper_edges[features, splits]

    def merge_rows(
        self, df: DataFrame, label_col: str, count_col: str | None = None
    ) -> DataFrame:
        """Deduplicate rows on ``bins`` and finite ``label``, summing their counts into ``copies``."""
        rows = select_labelled_rows(df, label_col, count_col).select(
            self.of(FEATURES).alias("bins"), "label", "copies"
        )
        return rows.groupBy("bins", "label").agg(F.sum("copies").alias("copies"))


@dataclass(frozen=True)
class IdentityBins:
    """A no-op replacement for ``Bins``, for trees that may split between any two values."""

    width: int

    def thresholds(self, features: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return the splits unchanged, as they are already in the original feature units."""
        return splits

    def merge_rows(
        self, df: DataFrame, label_col: str, count_col: str | None = None
    ) -> DataFrame:
        """Deduplicate rows on ``point`` and finite ``label``, summing their counts into ``copies``."""
        rows = select_labelled_rows(df, label_col, count_col).withColumnRenamed(
            FEATURES, "point"
        )
        return rows.groupBy("point", "label").agg(F.sum("copies").alias("copies"))


@dataclass(frozen=True)
class TrainingSet:
    """The deduplicated output of ``merge_rows``, with its row count and mean label."""

    rows: DataFrame
    n_rows: int
    mean_label: float
    bins: Bins | IdentityBins

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label_col: str,
        max_bins: int | None,
        binary: bool,
        count_col: str | None = None,
    ) -> TrainingSet:
        """Fit bins on the rows with a finite label, unless ``max_bins`` is None, and deduplicate those rows."""
        ship_package(df.sparkSession)
        with cached(select_labelled_rows(df, label_col, count_col)) as rows:
            summary = LabelSummary.of(rows, label_col, binary)
            bins = (
                IdentityBins(summary.width)
                if max_bins is None
                else Bins.learn(rows, summary.width, max_bins, "copies")
            )
            deduplicated = checkpoint(bins.merge_rows(rows, "label", "copies"))
        return cls(deduplicated, deduplicated.count(), summary.mean, bins)


def with_prediction(df: DataFrame, score: Column, binary: bool) -> DataFrame:
    """Add the ``prediction`` column. For a binary label, add ``probability`` and threshold it at 0.5."""
    if not binary:
        return df.withColumn(PREDICTION, score)
    return df.withColumn(PROBABILITY, score).withColumn(
        PREDICTION, (col(PROBABILITY) > 0.5).cast("int")
    )


def shares(gains: np.ndarray) -> np.ndarray:
    """Return each feature's fraction of the total gain, or all zeros if no tree has a split."""
    return gains / gains.sum() if gains.any() else gains
