"""Evaluation metrics as aggregate expressions, usable over a whole DataFrame or per group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    inline,
    struct,
    try_divide,
    var_pop,
    when,
)


def _error(label: str, prediction: str) -> Column:
    return col(label).cast("double") - col(prediction)


def mean_absolute_error(label: str, prediction: str) -> Column:
    """Return the mean absolute error (MAE) of the predictions."""
    return avg(F.abs(_error(label, prediction)))


def mean_squared_error(label: str, prediction: str) -> Column:
    """Return the mean squared error (MSE) of the predictions."""
    error = _error(label, prediction)
    return avg(error * error)


def r_squared(label: str, prediction: str) -> Column:
    """Return R-squared relative to the variance of the evaluated labels, or null if they are constant."""
    unexplained_ratio = try_divide(
        mean_squared_error(label, prediction), var_pop(label)
    )
    return when(F.min(label) < F.max(label), 1 - unexplained_ratio)


def accuracy(label: str, prediction: str, copies: str | None = None) -> Column:
    """Return the fraction of correct predictions, or null for empty input. ``copies`` is an optional weight column."""
    is_correct = (col(label) == col(prediction)).cast("double")
    if copies is None:
        return avg(is_correct)
    return try_divide(
        F.sum(is_correct * col(copies)),
        F.sum(when(is_correct.isNotNull(), col(copies))),
    )


def confusion_counts(label: str, prediction: str) -> list[Column]:
    """Return the four counts of a binary confusion matrix."""
    outcomes = {
        "true_positive": (1, 1),
        "false_positive": (1, 0),
        "true_negative": (0, 0),
        "false_negative": (0, 1),
    }
    return [
        count_if((col(prediction) == predicted) & (col(label) == actual)).alias(name)
        for name, (predicted, actual) in outcomes.items()
    ]


def with_summary(scores: DataFrame, summary: Mapping[str, Column]) -> DataFrame:
    """Add table-wide aggregates to every row of a small score table (one row per fold or candidate)."""
    aggregates = (aggregate.alias(name) for name, aggregate in summary.items())
    aggregated = scores.agg(collect_list(struct("*")).alias("_rows"), *aggregates)
    return aggregated.select(inline("_rows"), *summary)


def with_means(fold_scores: DataFrame, *columns: str) -> DataFrame:
    """Add ``mean_<column>``, the unweighted mean of the non-null scores across folds."""
    return with_summary(
        fold_scores, {f"mean_{column}": avg(column) for column in columns}
    )
