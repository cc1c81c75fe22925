"""Baseline predictors built from group statistics, for benchmarking trained models.

Cross-validation needs no refitting. Totals are aggregated per group and fold, and the out-of-fold total
is the group's total minus that of the held-out fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from tabspark.operators.joins import lookup_join
from tabspark.operators.metrics import with_summary
from tabspark.operators.splits import FOLD
from tabspark.storage import checkpoint


def _out_of_fold_sum(column: str, window: WindowSpec) -> Column:
    by_fold = window.orderBy(FOLD)
    preceding_sum = F.sum(column).over(
        by_fold.rowsBetween(Window.unboundedPreceding, -1)
    )
    following_sum = F.sum(column).over(
        by_fold.rowsBetween(1, Window.unboundedFollowing)
    )
    return coalesce(preceding_sum, lit(0)) + coalesce(following_sum, lit(0))


def out_of_fold_group_means(df: DataFrame, group: str, label: str) -> DataFrame:
    """Add ``prediction``, the out-of-fold mean label of each row's group.

    Falls back to the overall out-of-fold mean if the group is null or does not occur in the other folds.
    """
    totals = df.groupingSets([[FOLD, group], [FOLD]], FOLD, group).agg(
        (F.grouping(group) == 1).alias("_overall"),
        F.sum(label).alias("_sum"),
        count("*").alias("_n"),
    )
    group_window = Window.partitionBy("_overall", group)
    mean = try_divide(
        _out_of_fold_sum("_sum", group_window), _out_of_fold_sum("_n", group_window)
    )
    means = checkpoint(totals.withColumn("_mean", mean))
    group_means = means.filter("NOT _overall").select(
        group, FOLD, col("_mean").alias("_group_mean")
    )
    overall_means = means.filter("_overall").select(
        FOLD, col("_mean").alias("_overall_mean")
    )
    return (
        lookup_join(df, group_means, [group, FOLD])
        .join(broadcast(overall_means), FOLD, "left")
        .select(
            *df.columns, coalesce("_group_mean", "_overall_mean").alias("prediction")
        )
    )


def fit_majority_rule(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return one row per group, including null groups, with ``prediction`` 1 if over half its binary labels are 1."""
    return df.groupBy(*columns).agg(
        count("*").alias("n_rows"),
        (2 * F.sum(label) > count("*")).cast("int").alias("prediction"),
    )


def cross_validate_majority_rules(
    df: DataFrame, groupings: Sequence[Sequence[str]], label: str
) -> DataFrame:
    """Cross-validate the ``fit_majority_rule`` baseline for every grouping in a single scan.

    Returns ``candidate_no``, ``mean_accuracy`` across folds, and ``is_best``. Ties go to the first candidate.
    """
    columns = list(dict.fromkeys(name for grouping in groupings for name in grouping))
    base_counts = df.groupBy(*columns, FOLD).agg(
        count("*").alias("n"), F.sum(label).alias("ones")
    )
    group_keys = array(
        *(
            struct(
                *(
                    when(lit(name in grouping), col(name)).alias(name)
                    for name in columns
                )
            )
            for grouping in groupings
        )
    )
    totals = (
        base_counts.select(
            posexplode(group_keys).alias("candidate_no", "group"), FOLD, "n", "ones"
        )
        .groupBy("candidate_no", "group", FOLD)
        .agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"))
    )
    group_window = Window.partitionBy("candidate_no", "group")
    predicts_positive = 2 * _out_of_fold_sum("ones", group_window) > _out_of_fold_sum(
        "n", group_window
    )
    scores = (
        totals.withColumn(
            "right",
            when(predicts_positive, col("ones")).otherwise(col("n") - col("ones")),
        )
        .groupBy("candidate_no", FOLD)
        .agg((F.sum("right") / F.sum("n")).alias("accuracy"))
        .groupBy("candidate_no")
        .agg(avg("accuracy").alias("mean_accuracy"))
    )
    best_candidate = min_by(
        "candidate_no", struct(-F.round("mean_accuracy", 12), "candidate_no")
    )
    return with_summary(scores, {"winner": best_candidate}).selectExpr(
        "candidate_no", "mean_accuracy", "candidate_no = winner AS is_best"
    )
