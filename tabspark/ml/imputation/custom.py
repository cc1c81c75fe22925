"""Iterative imputation with any ``pyspark.ml`` regressor, retaining the model fitted at each step.

Every step is row-wise, so neither fitting nor imputing needs a join. Complete rows are split off once and stay cached
across all fits.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    size,
    transform,
    when,
    xxhash64,
)

from tabspark.functions.missing import is_finite
from tabspark.ml import FEATURES
from tabspark.ml.imputation.summary import (
    FeatureSummary,
    has_missing_features,
    is_gap,
    fill_missing_features,
)
from tabspark.ml.stage import Option, Stage
from tabspark.ml.tuning import with_options
from tabspark.storage import cached, checkpoint

_REGRESSOR_COLUMNS = {
    "featuresCol": "_others",
    "labelCol": "_known",
    "predictionCol": "_estimate",
}

# Partition sizing after deduplication: the rows needed to justify another task, and the maximum rows per partition.
_ROWS_PER_TASK = 20_000
_PARTITION_ROWS = 1_000_000


class CustomImputer(Stage, Estimator):
    """Initializes missing values with means, then re-imputes each feature from the others, fewest missing first.

    Features that are complete in training also get a regressor, since they may have missing values in other data.
    """

    regressor = Option(
        "an estimator with featuresCol, labelCol and predictionCol, such as any stock regressor"
    )
    max_rounds = Option("the most rounds over all features", 5)
    tolerance = Option(
        "stop once no row's changes add up to this share of the largest training magnitude",
        1e-2,
    )
    merge_equal_rows = Option(
        "learn from equal rows once; for a regressor whose weightCol means so many copies",
        False,
    )

    def _fit(self, df: DataFrame) -> CustomImputerModel:
        summary = FeatureSummary.of(df)
        weighted_df = (
            _deduplicate_with_counts(df)
            if self.options.merge_equal_rows
            else df.select(FEATURES, lit(1.0).alias("_copies"))
        )
        initial_df = weighted_df.withColumn("_point", summary.filled_with_means())
        with cached(
            checkpoint(initial_df.filter(~has_missing_features()))
        ) as complete_df:
            return self._fit_rounds(
                complete_df,
                checkpoint(initial_df.filter(has_missing_features())),
                summary,
            )

    def _fit_rounds(
        self, complete_df: DataFrame, imputed_df: DataFrame, summary: FeatureSummary
    ) -> CustomImputerModel:
        options = self.options
        weight_params = (
            {"weightCol": "_copies"} if self.options.merge_equal_rows else {}
        )
        regressor = with_options(options.regressor, _REGRESSOR_COLUMNS | weight_params)
        steps, changes = [], []
        convergence_threshold = options.tolerance * summary.magnitude
        while len(changes) < options.max_rounds and not (
            changes and changes[-1] < convergence_threshold
        ):
            imputed_df = imputed_df.withColumn("_before", col("_point"))
            for target in summary.fewest_gaps_first:
                labeled_df = complete_df.unionByName(
                    imputed_df.drop("_before")
                ).withColumn("_known", col(FEATURES)[target])
                train_df = labeled_df.select(
                    _others(target).alias("_others"), "_known", "_copies"
                )
                steps.append(
                    [target, regressor.fit(train_df.filter(is_finite("_known")))]
                )
                if summary.n_known[target] < summary.n_rows:
                    imputed_df = checkpoint(_impute_feature(imputed_df, *steps[-1]))
            change_sql = "aggregate(zip_with(_point, _before, (new, old) -> abs(new - old)), 0D, (sum, step) -> sum + step)"
            changes.append(imputed_df.agg(F.max(expr(change_sql))).first()[0] or 0.0)
        return CustomImputerModel(summary=summary, steps=steps, changes=changes)


class CustomImputerModel(Stage, Model):
    """Imputes ``features`` by applying the fitted steps in order to incomplete rows, without a shuffle."""

    summary = Option("the summary of the training features")
    steps = Option("each step's feature and fitted regressor, in order")
    changes = Option(
        "for each round that was run, the most that it moved a training row, summed over its fills"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        imputed_df = df.filter(has_missing_features()).withColumn(
            "_point", self.options.summary.filled_with_means()
        )
        for target, regressor in self.options.steps:
            imputed_df = _impute_feature(imputed_df, target, regressor)
        return df.filter(~has_missing_features()).unionByName(
            imputed_df.withColumn(FEATURES, fill_missing_features("_point")).drop(
                "_point"
            )
        )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct feature arrays with their counts in ``_copies``, in a deterministic order."""
    deduplicated_df = checkpoint(
        df.groupBy(FEATURES).agg(count("*").cast("double").alias("_copies"))
    )
    n_rows = deduplicated_df.count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(
        max(n_rows / _PARTITION_ROWS, min(n_rows / _ROWS_PER_TASK, n_cores))
    )
    return checkpoint(
        deduplicated_df.repartition(n_partitions, FEATURES).sortWithinPartitions(
            xxhash64(FEATURES), FEATURES
        )
    )


def _others(target: int) -> Column:
    return array_to_vector(
        concat(
            F.slice("_point", 1, target), F.slice("_point", target + 2, size("_point"))
        )
    )


def _impute_feature(df: DataFrame, target: int, regressor: Model) -> DataFrame:
    predictions = regressor.transform(df.withColumn("_others", _others(target)))
    is_missing = is_gap(col(FEATURES)[target])
    imputed = transform(
        "_point",
        lambda x, i: when(is_missing & (i == target), col("_estimate")).otherwise(x),
    )
    return predictions.withColumn("_point", imputed).drop("_others", "_estimate")
