"""Jobs for holdout splits, cross-validation folds, per-fold diagnostics and baseline models."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit

from tabspark.operators import baselines, metrics, profiles, splits
from tabspark.operators.splits import FOLD, HELD_OUT
from tabspark.plans import inputs
from tabspark.sources.outputs import JobOutput
from tabspark.sources.tables import HOUSES, PASSENGERS
from tabspark.storage import checkpoint

# Each candidate majority rule groups passengers by a non-empty subset of these columns.
RULE_COLUMNS = ("sex", "pclass", "embarked")


def _load_house_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.assign_contiguous_folds(
        inputs.load_priced_houses(spark, data_dir), HOUSES.key, inputs.HOUSE_FOLDS
    )


def _load_passenger_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    passengers = inputs.load_labelled_passengers(spark, data_dir)
    return splits.assign_contiguous_folds(
        passengers, PASSENGERS.key, inputs.PASSENGER_FOLDS, stratify=PASSENGERS.label
    )


def house_holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = inputs.HOLDOUT_SHARE,
    seed: int = inputs.HOUSE_SPLIT_SEED,
) -> DataFrame:
    """Randomly split priced houses into exact-size training and validation sets, written as ``fit`` and ``valid``."""
    houses = splits.exact_holdout(
        inputs.load_priced_houses(spark, data_dir), HOUSES.key, share, seed
    )
    output = JobOutput(spark, "house_holdout_split", output_dir)
    train_df, validation_df = splits.split_by_flag(houses)
    written_df = output.table("fit", train_df).unionByName(
        output.table("valid", validation_df)
    )
    return written_df.select(HOUSES.key, HOUSES.label, HELD_OUT)


def approx_holdout_split(
    spark: SparkSession,
    data_dir: str,
    share: float = inputs.HOLDOUT_SHARE,
    seed: int = inputs.PASSENGER_SPLIT_SEED,
) -> DataFrame:
    """Hold out approximately ``share`` of the passengers. Assignments remain stable as the table grows."""
    return splits.stable_holdout(
        PASSENGERS.train(spark, data_dir).select(PASSENGERS.key),
        PASSENGERS.key,
        share,
        seed,
    )


def house_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every priced house to one of eight contiguous folds."""
    return _load_house_folds(spark, data_dir).select(HOUSES.key, FOLD)


def passenger_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every labelled passenger to one of five folds, stratified by survival."""
    return _load_passenger_folds(spark, data_dir).select(
        PASSENGERS.key, PASSENGERS.label, FOLD
    )


def fold_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold medians for imputing each house fold, avoiding data leakage in cross-validation."""
    return profiles.out_of_fold_medians(
        _load_house_folds(spark, data_dir), HOUSES.numeric_features, inputs.HOUSE_FOLDS
    )


def fold_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categorical values in each house fold that appear in no other fold."""
    return profiles.values_unique_to_folds(
        _load_house_folds(spark, data_dir), HOUSES.text_features
    )


def price_baseline_cross_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a baseline that predicts the neighborhood's mean sale price for each house."""
    houses = _load_house_folds(spark, data_dir).select(
        HOUSES.key, FOLD, "neighborhood", HOUSES.label
    )
    scores = (
        baselines.out_of_fold_group_means(houses, "neighborhood", HOUSES.label)
        .groupBy(FOLD)
        .agg(
            count("*").alias("n_rows"),
            metrics.mean_absolute_error(HOUSES.label, "prediction").alias("mae"),
            metrics.r_squared(HOUSES.label, "prediction").alias("r2"),
        )
    )
    return metrics.with_means(scores, "mae", "r2")


def predict_by_sex() -> Column:
    """Return the baseline survival prediction: 1 for female passengers and 0 otherwise."""
    return col("sex").eqNullSafe("female").cast("int")


def sex_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the sex-based baseline on the labelled passengers."""
    return (
        inputs.load_labelled_passengers(spark, data_dir)
        .withColumn("prediction", predict_by_sex())
        .agg(
            count("*").alias("n_rows"),
            *metrics.confusion_counts(PASSENGERS.label, "prediction"),
            metrics.accuracy(PASSENGERS.label, "prediction").alias("accuracy"),
        )
    )


def sex_rule_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sex-based baseline's test predictions to ``submission`` and return the stored rows."""
    test_df = PASSENGERS.test(spark, data_dir)
    predictions = test_df.select(
        PASSENGERS.key, predict_by_sex().alias(PASSENGERS.label)
    )
    return JobOutput(spark, "sex_rule_submission", output_dir).submission(
        predictions, test_df, PASSENGERS
    )


def survival_rule_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate every majority rule over sex, class and port, then refit the best and write it to ``rule``."""
    groupings = [
        subset
        for size in range(len(RULE_COLUMNS))
        for subset in combinations(RULE_COLUMNS, size + 1)
    ]
    passengers = _load_passenger_folds(spark, data_dir)
    scores = checkpoint(
        baselines.cross_validate_majority_rules(passengers, groupings, PASSENGERS.label)
    )

    output = JobOutput(spark, "survival_rule_search", output_dir)
    best = scores.filter("is_best").first()
    if best:
        output.table(
            "rule",
            baselines.fit_majority_rule(
                passengers, groupings[best.candidate_no], PASSENGERS.label
            ),
        )
        output.report(
            grouped_by=groupings[best.candidate_no], mean_accuracy=best.mean_accuracy
        )
    grouped_by = get(
        lit([",".join(grouping) for grouping in groupings]), "candidate_no"
    )
    return scores.select(
        "candidate_no", grouped_by.alias("grouped_by"), "mean_accuracy", "is_best"
    )
