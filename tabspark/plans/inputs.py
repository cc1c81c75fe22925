"""Input loaders, filters and constants shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tabspark.operators.columns import drop_unlabelled, stack
from tabspark.sources.tables import HOUSES, PASSENGERS, TEST, TRAIN, Dataset

# Holdout fraction and cross-validation fold counts for model evaluation.
HOLDOUT_SHARE = 0.2
HOUSE_FOLDS = 8
PASSENGER_FOLDS = 5

# Random seeds for the holdout splits.
HOUSE_SPLIT_SEED = 0
PASSENGER_SPLIT_SEED = 1

# Default for a missing embarkation port, chosen because passengers with the most similar fares boarded there.
DEFAULT_PORT = "C"


def load_train_and_test(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Union the training and test tables, with an ``origin`` column identifying each row's source."""
    return stack(
        {TRAIN: dataset.train(spark, data_dir), TEST: dataset.test(spark, data_dir)}
    )


def is_training() -> Column:
    """Return a predicate matching the training rows from ``load_train_and_test``."""
    return col("origin") == TRAIN


def train_test_order(dataset: Dataset) -> list[Column]:
    """Return sort columns that put training rows before test rows, each in ascending key order."""
    return [~is_training(), col(dataset.key)]


def load_priced_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training houses that have a sale price."""
    return drop_unlabelled(HOUSES.train(spark, data_dir), HOUSES.label)


def has_outcome() -> Column:
    """Return a predicate matching passengers with a valid survival label (0 or 1)."""
    return col(PASSENGERS.label).isin(0, 1)


def load_labelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training passengers that have a valid survival label."""
    return PASSENGERS.train(spark, data_dir).filter(has_outcome())
