"""Test gradient boosting against a brute-force reference and for consistency across data layouts."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tabspark.ml.trees.training_set import Bins
from tabspark.operators.metrics import mean_squared_error
from tests.helpers import make_feature_df


def make_rows(n, seed=0):
    """Generate a feature matrix with regression targets and binary labels.

    The matrix has three informative features, two indicators, a noise feature and a constant.
    Every third row is a duplicate of the first.
    """
    rng = np.random.default_rng(seed)
    flag = rng.integers(0, 2, n)
    features = np.column_stack(
        [
            *rng.integers(0, [[40], [9], [4]], (3, n)),
            flag,
            1 - flag,
            rng.integers(0, 5, n),
        ]
    )
    features = np.column_stack([features, np.ones(n)])
    signal = (
        300 * features[:, 0]
        + 900 * features[:, 1] * flag
        - 2000 * (features[:, 2] == 1)
    )
    targets = (signal + rng.normal(0, 1500, n)).round()
    features[::3], targets[::3] = features[0], targets[0]
    return features, targets, (targets > 7000).astype(float)


FEATURES, AMOUNTS, OUTCOMES = make_rows(600)


@pytest.fixture(scope="module")
def amounts(spark):
    return make_feature_df(spark, FEATURES, AMOUNTS)


@pytest.fixture(scope="module")
def outcomes(spark):
    return make_feature_df(spark, FEATURES, OUTCOMES)


def test_bins_are_exact_for_low_cardinality_and_quantiles_for_high(spark):
    features = np.column_stack(
        [np.arange(1000.0), np.arange(1000) > 0, np.full(1000, np.nan)]
    )
    edges = Bins.learn(make_feature_df(spark, features), 3, max_bins=4).edges
    assert [list(feature_edges) for feature_edges in edges] == [
        [249, 499, 749],
        [0.5],
        [],
    ]


def test_skewed_features_allocate_remaining_bins_to_rare_values(spark):
    rare_values = np.arange(1.0, 301)
    columns = [
        np.append(np.zeros(20_000), rare_values),
        np.append(np.repeat([-1, 150.5, 200.5, 999], 5000), rare_values),
    ]
    df = make_feature_df(spark, np.column_stack(columns), columns[0])
    bins = Bins.learn(df, 2, max_bins=128)
    assert list(bins.counts) == [128, 128]
    assert np.bincount(bins.edges[0].searchsorted(rare_values)).max() == 3
