"""Tests that trees and forests match brute-force results and are consistent across plans and partitioning."""

import shutil
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from tabspark.ml.trees import crown, nodes, parcels
from tabspark.ml.trees.members import NodeSamples, RowBlock, bootstrap_counts
from tests.helpers import make_feature_df, collect_rows
from tests.test_trees import AMOUNTS, FEATURES


@pytest.fixture(scope="module")
def amounts(spark):
    return make_feature_df(spark, FEATURES, AMOUNTS)


def collect_nodes(model, *extra_columns):
    return collect_rows(
        model.nodes.selectExpr(
            *extra_columns,
            "node",
            "depth",
            "bigint(n_rows)",
            "value",
            "feature",
            "threshold",
        )
    )


def trace_decision_path(node_index, tree_id, point):
    """Yield each node on a point's decision path, from root to leaf."""
    node = node_index[tree_id, 1]
    while node.feature is not None:
        yield node
        node = node_index[
            tree_id,
            (2 * node.node + int(point[node.feature] > node.threshold))
            % nodes.NODE_MODULUS,
        ]
    yield node


def index_nodes(model):
    return {(node.tree, node.node): node for node in model.nodes.collect()}


def test_bootstrap_count_mean_and_variance_equal_row_weight():
    weights = np.array([1.0, 3, 64, 65, 1e9])
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (100_000, len(weights)), np.uint64
    )
    counts = bootstrap_counts(weights, hashes)
    assert counts.mean(axis=0) == pytest.approx(weights, rel=0.01)
    assert counts.var(axis=0) == pytest.approx(weights, rel=0.03)
    assert (counts[:, 0] == 0).mean() == pytest.approx(1 / np.e, abs=0.01)


def test_range_aggregation_groups_by_distinct_feature_value():
    block = RowBlock(
        parcels.RankEncodedMatrix.of(FEATURES), AMOUNTS, np.ones(600), np.arange(600)
    )
    samples = NodeSamples(block, np.arange(600), block.copies, np.array([200, 400]))
    queries = {
        "feature": np.array([2, 2]),
        "low": np.array([0.0, 1]),
        "high": np.array([3.0, 2]),
    }
    (sums,), values, query_ids = crown._aggregate_in_ranges(
        samples, np.arange(2), queries, AMOUNTS[None] + 0j
    )
    assert list(zip(query_ids, values)) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 1),
        (1, 2),
    ]
    node_ids = samples.per_member(np.arange(2))
    assert list(sums) == [
        AMOUNTS[(node_ids == q) & (FEATURES[:, 2] == v)].sum()
        for q, v in zip(query_ids, values)
    ]


def test_indicator_feature_ranges_are_computed_in_bulk():
    rng = np.random.default_rng(7)
    features = np.column_stack(
        [rng.normal(size=60), rng.random((60, 70)) < 0.5, np.ones(60)]
    )
    block = RowBlock(
        parcels.RankEncodedMatrix.of(features), np.zeros(60), np.ones(60), np.arange(60)
    )
    samples = NodeSamples(block, rng.permutation(60), block.copies, np.full(20, 3))
    with mock.patch.object(
        NodeSamples, "ranks", autospec=True, side_effect=NodeSamples.ranks
    ) as ranks_spy:
        low, high = crown._ranges(samples)
    features_by_node = features[samples.row].reshape(20, 3, -1)
    np.testing.assert_equal(
        [low, high], [features_by_node.min(axis=1), features_by_node.max(axis=1)]
    )
    assert ranks_spy.call_count == 1
