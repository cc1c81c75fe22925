"""Train any number of trees on one table and store them in a Parquet table.

Spark splits large nodes level by level (``crown``), then groups the rows of small nodes to grow their subtrees locally
(``twigs``). A root always counts as large, so no task receives the whole table, however small it is. Both stages use
the same split rules, so the size threshold between them affects the execution plan but never the resulting trees.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabspark.functions.hashing import splitmix64
from tabspark.ml.trees.crown import TrainingData, TreeGroup, grow_level
from tabspark.ml.trees.nodes import (
    NODE_SCHEMA,
    ROOT_NODE_ID,
    NodeTable,
    iter_parts_by_tree,
)
from tabspark.ml.trees.pieces import CHUNK_SCHEMA
from tabspark.ml.trees.scoring import ForestView, StoredTrees
from tabspark.ml.trees.twigs import grow_subtrees, assign_shards, rows_per_batch
from tabspark.storage import pin_columnar

# Limits on the distinct rows and cells (rows * features) of a small node. A shard holds less than twice these limits.
MAX_SUBTREE_ROWS = 2**19
MAX_SUBTREE_CELLS = 2**25

# Even a small forest is split into about this many shards to maintain parallelism.
MIN_SHARDS = 16

# Beyond this count, shards get larger instead. Subtrees in a shard share rows, so larger shards shuffle less overall.
TARGET_SHARDS = 96

NO_DEPTH_LIMIT = 2**31 - 1

# During training, top nodes also carry their tree's hyperparameters and some working columns. ``size`` is the distinct
# row count, and ``side`` is 2 * the parent's feature, plus 1 for a right child. ``is_open`` marks nodes not yet split
# or finalized as leaves, and ``is_large`` marks those that need a distributed split search.
_TOP_NODE_SCHEMA = pa.schema(
    [
        *(field for field in NODE_SCHEMA if field.name not in ("piece", "entry")),
        ("size", pa.int64()),
        ("side", pa.int32()),
        ("is_open", pa.bool_()),
        ("is_large", pa.bool_()),
        ("max_depth", pa.int32()),
        ("min_split", pa.float64()),
        ("min_leaf", pa.float64()),
        ("n_drawn", pa.int32()),
        ("bootstrap", pa.bool_()),
        ("seed", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for one forest. Bootstrap duplicates count towards both ``min_split`` and ``min_leaf``."""

    n_trees: int
    max_depth: int
    min_split: float
    min_leaf: float
    n_drawn: int
    bootstrap: bool
    seed: int

    def reading(self, first_tree: int = 0) -> ForestView:
        """Return this forest as a view of one trained with at least its trees and depth, and at most its ``min_split``."""
        return ForestView(first_tree, self.n_trees, self.max_depth, self.min_split)


def train_forests(
    data: TrainingData,
    forest_params: Sequence[ForestParams],
    random_splits: bool = False,
    keep_statistics: bool = True,
) -> StoredTrees:
    """Train all forests in shared scans of the data, numbering their trees consecutively.

    Each node evaluates every split between two values of its sampled features, or one random split per feature with
    ``random_splits``. Without ``keep_statistics``, subtree splits store no value or gain: predictions are unchanged,
    but the trees cannot be pruned.
    """
    spark = data.blocks.sparkSession
    max_subtree_rows = max(1, min(MAX_SUBTREE_ROWS, MAX_SUBTREE_CELLS // data.width))
    n_traversals = data.n_rows * sum(params.n_trees for params in forest_params)
    target_rows = max(rows_per_batch(data.width), n_traversals // TARGET_SHARDS)
    rows_per_shard = min(
        max_subtree_rows, target_rows, math.ceil(n_traversals / MIN_SHARDS)
    )
    node_parts = [_create_root_nodes(forest_params, data.mean_label)]
    top_nodes_df = spark.createDataFrame(node_parts[0])
    while True:
        tree_groups, subtree_dfs, n_shards = [], [], 0
        for part in node_parts:
            shard_ids = assign_shards(part, rows_per_shard, n_shards)
            broadcast_nodes = spark.sparkContext.broadcast(
                NodeTable(part.append_column("piece", shard_ids))
            )
            if np.any(part["is_large"]):
                tree_groups.append(
                    TreeGroup(
                        broadcast_nodes, *pc.min_max(part["tree"]).as_py().values()
                    )
                )
            elif n_new_shards := pc.count_distinct(shard_ids).as_py():
                subtree_dfs.append(
                    grow_subtrees(
                        data,
                        broadcast_nodes,
                        n_new_shards,
                        random_splits,
                        keep_statistics,
                    )
                )
                n_shards += n_new_shards
        if not tree_groups:
            break
        top_nodes_df = grow_level(
            data, top_nodes_df, tree_groups, random_splits, max_subtree_rows
        )
        node_parts = iter_parts_by_tree(top_nodes_df)

    closed_nodes_df = top_nodes_df.filter("NOT is_open").selectExpr(
        *NODE_SCHEMA.names[:-2],
        "int(NULL) AS piece",
        "int(NULL) AS entry",
        "int(NULL) AS chunk",
        "binary(NULL) AS content",
        "bigint(NULL) AS n_packed",
    )
    stored_df = pin_columnar(reduce(DataFrame.union, subtree_dfs, closed_nodes_df))
    # Avoid Observation here: once one has been used, Spark 4.1 can no longer send the session's built-in models to tasks.
    n_nodes = stored_df.selectExpr("sum(coalesce(n_packed, 1))").first()[0]
    nodes_df = stored_df.filter("chunk IS NULL")
    chunks_df = stored_df.filter("chunk IS NOT NULL").select(CHUNK_SCHEMA.names)
    return StoredTrees(
        nodes_df.select(NODE_SCHEMA.names), chunks_df, n_nodes, n_shards, data.width
    )


def _create_root_nodes(
    forest_params: Sequence[ForestParams], mean_label: float
) -> pa.Table:
    """Return a table with one open root node per tree."""
    root_defaults = {
        "node": ROOT_NODE_ID,
        "depth": 0,
        "parent_rows": math.inf,
        "n_rows": 0,
        "value": mean_label,
    }
    root_defaults |= {"size": 0, "side": 0, "is_open": True, "is_large": True}
    tree_configs = [
        vars(params) | {"seed": seed}
        for params in forest_params
        for seed in splitmix64(
            splitmix64(np.array([params.seed])).view(np.int64)
            + np.arange(params.n_trees)
        ).view(np.int64)
    ]
    return pa.Table.from_pylist(
        [
            root_defaults | config | {"tree": tree_id}
            for tree_id, config in enumerate(tree_configs)
        ],
        _TOP_NODE_SCHEMA,
    )
