"""Trees stored as a table with one row per node, and traversal of bounded parts of that table.

A node is keyed by its ``tree`` and its ID, ``node``. It routes a row to its right child if the row's ``feature``
exceeds the ``threshold``; a leaf has neither. ``value`` is the mean label of its ``n_rows`` training rows, and
``gain`` is the reduction in squared error from its split.

Below a tree's top nodes are subtrees, which are stored together in shards of bounded size, identified by ``piece``.
The root of each subtree has an ``entry`` ID that is unique within its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabspark.functions.matrices import run_starts, to_matrix
from tabspark.ml.trees.parcels import RankEncodedMatrix
from tabspark.operators.joins import BROADCAST_BYTES

NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int64(),
        "depth": pa.int32(),
        "parent_rows": pa.float64(),
        "n_rows": pa.float64(),
        "value": pa.float64(),
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "gain": pa.float64(),
        "piece": pa.int32(),
        "entry": pa.int32(),
    }
)

# The root is 1, and the children of k are 2k and 2k + 1. Beyond 60 levels, IDs wrap around modulo this odd
# number with no regular bit pattern, so tree depth is unbounded.
ROOT_NODE_ID = 1
NODE_MODULUS = 3141592653589793239

# Maximum amount of a node table to collect and broadcast at once, assuming 8 bytes per cell.
PART_BYTES = BROADCAST_BYTES

# Number of (row, tree) pairs that a task traverses per batch.
TRAVERSALS_PER_BATCH = 2**17

_FLOAT_MAX = np.finfo(float).max


def to_feature_matrix(
    feature_lists: pa.Array | pa.ChunkedArray, n_features: int
) -> np.ndarray:
    """Convert feature lists to a finite matrix, replacing missing values with the lowest finite float."""
    return np.fmin(
        np.fmax(to_matrix(feature_lists, n_features), -_FLOAT_MAX), _FLOAT_MAX
    )


def rows_per_part(df: DataFrame) -> int:
    """Return the maximum number of rows of ``df`` to broadcast at once."""
    return max(1, PART_BYTES // (8 * len(df.columns)))


def iter_parts_by_tree(df: DataFrame) -> Iterator[pa.Table]:
    """Collect a stored table one range of trees at a time, using row counts to limit each to about ``PART_BYTES``."""
    max_rows = rows_per_part(df)
    head = df.limit(max_rows + 1).toArrow()
    if len(head) <= max_rows:
        yield from [head] if len(head) else []
        return
    tree_ids, sizes = (
        column.to_numpy()
        for column in df.groupBy("tree").count().toArrow().sort_by("tree").columns
    )
    for part_tree_ids in np.split(
        tree_ids, run_starts((np.cumsum(sizes) - sizes) // max_rows)[1:]
    ):
        yield df.filter(
            col("tree").between(int(part_tree_ids[0]), int(part_tree_ids[-1]))
        ).toArrow()


class LinkedNodes:
    """Columnar nodes in which each split stores the indices of its children. ``nodes[name]`` returns a column."""

    def __init__(self, columns: dict[str, np.ndarray]) -> None:
        self._columns = columns
        self.is_split = columns["feature"] >= 0
        self._children = np.zeros((len(self.is_split), 2), np.intp)

    def __getitem__(self, name: str) -> np.ndarray:
        return self._columns[name]

    def walk(
        self,
        points: np.ndarray,
        row_idx: np.ndarray,
        start_nodes: np.ndarray,
        is_split: np.ndarray,
    ) -> np.ndarray:
        """Route each row from its start node to the first node where ``is_split`` is false, and return those indices."""
        end_nodes = start_nodes.copy()
        values = points.ravel()
        row_offsets = row_idx * points.shape[1]
        feature = self["feature"]
        threshold = self["threshold"]
        children = self._children.ravel()
        active = np.flatnonzero(is_split[end_nodes])
        while len(active):
            current = end_nodes[active]
            end_nodes[active] = current = children[
                2 * current
                + (values[row_offsets[active] + feature[current]] > threshold[current])
            ]
            active = active.compress(is_split[current])
        return end_nodes


class NodeTable(LinkedNodes):
    """An in-memory subset of a node table, which must include both children of every split it contains."""

    def __init__(self, table: pa.Table) -> None:
        self._numbers, node_id_ranks = np.unique(
            table["node"].to_numpy(), return_inverse=True
        )
        keys = (
            table["tree"].to_numpy().astype(np.int64) * len(self._numbers)
            + node_id_ranks
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        super().__init__(
            {
                name: (
                    column.fill_null(-1) if column.null_count else column
                ).to_numpy()[order]
                for name, column in zip(table.column_names, table.columns)
            }
        )
        for side in (0, 1):
            child_ids = (2 * self["node"][self.is_split] + side) % NODE_MODULUS
            self._children[self.is_split, side] = self.find(
                self["tree"][self.is_split], child_ids
            )

    def find(self, tree_ids: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the nodes with the given tree and node IDs."""
        keys = tree_ids.astype(np.int64) * len(
            self._numbers
        ) + self._numbers.searchsorted(node_ids)
        return self._keys.searchsorted(keys)

    def roots_above(self, selected: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the root indices of the trees that contain a selected node."""
        tree_ids = np.unique(self["tree"][selected])
        return self.find(tree_ids, np.full(len(tree_ids), ROOT_NODE_ID))

    def arrivals(
        self, columns: np.ndarray | RankEncodedMatrix, is_target: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty target leaf in ascending order with the rows that reach it. ``columns`` is feature-major.

        Rows are partitioned node by node, skipping branches without a target leaf, which suits a few large nodes.
        """
        get_column = cache(columns.__getitem__)
        feature = self["feature"]
        threshold = self["threshold"]
        reaches_target, all_rows = is_target, np.arange(columns.shape[1])
        while (
            new_ancestors := self.is_split
            & reaches_target[self._children].any(axis=1)
            & ~reaches_target
        ).any():
            reaches_target = reaches_target | new_ancestors
        for root in self.roots_above(is_target):
            stack, rows_by_node = [(root, all_rows)], {}
            while stack:
                node, row_idx = stack.pop()
                if len(row_idx) and is_target[node]:
                    rows_by_node[node] = row_idx
                elif len(row_idx):
                    goes_right = (
                        get_column(feature[node]).take(row_idx) > threshold[node]
                    )
                    branches = zip(self._children[node], (~goes_right, goes_right))
                    stack += [
                        (child, row_idx.compress(mask))
                        for child, mask in branches
                        if reaches_target[child]
                    ]
            yield from sorted(rows_by_node.items())


def init_root_traversals(
    n_rows: int, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and start nodes for one traversal per (row, root) pair."""
    return np.tile(np.arange(n_rows), len(roots)), np.repeat(roots, n_rows)
