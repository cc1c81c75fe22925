"""Store the trained subtrees of a shard as a few compressed arrays.

Deep trees have about as many nodes as the training table has rows, and converting, writing and shuffling one row per
node costs more than training does. Each shard is therefore serialized to bytes, omitting anything that can be derived
from the tree structure.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tabspark.functions.matrices import downcast, run_starts
from tabspark.ml.trees.nodes import NODE_MODULUS, LinkedNodes
from tabspark.ml.trees.parcels import sealed, deserialize_payload

# Serialized shards are stored in numbered chunks of this size, since Spark reads thousands of rows per batch.
CHUNK_BYTES = 2**13
CHUNK_SCHEMA = pa.schema(
    {"piece": pa.int32(), "chunk": pa.int32(), "content": pa.binary()}
)

_SUBTREE_ROOT_COLUMNS = ("tree", "node", "parent_rows", "entry")
_SPLIT_COLUMNS = ("threshold", "gain")

_Columns = dict[str, np.ndarray]


def compact_nodes(levels: Iterable[_Columns]) -> _Columns:
    """Concatenate batches of nodes, keeping only the column entries that apply to a node and cannot be derived.

    A node's ``link`` is 2 * its parent's index among the splits, plus 1 for a right child, or -1 for a subtree root.
    """
    batches = []
    for level in levels:
        root_idx, split_idx = np.flatnonzero(level["link"] < 0), np.flatnonzero(
            level["feature"] >= 0
        )
        sparse_columns = {
            name: level[name][root_idx] for name in _SUBTREE_ROOT_COLUMNS
        } | {name: level[name][split_idx] for name in _SPLIT_COLUMNS}
        batches.append(
            sparse_columns
            | {
                "link": level["link"].astype(np.int32),
                "feature": downcast(level["feature"] + 1),
                "depth": downcast(level["depth"]),
                "n_rows": downcast(level["n_rows"]),
                "value": level["value"],
            }
        )
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def strip_split_statistics(columns: _Columns) -> _Columns:
    """Replace the values and gains of compacted split nodes with NaN, since they account for most of the storage."""
    value = np.where(columns["feature"] > 0, np.nan, columns["value"])
    return columns | {"value": value, "gain": np.full(len(columns["gain"]), np.nan)}


def to_chunks(shard_id: int, columns: _Columns) -> pa.Table:
    """Serialize compacted nodes into a table with ``CHUNK_SCHEMA``."""
    payload = sealed(columns | {"link": np.diff(columns["link"], prepend=np.int32(0))})
    chunks = [
        payload[start : start + CHUNK_BYTES]
        for start in range(0, len(payload), CHUNK_BYTES)
    ]
    return pa.table(
        [[shard_id] * len(chunks), range(len(chunks)), chunks], schema=CHUNK_SCHEMA
    )


def from_chunks(chunks: pa.Table) -> TreeShard:
    """Deserialize a shard from its chunks, which may be in any order."""
    columns = deserialize_payload(
        pa.scalar(b"".join(chunks.sort_by("chunk")["content"].to_pylist()))
    )
    return TreeShard(columns | {"link": np.cumsum(columns["link"])})


class TreeShard(LinkedNodes):
    """Compacted nodes prepared for traversal. Only subtree roots (``firsts``) have ``tree``, ``node`` and ``parent_rows``."""

    def __init__(self, compacted: _Columns) -> None:
        link = compacted["link"]
        feature = compacted["feature"].astype(np.int32) - 1
        self.firsts, self._others, split_idx = map(
            np.flatnonzero, (link < 0, link >= 0, feature >= 0)
        )
        self._parents, self._sides = (
            split_idx[link[self._others] >> 1],
            link[self._others] & 1,
        )
        columns = compacted | {"feature": feature}
        for names, indices in (
            (_SUBTREE_ROOT_COLUMNS, self.firsts),
            (_SPLIT_COLUMNS, split_idx),
        ):
            for name in names:
                columns[name] = np.full(len(link), -1, compacted[name].dtype)
                columns[name][indices] = compacted[name]
        super().__init__(columns)
        self._children[self._parents, self._sides] = self._others

    def completed(self) -> _Columns:
        """Return the columns with ``tree``, ``node`` and ``parent_rows`` filled in from each node's parent."""
        tree_ids, node_ids, parent_rows = (
            self[name].copy() for name in ("tree", "node", "parent_rows")
        )
        parent_rows[self._others] = self["n_rows"][self._parents]
        depths = self["depth"][self._others]
        order = np.argsort(depths, kind="stable")
        for level in np.split(order, run_starts(depths[order])[1:]):
            child = self._others[level]
            parent = self._parents[level]
            tree_ids[child], node_ids[child] = (
                tree_ids[parent],
                (2 * node_ids[parent] + self._sides[level]) % NODE_MODULUS,
            )
        return self._columns | {
            "tree": tree_ids,
            "node": node_ids,
            "parent_rows": parent_rows,
        }
