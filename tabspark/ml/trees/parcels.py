"""Serialize rows in bulk for the shuffle to a forest's shards.

Each row reaches one subtree per tree, so the shuffle volume is the table size times the number of trees. A payload
holds the rows of one block that are routed to one shard, with features dictionary-encoded as compressed columns of
small integers.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabspark.functions.matrices import distinct, rebatch, downcast, factorize

# Approximate per-block limits on traversals (rows * trees) and cells (rows * features).
TRAVERSALS_PER_BLOCK = 2**22
BLOCK_CELLS = 2**21

_LENGTH_BYTES = 8

# Features with at most this many distinct values keep their full dictionary when rows are filtered out.
_LOW_CARDINALITY_LIMIT = 64


@dataclass(frozen=True)
class RankEncodedMatrix:
    """A feature-major matrix encoded as ``ranks`` into each feature's sorted distinct values.

    The dictionaries of all features are concatenated in ``values`` and delimited by the offsets in ``bounds``.
    """

    values: np.ndarray
    bounds: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> RankEncodedMatrix:
        """Rank-encode a matrix that has one row per point."""
        columns = np.ascontiguousarray(points.T)
        values = list(map(distinct, columns))
        ranks = np.empty(columns.shape, np.min_scalar_type(max(map(len, values))))
        for feature_ranks, feature_values, column in zip(ranks, values, columns):
            feature_ranks[:] = feature_values.searchsorted(column)
        return cls(np.concatenate(values), np.cumsum([0, *map(len, values)]), ranks)

    @property
    def shape(self) -> tuple[int, int]:
        return self.ranks.shape

    def __getitem__(self, features: np.ndarray | slice | int) -> np.ndarray:
        return self.values.take(
            self.ranks[features] + self.bounds[:-1][features][..., None]
        )

    def values_of(self, feature: int) -> np.ndarray:
        """Return a feature's sorted distinct values, indexed by rank."""
        return self.values[self.bounds[feature] : self.bounds[feature + 1]]

    def take(self, row_idx: np.ndarray) -> RankEncodedMatrix:
        """Select points by index, dropping unused dictionary values from high-cardinality features."""
        ranks = self.ranks.take(row_idx, axis=1)
        keep_mask = np.ones(len(self.values), bool)
        counts = np.diff(self.bounds)
        for feature in np.flatnonzero(counts > _LOW_CARDINALITY_LIMIT):
            used_ranks, ranks[feature] = factorize(ranks[feature], counts[feature])
            keep_mask[self.bounds[feature] : self.bounds[feature + 1]] = False
            keep_mask[self.bounds[feature] + used_ranks], counts[feature] = True, len(
                used_ranks
            )
        return RankEncodedMatrix(
            self.values.compress(keep_mask), np.append(0, np.cumsum(counts)), ranks
        )


class SubtreeRows(NamedTuple):
    """The rows of a block that are routed to subtree ``entry`` of shard ``piece``, with optional weights."""

    piece: int
    entry: int
    row: np.ndarray
    weight: np.ndarray = np.empty(0)


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], n_features: int, n_trees: int
) -> Iterator[pa.Table]:
    """Rebatch a task's rows into blocks sized to be serialized together."""
    rows_per_block = max(
        1, min(TRAVERSALS_PER_BLOCK // n_trees, BLOCK_CELLS // n_features)
    )
    for chunk in rebatch(batches, rows_per_block):
        for start, end in pairwise(
            np.linspace(
                0, len(chunk), max(1, round(len(chunk) / rows_per_block)) + 1, dtype=int
            )
        ):
            yield chunk.slice(start, end - start)


def sealed(content: object) -> bytes:
    """Pickle and zstd-compress ``content``, prefixing the result with its uncompressed length."""
    pickled = pickle.dumps(content, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(_LENGTH_BYTES) + pa.compress(
        pickled, "zstd", asbytes=True
    )


def deserialize_payload(cell: pa.BinaryScalar) -> object:
    """Decompress and unpickle a payload produced by ``sealed``."""
    payload = memoryview(cell.as_py())
    return pickle.loads(
        pa.decompress(
            payload[_LENGTH_BYTES:], int.from_bytes(payload[:_LENGTH_BYTES]), "zstd"
        )
    )


def pack(
    points: RankEncodedMatrix,
    subtree_rows: Iterable[SubtreeRows],
    **extra_columns: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Yield the ID, distinct row indices and payload of each target shard. Keyword arguments add per-row columns."""
    shard_key = attrgetter("piece")
    for shard_id, group in groupby(sorted(subtree_rows, key=shard_key), shard_key):
        _, entries, rows, weights = zip(*group)
        distinct_rows, row_idx = factorize(np.concatenate(rows), points.shape[1])
        payload = {
            name: column[distinct_rows] for name, column in extra_columns.items()
        } | {
            "points": points.take(distinct_rows),
            "entries": np.array(entries),
            "sizes": np.array(list(map(len, rows))),
            "steps": np.diff(row_idx.astype(np.int32), prepend=np.int32(0)),
            "weight": downcast(np.concatenate(weights)),
        }
        yield shard_id, distinct_rows, sealed(payload)


def unpack(cell: pa.BinaryScalar) -> dict[str, np.ndarray]:
    """Decode a payload into its rank-encoded ``points`` and each traversal's ``row``, ``entry`` and ``weight``."""
    payload = deserialize_payload(cell)
    traversals = {
        "row": np.cumsum(payload.pop("steps")),
        "entry": np.repeat(payload.pop("entries"), payload.pop("sizes")),
    }
    return payload | traversals | {"weight": payload["weight"].astype(float)}
