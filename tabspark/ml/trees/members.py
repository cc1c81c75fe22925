"""A task's training rows and their assignment to tree nodes.

Every random draw is a hash of the tree's seed combined with a row or node. A tree is therefore identical regardless of
where its nodes are split, and a tree with tighter limits is a truncated version of the unconstrained tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa

from tabspark.functions.hashing import splitmix64, hash_to_uniform
from tabspark.functions.matrices import concat_ranges, run_starts
from tabspark.ml.trees.nodes import NodeTable
from tabspark.ml.trees.parcels import RankEncodedMatrix, deserialize_payload

# Gains that differ by less than this fraction of a node's squared error are tied. Ties go to the first feature and split.
TIE_TOLERANCE = 1e-9

# Number of (sample, feature) pairs processed per batch. Larger batches would not fit in the CPU cache.
ENTRIES_PER_BATCH = 2**16

# A node's aggregates use about as much memory as this many samples.
_MIN_CAPACITY = 256

# Bootstrap counts come from a lookup table indexed by this many random bits, for rows with up to this many copies.
_QUANTILE_BITS = 14
_MAX_TABULATED_COPIES = 64


@dataclass(frozen=True)
class RowBlock:
    """A block of training rows. ``draws`` holds the per-row hashes that determine bootstrap counts."""

    points: RankEncodedMatrix
    labels: np.ndarray
    copies: np.ndarray
    draws: np.ndarray

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[RowBlock]:
        """Deserialize each stored block from its ``points`` and ``amounts`` (labels, copies and draws) columns."""
        for batch in batches:
            for points, amounts in zip(batch["points"], batch["amounts"]):
                yield cls(deserialize_payload(points), *deserialize_payload(amounts))

    @cached_property
    def centre(self) -> float:
        """The mean label, weighted by ``copies``."""
        return np.average(self.labels, weights=self.copies)

    @cached_property
    def sums_below(self) -> list[np.ndarray]:
        """Exclusive prefix sums of row counts, copies and weighted mean-centered labels, by feature and rank."""
        bin_weights = None, self.copies, self.copies * (self.labels - self.centre)
        histograms = (
            [np.bincount(ranks, weights) for weights in bin_weights]
            for ranks in self.points.ranks
        )
        return [
            np.pad(np.cumsum(histogram, axis=1), ((0, 0), (1, 0)))
            for histogram in histograms
        ]

    @cached_property
    def flags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Binary features in groups of up to 32, each with its ranks bit-packed into one word per row."""
        binary_features = np.flatnonzero(np.diff(self.points.bounds) == 2)
        groups = (
            binary_features[start : start + 32]
            for start in range(0, len(binary_features), 32)
        )
        shifts = np.arange(32, dtype=np.uint32)[:, None]
        return [
            (
                group,
                np.bitwise_or.reduce(self.points.ranks[group] << shifts[: len(group)]),
            )
            for group in groups
        ]

    def place(
        self, top_nodes: NodeTable, is_target: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, NodeSamples]]:
        """Yield non-empty target nodes in ascending order with their in-bag samples, about ``batch_size`` samples at a time."""
        rows_by_node, buffered_size = {}, 0
        for node, row_idx in top_nodes.arrivals(self.points, is_target):
            rows_by_node[node], buffered_size = row_idx, buffered_size + max(
                len(row_idx), _MIN_CAPACITY
            )
            if buffered_size >= batch_size:
                yield from self._sampled(top_nodes, rows_by_node)
                rows_by_node, buffered_size = {}, 0
        if rows_by_node:
            yield from self._sampled(top_nodes, rows_by_node)

    def _sampled(
        self, top_nodes: NodeTable, rows_by_node: dict[int, np.ndarray]
    ) -> Iterator[tuple[np.ndarray, NodeSamples]]:
        node_idx = np.array(list(rows_by_node))
        sizes = np.array(list(map(len, rows_by_node.values())))
        row_idx = np.concatenate(list(rows_by_node.values()))
        weights = self.copies[row_idx]
        if (uses_bootstrap := top_nodes["bootstrap"][node_idx]).any():
            hashes = splitmix64(
                np.repeat(top_nodes["seed"][node_idx], sizes) ^ self.draws[row_idx]
            )
            weights = np.where(
                np.repeat(uses_bootstrap, sizes),
                bootstrap_counts(weights, hashes[None])[0],
                weights,
            )
        in_bag_idx = np.flatnonzero(weights != 0)
        sizes = np.diff(in_bag_idx.searchsorted(np.cumsum(sizes)), prepend=0)
        if len(in_bag_idx):
            yield node_idx[sizes > 0], NodeSamples(
                self, row_idx[in_bag_idx], weights[in_bag_idx], sizes[sizes > 0]
            )


@cache
def _poisson_quantiles() -> np.ndarray:
    rates = np.arange(_MAX_TABULATED_COPIES + 1.0)[:, None]
    counts = np.arange(1, 3 * _MAX_TABULATED_COPIES)
    cdfs = np.cumsum(
        np.cumprod(np.hstack([np.exp(-rates), rates / counts]), axis=1), axis=1
    )
    probabilities = (np.arange(2**_QUANTILE_BITS) + 0.5) / 2**_QUANTILE_BITS
    return np.array([cdf.searchsorted(probabilities) for cdf in cdfs], np.uint8)


def bootstrap_counts(copies: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return Poisson bootstrap counts for each tree and row, with ``copies`` as the rate (Oza and Russell 2001).

    ``hashes`` has one row per tree. Large rates use the normal approximation, corrected for skew.
    """
    clipped_copies = np.minimum(copies, _MAX_TABULATED_COPIES).astype(np.intp)
    counts = _poisson_quantiles()[
        clipped_copies, (hashes >> 64 - _QUANTILE_BITS).view(np.int64)
    ].astype(float)
    is_large = copies > _MAX_TABULATED_COPIES
    normal = np.sqrt(-2 * np.log1p(-hash_to_uniform(hashes[:, is_large]))) * np.cos(
        2 * np.pi * hash_to_uniform(~hashes[:, is_large])
    )
    counts[:, is_large] = np.rint(
        copies[is_large] + np.sqrt(copies[is_large]) * normal + (normal**2 - 1) / 6
    ).clip(0)
    return counts


def node_seeds(tree_seeds: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Derive each node's random seed from its tree's seed and its ID."""
    return splitmix64(tree_seeds ^ node_ids).view(np.int64)


def feature_priorities(
    seeds: np.ndarray, max_features: np.ndarray, n_features: int
) -> np.ndarray:
    """Return a priority for each node and feature: 0 if the feature is sampled, otherwise its fallback sort key.

    A node evaluates the non-constant features with the lowest priority value, so it falls back to the next feature
    when all sampled ones are constant.
    """
    if (max_features >= n_features).all():
        return np.zeros((len(seeds), n_features), np.int64)
    priorities = (splitmix64(seeds[:, None] + np.arange(n_features)) >> 1).view(
        np.int64
    )
    return priorities * (
        priorities
        > np.take_along_axis(np.sort(priorities), max_features[:, None] - 1, axis=1)
    )


def random_split_fractions(seeds: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the position of each random split as a fraction of the feature's range within the node."""
    return hash_to_uniform(seeds - 1 - features)


class _LabelledSamples(Protocol):
    labels: np.ndarray


@dataclass(frozen=True)
class NodeSamples:
    """The samples of several nodes, stored contiguously by node. ``sizes`` holds the counts; no node is empty."""

    rows: _LabelledSamples
    row: np.ndarray
    weight: np.ndarray
    sizes: np.ndarray

    @classmethod
    def gather(
        cls,
        rows: _LabelledSamples,
        row_idx: np.ndarray,
        node_idx: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[np.ndarray, NodeSamples]:
        """Group samples by node, returning the distinct nodes in ascending order and their samples."""
        order = np.argsort(node_idx, kind="stable")
        starts = run_starts(node_idx[order])
        return node_idx[order[starts]], cls(
            rows, row_idx[order], weights[order], np.diff(starts, append=len(order))
        )

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def labels(self) -> np.ndarray:
        return self.rows.labels[self.row]

    def places(self, node_idx: np.ndarray) -> np.ndarray | slice:
        """Return the sample indices of the given nodes, which must be in ascending order."""
        return (
            slice(None)
            if len(node_idx) == len(self.sizes)
            else concat_ranges(self.starts[node_idx], self.sizes[node_idx])
        )

    def of_nodes(self, node_slice: slice) -> NodeSamples:
        """Return the samples of a contiguous range of nodes."""
        sample_slice = slice(
            self.starts[node_slice.start],
            self.starts[node_slice.start] + self.sizes[node_slice].sum(),
        )
        return NodeSamples(
            self.rows,
            self.row[sample_slice],
            self.weight[sample_slice],
            self.sizes[node_slice],
        )

    def per_node(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-sample values by node using ``ufunc``."""
        return ufunc.reduceat(values, self.starts, axis=-1)

    def per_member(self, values: np.ndarray) -> np.ndarray:
        """Repeat each node's value for all of its samples."""
        return np.repeat(values, self.sizes)

    def label_summary(self) -> dict[str, np.ndarray]:
        """Return each node's weighted row count and label sum, and its minimum and maximum label."""
        return {
            "n_rows": self.per_node(np.add, self.weight),
            "label_sum": self.per_node(np.add, self.weight * self.labels),
            "lowest": self.per_node(np.minimum, self.labels),
            "highest": self.per_node(np.maximum, self.labels),
        }

    def residuals(self, label_mean: np.ndarray, label_range: np.ndarray) -> np.ndarray:
        """Center labels on their node's mean and scale by its range, to avoid precision loss when summing."""
        return (self.labels - self.per_member(label_mean)) / self.per_member(
            np.where(label_range > 0, label_range, 1)
        )

    def ranks(self, feature: int, sample_idx: np.ndarray | slice) -> np.ndarray:
        """Return one feature's ranks for the selected samples of a ``RowBlock``."""
        return self.rows.points.ranks[feature].take(self.row[sample_idx])
