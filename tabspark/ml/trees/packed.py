"""Bit-packed samples of small nodes, and the best-split search over them.

Each feature uses only the bits its ranks need. Partitioning a node therefore moves few bytes, one bitwise operation
shows which of dozens of features are non-constant, and binary features can be aggregated several at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tabspark.functions.matrices import (
    distinct,
    split_by_size,
    concat_ranges,
    run_starts,
)
from tabspark.ml.trees.members import (
    ENTRIES_PER_BATCH,
    TIE_TOLERANCE,
    NodeSamples,
    random_split_fractions,
    feature_priorities,
)
from tabspark.ml.trees.parcels import RankEncodedMatrix

_WORD_BITS = 64

# Aggregate by rank with a histogram instead of a sort when there are at most this many possible ranks per sample.
_SLOTS_PER_SAMPLE = 3


@dataclass(frozen=True)
class PackedRows:
    """Labeled rows bit-packed into the columns of ``words``. ``word``, ``shift`` and ``mask`` locate each feature's rank.

    ``first`` holds each feature's offset into ``values``. ``flags`` lists the binary features, which are packed first.
    """

    words: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    first: np.ndarray
    word: np.ndarray
    shift: np.ndarray
    mask: np.ndarray
    flags: np.ndarray

    @classmethod
    def of(cls, parts: Sequence[RankEncodedMatrix], labels: np.ndarray) -> PackedRows:
        """Concatenate the rows of all parts in order and bit-pack them."""
        n_features = parts[0].shape[0]
        n_rows = [part.shape[1] for part in parts]
        values = [
            distinct(np.concatenate([part.values_of(feature) for part in parts]))
            for feature in range(n_features)
        ]
        n_bits = np.array(
            [(len(feature_values) - 1).bit_length() for feature_values in values]
        )
        bit_offsets = np.zeros(n_features, np.int64)
        end = 0
        for feature in np.argsort(n_bits, kind="stable"):
            bit_offsets[feature] = (
                end
                if end % _WORD_BITS + n_bits[feature] <= _WORD_BITS
                else end + -end % _WORD_BITS
            )
            end = bit_offsets[feature] + n_bits[feature]
        word_idx, shift = np.divmod(bit_offsets, _WORD_BITS)

        words = np.zeros((word_idx.max() + 1, len(labels)), np.int64)
        n_values = np.diff([part.bounds for part in parts]).T
        for feature in np.flatnonzero(n_bits):
            ranks = np.concatenate(
                [part.ranks[feature] for part in parts], dtype=np.int64
            )
            if n_values[feature].min() < len(values[feature]):
                ranks += np.repeat(
                    np.cumsum(n_values[feature]) - n_values[feature], n_rows
                )
                ranks = values[feature].searchsorted(
                    np.concatenate([part.values_of(feature) for part in parts])
                )[ranks]
            words[word_idx[feature]] |= ranks << shift[feature]
        value_offsets = np.cumsum([0, *map(len, values)])
        binary_features = np.flatnonzero(n_bits == 1)
        return cls(
            words,
            labels,
            np.concatenate(values),
            value_offsets,
            word_idx,
            shift,
            (1 << n_bits) - 1,
            binary_features,
        )

    def take(self, row_idx: np.ndarray) -> PackedRows:
        """Return the rows at the given indices."""
        return replace(
            self,
            words=self.words.take(row_idx, axis=1),
            labels=self.labels.take(row_idx),
        )

    def ranks(
        self, words: np.ndarray, feature: int, indices: np.ndarray | slice
    ) -> np.ndarray:
        """Extract one feature's ranks from the selected columns of ``words``."""
        return (words[self.word[feature]][indices] >> self.shift[feature]) & self.mask[
            feature
        ]


class SplitConstraints(NamedTuple):
    """Per-node statistics and hyperparameters used by the split search."""

    n_rows: np.ndarray
    value: np.ndarray
    spread: np.ndarray
    min_leaf: np.ndarray
    n_drawn: np.ndarray
    seed: np.ndarray


class Splits(NamedTuple):
    """Splits with thresholds between the ranks ``below`` and ``above``. Ranks up to ``last_left`` go to the left child."""

    node: np.ndarray
    feature: np.ndarray
    gain: np.ndarray
    last_left: np.ndarray
    below: np.ndarray
    above: np.ndarray


class SplitSearch:
    """Best-split search for nodes whose samples are exactly the rows of their ``PackedRows``, in order.

    ``sums`` holds one complex number per sample, with its weight as the real part and its weighted residual as the
    imaginary part. Gains are normalized per row until a split is chosen.
    """

    def __init__(
        self, samples: NodeSamples, rules: SplitConstraints, random_splits: bool
    ) -> None:
        self.members = samples
        self.rows = samples.rows
        self.rules = rules
        self.random_cuts = random_splits
        residuals = (
            self.rows.labels - samples.per_member(rules.value)
        ) / samples.per_member(rules.spread)
        self.sums = np.empty(len(residuals), complex)
        weighted_residuals = samples.weight * residuals
        self.sums.real, self.sums.imag = samples.weight, weighted_residuals
        self.tie = (
            TIE_TOLERANCE
            * samples.per_node(np.add, weighted_residuals * residuals)
            / rules.n_rows
        )
        self.best = np.zeros(len(samples.sizes))
        self.in_all, self.in_any = (
            samples.per_node(ufunc, self.rows.words)
            for ufunc in (np.bitwise_and, np.bitwise_or)
        )

    def chosen(self) -> tuple[Splits, np.ndarray]:
        """Return the best split and its threshold for each node that has a valid split."""
        rows, feature_mask = self.rows, self._tried()
        candidates = [Splits(*[np.empty(0, np.intp)] * len(Splits._fields))]
        with np.errstate(divide="ignore", invalid="ignore"):
            for feature in np.flatnonzero(feature_mask.any(axis=1) & (rows.mask > 1)):
                find_splits = self._random_cut if self.random_cuts else self._all_cuts
                candidates.append(
                    find_splits(feature, np.flatnonzero(feature_mask[feature]))
                )
            candidates += self._flag_cuts(feature_mask[rows.flags])
        splits = Splits(*map(np.concatenate, zip(*candidates)))
        tied_idx = np.flatnonzero(splits.gain >= (self.best - self.tie)[splits.node])
        tied_idx = tied_idx[
            np.argsort(
                splits.node[tied_idx] * len(feature_mask) + splits.feature[tied_idx],
                kind="stable",
            )
        ]
        best_idx = tied_idx[run_starts(splits.node[tied_idx])]
        splits = Splits(*(column[best_idx] for column in splits))
        thresholds = self._thresholds(
            splits.node, splits.feature, splits.below, splits.above
        )
        return (
            splits._replace(gain=splits.gain * self.rules.n_rows[splits.node]),
            thresholds,
        )

    def children(self, splits: Splits) -> NodeSamples:
        """Return the samples of all left children, followed by all right children. Samples in leaves are dropped."""
        samples = self.members
        sizes = self.members.sizes[splits.node]
        sample_idx, bits = self._bits(splits.node, splits.feature)
        goes_right = bits > np.repeat(
            splits.last_left << self.rows.shift[splits.feature], sizes
        ).view(np.uint64)
        n_right = np.add.reduceat(goes_right, np.cumsum(sizes) - sizes, dtype=np.intp)
        order = np.concatenate(
            [sample_idx.compress(~goes_right), sample_idx.compress(goes_right)]
        )
        return NodeSamples(
            self.rows,
            order,
            samples.weight.take(order),
            np.concatenate([sizes - n_right, n_right]),
        )

    def _bits(
        self, node_idx: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sample indices and their masked, unshifted feature bits, concatenated over (node, feature) pairs."""
        rows = self.rows
        sizes = self.members.sizes[node_idx]
        sample_idx = concat_ranges(self.members.starts[node_idx], sizes)
        bits = rows.words.take(
            sample_idx + np.repeat(rows.word[features] * len(rows.labels), sizes)
        )
        bits &= np.repeat((rows.mask << rows.shift)[features], sizes)
        return sample_idx, bits.view(np.uint64)

    def _tried(self) -> np.ndarray:
        """Return a (feature, node) boolean mask of the features that each node evaluates."""
        rows, rules = self.rows, self.rules
        feature_mask = (
            (self.in_all ^ self.in_any)[rows.word] & (rows.mask << rows.shift)[:, None]
        ) != 0
        if (rules.n_drawn < len(feature_mask)).any():
            sampling_nodes = np.flatnonzero(feature_mask.sum(axis=0) > 1)
            priorities = feature_priorities(
                rules.seed[sampling_nodes],
                rules.n_drawn[sampling_nodes],
                len(feature_mask),
            ).T
            feature_mask[:, sampling_nodes] &= priorities == np.where(
                feature_mask[:, sampling_nodes], priorities, np.iinfo(np.int64).max
            ).min(axis=0)
        # All splits of a two-sample node are equivalent, so only the first feature needs evaluating.
        two_sample_nodes = np.flatnonzero(
            (self.members.sizes == 2) & feature_mask.any(axis=0)
        )
        first_feature = feature_mask[:, two_sample_nodes].argmax(axis=0)
        feature_mask &= self.members.sizes != 2
        feature_mask[first_feature, two_sample_nodes] = True
        return feature_mask

    def _thresholds(
        self,
        node_idx: np.ndarray,
        feature: np.ndarray | int,
        below: np.ndarray,
        above: np.ndarray,
    ) -> np.ndarray:
        low, high = (
            self.rows.values[self.rows.first[feature] + rank] for rank in (below, above)
        )
        fraction = (
            random_split_fractions(self.rules.seed[node_idx], feature)
            if self.random_cuts
            else 0.5
        )
        threshold = (1 - fraction) * low + fraction * high
        return np.where((threshold >= low) & (threshold < high), threshold, low)

    def _all_cuts(self, feature: int, node_idx: np.ndarray) -> Splits:
        """Return the best candidates among all splits of a feature. Each node gets a slot range for its possible ranks."""
        rows = self.rows
        sample_idx = self.members.places(node_idx)
        low, high = (
            rows.ranks(words, feature, node_idx) for words in (self.in_all, self.in_any)
        )
        ends = np.cumsum(high - low + 1)
        slot_offsets = ends - high - 1
        sample_slots = rows.ranks(rows.words, feature, sample_idx)
        sample_slots += np.repeat(slot_offsets, self.members.sizes[node_idx])
        slots, left_sums = _cumulative_sums_by_slot(
            sample_slots, ends[-1], self.sums[sample_idx]
        )

        bounds = np.concatenate(([0], slots.searchsorted(ends)))
        starts = bounds[:-1]
        counts = bounds[1:] - bounds[:-1]
        left_sums -= np.repeat(left_sums[starts - 1] * (starts > 0), counts)
        gain = _split_gains(
            left_sums,
            np.repeat(self.rules.n_rows[node_idx], counts),
            np.repeat(self.rules.min_leaf[node_idx], counts),
        )
        self.best[node_idx] = best_gain = np.maximum(
            self.best[node_idx], np.maximum.reduceat(gain, starts)
        )
        tied_idx = np.flatnonzero(
            gain >= np.repeat(best_gain - self.tie[node_idx], counts)
        )
        node_pos = starts.searchsorted(tied_idx, "right") - 1
        below = slots[tied_idx] - slot_offsets[node_pos]
        above = slots[tied_idx + 1] - slot_offsets[node_pos]
        return Splits(
            node_idx[node_pos],
            np.full(len(tied_idx), feature),
            gain[tied_idx],
            below,
            below,
            above,
        )

    def _random_cut(self, feature: int, node_idx: np.ndarray) -> Splits:
        """Evaluate one random split of a feature per node and return the best candidates."""
        rows = self.rows
        sample_idx = self.members.places(node_idx)
        sizes = self.members.sizes[node_idx]
        ranks = rows.ranks(rows.words, feature, sample_idx)
        starts = np.cumsum(sizes) - sizes
        low = np.minimum.reduceat(ranks, starts)
        high = np.maximum.reduceat(ranks, starts)
        values = rows.values[rows.first[feature] : rows.first[feature + 1]]
        last_left = (
            values.searchsorted(self._thresholds(node_idx, feature, low, high), "right")
            - 1
        )
        left_sums = np.add.reduceat(
            self.sums[sample_idx] * (ranks <= np.repeat(last_left, sizes)), starts
        )
        tied_idx, gain = self._contenders(node_idx, left_sums)
        return Splits(
            node_idx[tied_idx],
            np.full(len(tied_idx), feature),
            gain,
            last_left[tied_idx],
            low[tied_idx],
            high[tied_idx],
        )

    def _flag_cuts(self, feature_mask: np.ndarray) -> Iterator[Splits]:
        """Yield the best candidates among binary features, aggregating 1, 4 or 8 at a time, whichever is cheapest."""
        binary_idx, node_idx = np.divmod(np.flatnonzero(feature_mask), len(self.best))
        if not len(node_idx):
            return
        sizes = self.members.sizes[node_idx]
        features = self.rows.flags[binary_idx]
        costs = {
            n_bits: len(feature_mask)
            / n_bits
            * (2 * len(self.sums) + (len(self.best) << n_bits))
            for n_bits in (4, 8)
        }
        if min(costs.values()) < 5 * sizes.sum():
            left_sums = self._sums_without_flags(min(costs, key=costs.get))[
                binary_idx, node_idx
            ]
        else:
            left_sums = np.empty(len(node_idx), complex)
            for batch in split_by_size(sizes, ENTRIES_PER_BATCH):
                sample_idx, bits = self._bits(node_idx[batch], features[batch])
                left_sums[batch] = np.add.reduceat(
                    self.sums[sample_idx] * (bits == 0),
                    np.cumsum(sizes[batch]) - sizes[batch],
                )
        tied_idx, gain = self._contenders(node_idx, left_sums)
        zeros = np.zeros(len(tied_idx), np.intp)
        yield Splits(
            node_idx[tied_idx], features[tied_idx], gain, zeros, zeros, zeros + 1
        )

    def _sums_without_flags(self, n_bits: int) -> np.ndarray:
        """For each binary feature and node, total ``sums`` over the samples that have the feature's lower value."""
        n_nodes = len(self.best)
        codes = np.arange(1 << n_bits)
        is_unset = ((codes >> np.arange(n_bits)[:, None]) & 1 == 0).astype(float)
        node_idx = self.members.per_member(np.arange(n_nodes))
        group_sums = []
        for bit_offset in range(0, len(self.rows.flags), n_bits):
            sample_codes = (
                self.rows.words[bit_offset // _WORD_BITS] >> bit_offset % _WORD_BITS
            ) & codes[-1]
            histogram = np.zeros(len(codes) * n_nodes, complex)
            np.add.at(histogram, sample_codes * n_nodes + node_idx, self.sums)
            group_sums.append(is_unset @ histogram.view(float).reshape(len(codes), -1))
        return np.concatenate(group_sums).view(complex)

    def _contenders(
        self, node_idx: np.ndarray, left_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update each node's best gain and return the indices and gains of the splits that tie with it."""
        gain = _split_gains(
            left_sums, self.rules.n_rows[node_idx], self.rules.min_leaf[node_idx]
        )
        np.maximum.at(self.best, node_idx, gain)
        tied_idx = np.flatnonzero(gain >= (self.best - self.tie)[node_idx])
        return tied_idx, gain[tied_idx]


def _cumulative_sums_by_slot(
    sample_slots: np.ndarray, n_slots: int, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the occupied slots in ascending order and the cumulative total of ``sums`` through each."""
    if n_slots <= _SLOTS_PER_SAMPLE * len(sample_slots):
        histogram = np.zeros(n_slots, complex)
        np.add.at(histogram, sample_slots, sums)
        slots = np.flatnonzero(histogram.real > 0)
        return slots, np.cumsum(histogram.take(slots))
    n_bits = len(sample_slots).bit_length()
    sort_keys = sample_slots << n_bits | np.arange(len(sample_slots))
    sort_keys.sort()
    sample_slots = sort_keys >> n_bits
    run_ends = np.flatnonzero(
        np.concatenate((sample_slots[1:] != sample_slots[:-1], [True]))
    )
    return sample_slots.take(run_ends), np.cumsum(
        sums.take(sort_keys & (1 << n_bits) - 1)
    ).take(run_ends)


def _split_gains(
    left_sums: np.ndarray, n_rows: np.ndarray, min_leaf: np.ndarray
) -> np.ndarray:
    """Compute each split's per-row gain from its left-child sums, or -inf if a child's weight is below ``min_leaf``."""
    right_weight = n_rows - left_sums.real
    gain = left_sums.imag**2 / (left_sums.real * right_weight)
    gain[np.flatnonzero((left_sums.real < min_leaf) | (right_weight < min_leaf))] = (
        -np.inf
    )
    return gain
