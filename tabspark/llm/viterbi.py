"""Batched Viterbi decoding (Viterbi 1967) with a constant penalty for every label transition.

Sequences are split into segments that are processed in lockstep, so a very long sequence takes no more steps than a
short one. Each segment starts from a guessed initial state and is recomputed until that state matches the final state
of the previous segment. The effect of the initial state decays quickly, so two passes are nearly always enough. Scores
are integers, which makes the result exact.
"""

from __future__ import annotations

import numpy as np

from tabspark.functions.matrices import concat_ranges

SEGMENT_LENGTH = 128


def decode_spans(
    scores: np.ndarray, items: np.ndarray, offsets: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the same-label spans of the best paths, in order, as an array with three rows: start, end and label.

    ``scores[label, items[position]]`` is a label's score at a position, and consecutive ``offsets`` delimit a sequence.
    Ties go to the path that ends in the lower label, then to the one that switched to that label earlier.
    """
    best_labels, switched = _forward_pass(scores, items, offsets, penalty)
    span_starts = np.empty(len(items), np.intp)
    for label in np.flatnonzero(np.bincount(best_labels)):
        switch_positions = np.flatnonzero(switched[label])
        best_positions = np.flatnonzero(best_labels == label)
        span_starts[best_positions] = switch_positions[
            switch_positions.searchsorted(best_positions, "right") - 1
        ]

    is_end = np.zeros(len(items) + 1, bool)
    starts = offsets[:-1]
    ends = offsets[1:]
    while len(active := np.flatnonzero(ends > starts)):
        is_end[ends[active]] = True
        starts = starts[active]
        ends = span_starts[ends[active] - 1]
    ends = np.flatnonzero(is_end)
    return np.array([span_starts[ends - 1], ends, best_labels[ends - 1]])


def _forward_pass(
    scores: np.ndarray, items: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best label at each position, and a mask of where each label's best path switches to that label."""
    n_segments = -(-np.diff(offsets) // SEGMENT_LENGTH)
    segment_index = concat_ranges(np.zeros_like(n_segments), n_segments)
    starts = np.repeat(offsets[:-1], n_segments) + segment_index * SEGMENT_LENGTH
    lengths = np.minimum(np.repeat(offsets[1:], n_segments) - starts, SEGMENT_LENGTH)
    best_labels = np.empty(len(items), np.intp)
    switched = np.empty((len(scores), len(items)), bool)

    initial_states = np.zeros((len(scores), len(starts)), scores.dtype)
    pending = np.arange(len(starts))
    while len(pending):
        pending = pending[np.argsort(-lengths[pending], kind="stable")]
        states = initial_states.take(pending, axis=1)
        pending_starts = starts[pending]
        for step, n_active in enumerate(
            np.searchsorted(-lengths[pending], -np.arange(lengths[pending[0]]))
        ):
            positions = pending_starts[:n_active] + step
            relative_scores = states[:, :n_active]
            switched[:, positions] = relative_scores < -penalty
            totals = np.maximum(relative_scores, -penalty) + scores.take(
                items[positions], axis=1
            )
            best_labels[positions] = totals.argmax(axis=0)
            relative_scores[:] = totals - totals.max(axis=0)
        has_successor = np.append(segment_index, 0)[pending + 1] > 0
        successors = pending[has_successor] + 1
        states = states[:, has_successor]
        pending = successors[(initial_states[:, successors] != states).any(axis=0)]
        initial_states[:, successors] = states
    switched[:, starts[segment_index == 0]] = True
    return best_labels, switched
