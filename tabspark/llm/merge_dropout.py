"""Seeded BPE-dropout (Provilkov, Emelianenko and Voita 2020) over a SentencePiece vocabulary.

A text starts as single characters. Adjacent pairs that form a piece are added to a priority queue, and the best-ranked
pair is merged (the leftmost on a tie) until the queue is empty. A candidate is dropped if a hash of the text's key, its
position and its piece falls below the dropout rate. Without dropout, the result matches SentencePiece's segmentation.

No merge can span two characters that are never adjacent in any piece. Each text therefore splits into short,
independent segments, whose queues are processed together with vectorised NumPy operations.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tabspark.functions.matrices import concat_ranges
from tabspark.llm.batches import (
    to_binary_array,
    as_lists,
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_utf8_buffer,
)

# Longer segments would be stragglers in the vectorised loop, so each is merged separately using a heap.
LONGEST_IN_STEP = 48

_NONE = -1
_EMPTY = np.iinfo(np.int64).max
_PLACE_BITS = 32
_WORD_MASK = 2**64 - 1


class Vocabulary:
    """Lookup tables for the pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.n_pieces = n = model.vocab_size()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = {
            model.id_to_piece(i).replace("▁", " "): i
            for i in range(n)
            if not any(check(i) for check in special_checks)
        }
        fallback_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, fallback_ids)):
            raise ValueError(
                "the model has no byte fallback, so it cannot encode every text without loss"
            )
        id_to_bytes = {i: piece.encode() for piece, i in ids.items()} | {
            i: bytes([b]) for b, i in enumerate(fallback_ids)
        }
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(n)], pa.large_binary()
        )
        self.sizes = np.diff(to_utf8_buffer(self.spellings)[1])
        self.ranks = np.unique(
            [-model.get_score(i) for i in range(n)], return_inverse=True
        )[1]
        self.of_byte = np.array(
            [ids.get(chr(b), i) if b < 128 else i for b, i in enumerate(fallback_ids)]
        )
        self.characters = pd.Series(
            {ord(piece): i for piece, i in ids.items() if len(piece) == 1}
        )
        adjacent_pairs = {
            ids[a] * n + ids[b]: _NONE
            for piece in ids
            for a, b in pairwise(piece)
            if {a, b} <= ids.keys()
        }
        splits = (
            (piece[:pos], piece[pos:], i)
            for piece, i in ids.items()
            for pos in range(1, len(piece))
        )
        self.merges = adjacent_pairs | {
            ids[a] * n + ids[b]: i for a, b, i in splits if a in ids and b in ids
        }
        self.pairs, self.merged = pd.Index(list(self.merges)), np.array(
            [*self.merges.values(), _NONE]
        )

    def encode(self, texts: pa.Array, keys: pa.Array, dropout: float) -> pa.Array:
        """Encode each text as piece ids, using its 64-bit key to seed the dropout."""
        data, offsets = to_utf8_buffer(texts)
        text_ids = offsets_to_segment_ids(offsets)
        salts = keys.to_numpy()[text_ids] + (
            (np.arange(len(data)) - offsets[text_ids]) << _PLACE_BITS
        )
        pieces = _MergeQueues(
            self, self._characters(data), salts.view(np.uint64), dropout
        ).work_off(offsets)
        piece_starts = np.flatnonzero(pieces != _NONE)
        return as_lists(
            pieces[piece_starts].astype(np.int32),
            np.searchsorted(piece_starts, offsets),
        )

    def decode(self, pieces: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes. Control pieces and nulls produce no bytes."""
        data, offsets = to_utf8_buffer(self.spellings.take(pieces.flatten()))
        lengths = pieces.value_lengths().fill_null(0).to_numpy()
        return to_binary_array(data, offsets[sizes_to_offsets(lengths)])

    def _characters(self, data: np.ndarray) -> np.ndarray:
        """Return each character's piece id at its first byte. Out-of-vocabulary characters get one piece per byte."""
        pieces = self.of_byte[data]
        code_points = np.frombuffer(
            data[data >= 0x80].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_idx = self.characters.index.get_indexer(code_points.astype(np.int64))
        starts = np.flatnonzero(data >= 0xC0)[char_idx >= 0]
        known_ids = self.characters.to_numpy()[char_idx[char_idx >= 0]]
        pieces[concat_ranges(starts, self.sizes[known_ids])] = _NONE
        pieces[starts] = known_ids
        return pieces


class _MergeQueues:
    """Pending merges for a batch. Pieces and queue entries are indexed by the offset of their first byte."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        pieces: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ) -> None:
        self.vocabulary = vocabulary
        self.pieces = pieces
        self.salts = salts
        self.limit = int(dropout * 2**32)
        self.entries = np.full(len(pieces), _EMPTY)
        self.results = np.empty_like(pieces)
        self.previous = np.empty(len(pieces) + 1, np.int64)

    def _survives(self, salt, piece):
        """Return whether a merge candidate survives dropout. Accepts unsigned arrays or Python integers."""
        state = salt ^ piece
        state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9 & _WORD_MASK
        state = (state ^ state >> 27) * 0x94D049BB133111EB & _WORD_MASK
        return state >> 32 >= self.limit

    def _offer(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Enqueue adjacent pairs as merge candidates and return a mask of those found in the vocabulary's pair table."""
        vocab = self.vocabulary
        pair_idx = vocab.pairs.get_indexer(
            self.pieces[lefts] * vocab.n_pieces + self.pieces[rights]
        )
        self.results[lefts] = merged = vocab.merged[pair_idx]
        can_merge = (merged != _NONE) & self._survives(
            self.salts[lefts], merged.view(np.uint64)
        )
        self.entries[lefts] = np.where(
            can_merge, vocab.ranks[merged] << _PLACE_BITS | lefts, _EMPTY
        )
        self.previous[rights] = lefts
        return pair_idx >= 0

    def work_off(self, text_offsets: np.ndarray) -> np.ndarray:
        """Apply merges until every queue is empty, and return the pieces."""
        positions = np.flatnonzero(self.pieces != _NONE)
        continues_segment = np.zeros(len(self.pieces) + 1, bool)
        continues_segment[positions[1:]] = self._offer(positions[:-1], positions[1:])
        continues_segment[text_offsets] = False
        starts = positions[~continues_segment[positions]]
        self.entries[self.previous[starts[1:]]] = _EMPTY
        ends = np.append(starts[1:], len(self.pieces))
        for segment_idx in np.flatnonzero(ends - starts > LONGEST_IN_STEP):
            self._work_off_alone(slice(starts[segment_idx], ends[segment_idx]))
        while len(starts):
            best_entries = np.minimum.reduceat(self.entries, starts)
            active = np.flatnonzero(best_entries != _EMPTY)
            starts = starts[active]
            lefts = best_entries[active] & (2**_PLACE_BITS - 1)
            rights = lefts + self.vocabulary.sizes[self.pieces[lefts]]
            successors = rights + self.vocabulary.sizes[self.pieces[rights]]
            self.pieces[lefts], self.pieces[rights] = self.results[lefts], _NONE
            self.entries[lefts] = self.entries[rights] = _EMPTY
            with_prev = lefts.compress(continues_segment[lefts])
            with_next = np.flatnonzero(continues_segment[successors])
            self._offer(
                np.append(self.previous[with_prev], lefts[with_next]),
                np.append(with_prev, successors[with_next]),
            )
        return self.pieces

    def _work_off_alone(self, segment: slice) -> None:
        vocab = self.vocabulary
        pieces = self.pieces[segment].tolist()
        salts = self.salts[segment].tolist()
        heap = []
        prev_pos = [None] * len(pieces)
        next_pos = [None] * len(pieces)

        def push_candidate(left: int, right: int) -> None:
            prev_pos[right], next_pos[left] = left, right
            merged = vocab.merges.get(
                pieces[left] * vocab.n_pieces + pieces[right], _NONE
            )
            if merged != _NONE and self._survives(salts[left], merged):
                heapq.heappush(
                    heap,
                    (
                        int(vocab.ranks[merged]),
                        left,
                        right,
                        pieces[left],
                        pieces[right],
                        merged,
                    ),
                )

        for pair in pairwise(pos for pos, piece in enumerate(pieces) if piece != _NONE):
            push_candidate(*pair)
        while heap:
            _, left, right, left_piece, right_piece, merged = heapq.heappop(heap)
            if pieces[left] == left_piece and pieces[right] == right_piece:
                pieces[left], pieces[right], next_pos[left] = merged, _NONE, None
                if prev_pos[left] is not None:
                    push_candidate(prev_pos[left], left)
                if next_pos[right] is not None:
                    push_candidate(left, next_pos[right])
        self.pieces[segment], self.entries[segment] = pieces, _EMPTY
