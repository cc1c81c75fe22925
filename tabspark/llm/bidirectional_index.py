"""A bidirectional FM-index of a delimited vocabulary (Lam et al. 2009), with vectorised search over many words.

A match is a pair of equally sized suffix array intervals: one for the pattern in the text, and one for the reversed
pattern in the reversed text. Extending either by a symbol narrows the other, so a match can be extended at both ends.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tabspark.llm.batches import sizes_to_offsets
from tabspark.llm.fm_index import suffix_array

LEFT, RIGHT = -1, 1

# Reserved symbols for the end of the text and the word delimiter. Character codes start after these.
_END, _DELIMITER = 0, 1

# Row indices of a match array: the interval start in each index, and the interval size.
_FORWARD, _BACKWARD, _SIZE = range(3)


class _BwtWaveletMatrix:
    """A Burrows-Wheeler transform stored as a wavelet matrix, highest bit first, that also counts smaller symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        first_rows = sizes_to_offsets(np.bincount(symbols))[:-1]
        self.levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_one = symbols >> bit & 1 == 1
            self.levels.append(
                (bit, sizes_to_offsets(is_one), len(symbols) - is_one.sum())
            )
            symbols = np.concatenate(
                (symbols.compress(~is_one), symbols.compress(is_one))
            )
        self.leaves = symbols
        self.to_rows = first_rows - np.unique(symbols, return_index=True)[1]

    def follow(
        self,
        start: np.ndarray,
        paired_start: np.ndarray,
        size: np.ndarray,
        symbols: np.ndarray,
    ) -> list[np.ndarray]:
        """Prepend each match's symbol in this index's text, and return both new interval starts and the new size."""
        for bit, ones_before, n_zeros in self.levels:
            rank = ones_before[start]
            is_one = symbols >> bit & 1 == 1
            n_ones = ones_before[start + size] - rank
            start = np.where(is_one, n_zeros + rank, start - rank)
            paired_start = paired_start + is_one * (size - n_ones)
            size = np.where(is_one, n_ones, size - n_ones)
        return [start + self.to_rows[symbols], paired_start, size]

    def branch(
        self, start: np.ndarray, paired_start: np.ndarray, size: np.ndarray
    ) -> list[np.ndarray]:
        """Extend each match by every symbol that precedes it in this index's text.

        Returns the source match index and the symbol of each extension, then the same arrays as ``follow``.
        """
        source = np.arange(len(start))
        for _, ones_before, n_zeros in self.levels:
            rank = ones_before[start]
            n_ones = ones_before[start + size] - rank
            zeros = (source, start - rank, paired_start, size - n_ones)
            ones = (source, n_zeros + rank, paired_start, n_ones)
            children = np.concatenate([zeros, ones], axis=1)
            children[2, len(start) :] += size - n_ones
            source, start, paired_start, size = children.compress(
                children[3] > 0, axis=1
            )
        symbols = self.leaves[start]
        return [source, symbols, start + self.to_rows[symbols], paired_start, size]


class BidirectionalIndex:
    """An index of distinct words, each enclosed by two delimiters."""

    def __init__(self, words: Sequence[str]) -> None:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        codes = np.cumsum(np.bincount(code_points) > 0) + _DELIMITER
        self.text = np.append(np.insert(codes[code_points], offsets, _DELIMITER), _END)
        self.delimiters = offsets + np.arange(len(offsets))

        reversed_text = np.append(self.text[-2::-1], _END)
        suffixes = suffix_array(self.text)
        self._transforms = {
            LEFT: _BwtWaveletMatrix(self.text[suffixes - 1]),
            RIGHT: _BwtWaveletMatrix(reversed_text[suffix_array(reversed_text) - 1]),
        }
        self._word_of_row = self.delimiters.searchsorted(
            suffixes[: len(self.delimiters) + 1]
        )

    def one_edit_away(
        self, words: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
    ) -> np.ndarray:
        """Return pairs of a query word and a word one substitution or insertion away, as two rows of word ids.

        The first ``n_left`` and last ``n_right`` characters must match, and the first mismatch must lie between them.
        The longer of the two parts is matched exactly, from its inner end outwards. The search then reverses direction
        and covers the rest of the word, allowing one edit.
        """
        edit_start = self.delimiters[words] + 1 + n_left
        edit_end = self.delimiters[words + 1] - n_right
        pairs = []
        for step, mask in ((RIGHT, n_left >= n_right), (LEFT, n_left < n_right)):
            query = np.flatnonzero(mask)
            inner_end = (edit_start - 1 if step == RIGHT else edit_end)[query]
            full_intervals = np.repeat([[0], [0], [len(self.text)]], len(query), axis=1)
            matched, matches = self._to_delimiter(full_intervals, inner_end, -step)
            query = query[matched]
            # A character may also be inserted at the end of the word.
            edit_range = edit_start[query], edit_end[query] + (n_right[query] == 0)
            source, matches, resume_pos = self._with_one_error(
                matches, inner_end[matched] + step, step, *edit_range
            )
            matched, matches = self._to_delimiter(matches, resume_pos, step)
            pairs.append(
                [words[query[source[matched]]], self._word_of_row[matches[_FORWARD]]]
            )
        return np.concatenate(pairs, axis=1)

    def _to_delimiter(
        self, matches: np.ndarray, pos: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each match with the text from ``pos`` up to and including the next delimiter.

        Returns the indices of the matches that still occur, and their extended intervals.
        """
        source = np.arange(len(pos))
        row_order = _direction_order(step)
        matched, results = [source[:0]], [matches[:, :0]]
        while len(source):
            symbols = self.text[pos]
            matches = np.array(
                self._transforms[step].follow(*matches[row_order], symbols)
            )[row_order]
            done, active = (
                (matches[_SIZE] > 0) & ((symbols == _DELIMITER) == at_end)
                for at_end in (True, False)
            )
            matched.append(source[done])
            results.append(matches[:, done])
            source, matches, pos = (
                source[active],
                matches[:, active],
                pos[active] + step,
            )
        return np.concatenate(matched), np.concatenate(results, axis=1)

    def _with_one_error(
        self,
        matches: np.ndarray,
        pos: np.ndarray,
        step: int,
        edit_start: np.ndarray,
        edit_end: np.ndarray,
    ) -> list[np.ndarray]:
        """Extend matches from ``pos`` through the edit range, branching on every edit that some indexed word has there.

        Returns each branch's source index, its match, and the text position to resume from. An inserted character must
        differ from the one it precedes, so that a doubled character is found only once.
        """
        source, row_order = np.arange(len(pos)), _direction_order(step)
        branches = [(source[:0], matches[:, :0], pos[:0])]
        while len(source):
            parent, symbols, *extended = self._transforms[step].branch(
                *matches[row_order]
            )
            source, matches, pos = (
                source[parent],
                np.array(extended)[row_order],
                pos[parent],
            )
            insert_pos = pos + (step == LEFT)
            can_replace, can_insert, can_continue = (
                (edit_start[source] <= index) & (index < edit_end[source])
                for index in (pos, insert_pos, insert_pos + step)
            )
            replaced = (
                can_replace
                & (symbols != self.text[pos])
                & (np.minimum(symbols, self.text[pos]) > _DELIMITER)
            )
            inserted = (
                can_insert & (symbols != self.text[insert_pos]) & (symbols > _DELIMITER)
            )
            branches.append(
                (source[replaced], matches[:, replaced], pos[replaced] + step)
            )
            branches.append((source[inserted], matches[:, inserted], pos[inserted]))
            exact = can_continue & (symbols == self.text[pos])
            source, matches, pos = source[exact], matches[:, exact], pos[exact] + step
        return [np.concatenate(parts, axis=-1) for parts in zip(*branches)]


def _direction_order(step: int) -> list[int]:
    """Return the row order that puts the index extending in this direction first. The order is its own inverse."""
    return (
        [_FORWARD, _BACKWARD, _SIZE] if step == LEFT else [_BACKWARD, _FORWARD, _SIZE]
    )
