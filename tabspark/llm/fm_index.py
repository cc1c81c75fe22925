"""An FM-index over integer sequences (Ferragina and Manzini 2000), with vectorised search over many phrases."""

from __future__ import annotations

import numpy as np

from tabspark.llm.batches import sizes_to_offsets, run_start_mask

# Suffix array entries are stored only for text positions that are a multiple of this.
SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    ranks = symbols.astype(np.int64)
    order = np.arange(len(symbols))
    tied_rows = np.arange(len(symbols))
    prefix_length = 1
    while len(tied_rows):
        suffixes = order[tied_rows]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied_rows] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows.compress(
            ~(is_run_start & np.append(is_run_start[1:], True))
        )
        prefix_length *= 2
    return order


class WaveletTree:
    """A wavelet tree with one bit vector per level (Claude, Navarro and Ordóñez 2015), lowest bit first.

    Each level stably partitions the symbols by its bit, zeros first, so the leaves end up in sorted order.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            words = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = sizes_to_offsets(np.bitwise_count(words))
            self.levels.append((words, ones_before, len(bits) - ones_before[-1]))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count of each symbol before its position, plus the total count of smaller symbols.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, (words, ones_before, n_zeros) in enumerate(self.levels):
            word = words[positions >> 6]
            bit_offset = (positions & 63).astype(np.uint64)
            ones = ones_before[positions >> 6] + np.bitwise_count(
                word & ((1 << bit_offset) - 1)
            )
            bits = (word >> bit_offset if symbols is None else symbols >> level) & 1
            positions = np.where(bits, n_zeros + ones, positions - ones)
        return positions


class FmIndex:
    """Stores a text's Burrows-Wheeler transform in a wavelet tree, along with a sampled suffix array.

    The text consists of non-negative integers and must end with a unique sentinel.
    """

    def __init__(self, text: np.ndarray) -> None:
        suffixes = suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffixes - 1])
        self.sampled_rows = np.flatnonzero(suffixes % SAMPLE_RATE == 0)
        self.samples = suffixes[self.sampled_rows]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for the phrases ``symbols[end - length:end]``, where -1 is a symbol not in the text.

        Returns each phrase's first matching suffix array row and its match count.
        """
        lows = np.zeros(len(ends), np.int64)
        highs = np.full(len(ends), self.size)
        active = np.arange(len(ends))
        for depth in range(1, lengths.max(initial=0) + 1):
            active = active[(lengths[active] >= depth) & (lows[active] < highs[active])]
            query_symbols = symbols[ends[active] - depth]
            lows[active] = self.transform.rank(lows[active], query_symbols)
            highs[active] = np.where(
                query_symbols < 0,
                lows[active],
                self.transform.rank(highs[active], query_symbols),
            )
        return lows, highs - lows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row, by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            sample_indices = np.minimum(
                np.searchsorted(self.sampled_rows, rows), len(self.samples) - 1
            )
            is_sampled = self.sampled_rows[sample_indices] == rows
            positions[pending[is_sampled]] = (
                self.samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.rank(rows[~is_sampled])
        return positions
