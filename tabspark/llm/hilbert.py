"""Hilbert curve indexing in any number of dimensions (Skilling 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (up to eight bits each) as big-endian bytes."""
    axes = np.array(coords.T, np.uint8, order="C")
    for bit in range(n_bits - 1, 0, -1):
        low_mask = np.uint8((1 << bit) - 1)
        for axis in axes:
            is_bit_set = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axes[0] ^= swap_mask | low_mask * is_bit_set
            axis ^= swap_mask
    # Interleaving the bits across the axes now gives the Gray code of the index.
    gray_bits = axes >> np.arange(n_bits, dtype=np.uint8)[::-1, None, None] & 1
    index_bits = np.bitwise_xor.accumulate(
        gray_bits.reshape(n_bits * len(axes), len(coords))
    )
    return np.ascontiguousarray(np.packbits(index_bits, axis=0).T)
