"""Hash-based pseudorandom numbers that are deterministic across tasks and retries."""

from __future__ import annotations

import numpy as np

# SplitMix64 generator constants (Steele, Lea and Flood 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Return a well-mixed unsigned 64-bit hash of each integer key."""
    state = keys.astype(np.uint64) + _INCREMENT
    state = (state ^ (state >> 30)) * _FIRST_MULTIPLIER
    state = (state ^ (state >> 27)) * _SECOND_MULTIPLIER
    return state ^ (state >> 31)


def hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    """Hash each integer key to a uniform float in [0, 1)."""
    return (splitmix64(keys) >> 11) * 2.0**-53


def choice(keys: np.ndarray, n_options: np.ndarray) -> np.ndarray:
    """Hash each integer key to an integer in ``[0, n_options)``."""
    return (hash_to_uniform(keys) * n_options).astype(np.int64)
