"""Scrambling arrays of 64-bit integers inside tasks."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of ``uint64`` values in which every bit depends on every other."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def generate_random_uint64(seed: int, count: int) -> np.ndarray:
    """``count`` different ``uint64`` values that depend on ``seed`` alone."""
    origin = mix64(np.array([seed % 2**64], np.uint64))
    return mix64(origin + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO)
