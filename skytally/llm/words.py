"""Hash the word n-grams of a single text.

Words are split on ASCII whitespace and ASCII-lowercased before comparison.
"""

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into ASCII-lowercased words."""
    return text.lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window, in time independent of ``window_size``."""
    n_windows = len(hashes) - window_size + 1
    if n_windows <= 0:
        return hashes[:0]
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.full(len(hashes), _BASE, np.uint64).cumprod(), out=sums[1:])
    return (sums[window_size:] - sums[:n_windows]) * np.full(
        n_windows, _INVERSE, np.uint64
    ).cumprod()


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
