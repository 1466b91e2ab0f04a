"""64-bit hashes of words and word n-grams, for use on executors."""

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers with well-mixed bits, taken from SplitMix64. Each defines an independent hash function (lane).
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def word_hashes(text: bytes) -> np.ndarray:
    """Split text on ASCII whitespace and hash each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int, lane: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, ordered by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    state = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        state ^= hashes[offset : offset + n_windows]
        state *= MULTIPLIERS[lane]
        state ^= state >> np.uint64(31)
    return state


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start
