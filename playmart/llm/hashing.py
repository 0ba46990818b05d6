"""64-bit hash functions for words and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per n-gram, or an empty array if there are fewer than ``n`` words."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, n):
        hashes = mix64(hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + count])
    return hashes
