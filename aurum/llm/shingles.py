"""Word shingles of a text as sets of 64-bit numbers, and their MinHash collections."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
#: Collections of MinHash values; a table key joins two collections, so 14 of them serve 91 tables.
COLLECTIONS, PER_COLLECTION = 14, 2
_RANDOM = np.random.default_rng(20240229)
FACTORS = _RANDOM.integers(1, 1 << 63, COLLECTIONS * PER_COLLECTION, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FIRST, SECOND = np.triu_indices(COLLECTIONS, 1)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct shingles of five words, without the case of A-Z; fewer words make one shingle, none an empty set."""
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = scrambled(total + hashed[i:len(hashed) - width + 1 + i] * MIX[i])
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def table_keys(shingles: np.ndarray) -> np.ndarray:
    """The key of a non-empty set in each table."""
    low = np.array([(shingles * f >> np.uint64(1)).min() for f in FACTORS], dtype=np.uint64).reshape(COLLECTIONS, PER_COLLECTION)
    each = low[:, 0]
    for i in range(1, PER_COLLECTION):
        each = scrambled(each * MIX[0] + low[:, i])
    return scrambled(scrambled(each[FIRST] + np.arange(len(FIRST), dtype=np.uint64)) + each[SECOND]).view(np.int64)
