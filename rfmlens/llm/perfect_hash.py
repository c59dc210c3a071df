"""A minimal perfect hash: n known keys get the numbers 0 to n-1 from about 3 bits a key.

Keys are pairs of 64-bit hashes.  Each level gives every remaining key one bit of a bit
array; keys alone on their bit stay there and the others go on to the next, smaller level.
A key's number is the count of set bits before its own.  A key that was not built in gets
some number or -1, so callers compare a stored fingerprint.
"""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 2


def _slots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    x = high ^ (low * np.uint64(2 * level + 0x9E3779B97F4A7C15))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def build(high: np.ndarray, low: np.ndarray) -> dict[str, np.ndarray]:
    """The hash over distinct pairs (high, low), as arrays that ``lookup`` reads."""
    sizes, words = [], []
    while len(high):
        size = -(-BITS_PER_KEY * len(high) // 64) * 64
        slots = _slots(high, low, len(sizes), size)
        alone = np.bincount(slots, minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        again = ~alone[slots]
        high, low = high[again], low[again]
    bits = np.concatenate(words) if words else np.zeros(0, np.uint64)
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
    return {"sizes": np.array(sizes, np.int64), "bits": bits, "before": before}


def lookup(table: dict[str, np.ndarray], high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The number of each key, or -1 where no level has its bit."""
    found = np.full(len(high), -1, np.int64)
    left, first = np.arange(len(high)), 0
    for level, size in enumerate(table["sizes"].tolist()):
        slots = first + _slots(high[left], low[left], level, size)
        words, shift = table["bits"][slots >> 6], (slots & 63).astype(np.uint64)
        hit = (words >> shift) & np.uint64(1) == 1
        below = np.bitwise_count(words & ((np.uint64(1) << shift) - np.uint64(1)))
        found[left[hit]] = (table["before"][slots >> 6] + below)[hit]
        left, first = left[~hit], first + size
    return found
