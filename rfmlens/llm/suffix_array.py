"""Suffix sorting in two stages, exact in the first DEPTH bytes.

A suffix is small if it comes before its successor, the suffix one byte later.  Only small
suffixes are compared.  The others are larger than their successors, so one scan over the
buckets of first bytes, in order, puts each behind those already placed in its bucket.
"""

from __future__ import annotations

import numpy as np

DEPTH = 56


def words_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as a number that compares as they do."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[at].astype(np.uint64)


def _sorted_directly(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places in the order of the DEPTH bytes from each; ties compare on with later bytes."""
    key = words_at(data, at)
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    for offset in range(8, DEPTH, 8):
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        group, own = np.cumsum(new)[tied], at[tied]
        key = words_at(data, own + offset)
        order = np.lexsort((key, group))
        at[tied], key = own[order], key[order]
        new[tied[1:]] |= (key[1:] != key[:-1]) & (group[1:] == group[:-1])
    return at


def suffix_order(text: bytes) -> np.ndarray:
    """The places of all suffixes of ``text``, ordered by their first DEPTH bytes at least."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    data = np.frombuffer(text + bytes(DEPTH + 8), np.uint8)
    first = data[:n].astype(np.int16)
    following = np.append(first[1:], -1)
    # A run of one byte is small or not as its last place is.
    last = np.where(first != following, np.arange(n), n)
    last = np.minimum.accumulate(last[::-1])[::-1]
    small = first[last] < following[last]
    direct = np.flatnonzero(small)
    direct = _sorted_directly(data, direct) if len(direct) else direct
    bounds = np.searchsorted(first[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[first[-1]].append(np.array([n - 1]))
    placed = []
    for byte in range(256):
        bucket, new = [], np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(new):
            bucket.append(new)
            before = new[new > 0] - 1
            new = before[~small[before] & (first[before] == byte)]
        bucket = np.concatenate([*bucket, direct[bounds[byte]:bounds[byte + 1]]])
        placed.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~small[before] & (first[before] > byte)]
        if len(before):
            before = before[np.argsort(first[before], kind="stable")]
            heads = np.flatnonzero(np.append(True, np.diff(first[before]) != 0))
            for own in np.split(before, heads[1:]):
                waiting[first[own[0]]].append(own)
    return np.concatenate(placed)


def equal_next(text: bytes, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix and the next in ``order`` have a common prefix of ``length`` bytes (8 to DEPTH)."""
    data = np.frombuffer(text + bytes(DEPTH + 8), np.uint8)
    same = np.ones(max(0, len(order) - 1), bool)
    for offset in [*range(0, length - 8, 8), length - 8]:
        key = words_at(data, order + offset)
        same &= key[1:] == key[:-1]
    return same
