"""Hashed word shingles of many texts at once, for use inside tasks.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, without
ASCII case.  A text of fewer words than a shingle has is one shingle; a text without words
has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed together; a longer text is hashed alone.
GROUP_BYTES = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_FOLD = np.zeros(256, np.uint64)
for _b in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    _FOLD[_b] = _b + 1
_FOLD[65:91] = _FOLD[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base % 2**64, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


_up, _down = _powers(_STEP, GROUP_BYTES), _powers(pow(_STEP, -1, 2**64), GROUP_BYTES)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def find_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word."""
    global _up, _down
    if len(data) > len(_up):
        _up, _down = _powers(_STEP, 2 * len(data)), _powers(pow(_STEP, -1, 2**64), 2 * len(data))
    codes = _FOLD[np.frombuffer(data, np.uint8)]
    inside = np.concatenate([[False], codes != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _up[:len(data)])])
    return starts, ends, _mix((sums[ends] - sums[starts]) * _down[starts])


def groups(texts: list[bytes], limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have ``limit`` bytes at most, or one text."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and (held + len(text) + 1 > limit or i - first >= 1 << 15):
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner (index of the text), 48-bit hash and count of every distinct shingle, by owner and hash."""
    starts, _, words = find_words(b"\n".join(texts))
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(starts, bounds)
    count = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), count)
    rest = np.repeat(first[1:], count) - np.arange(len(words))  # words from here to the end of the text
    mixed = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = np.repeat(count < size, count)
    for k in range(size):
        mixed = mixed * np.uint64(0xC2B2AE3D27D4EB4F) + np.where(short & (rest <= k), np.uint64(0), padded[k:k + len(words)])
    begins = (rest >= size) | (short & (np.arange(len(words)) == np.repeat(first[:-1], count)))
    packed = np.sort(owner[begins].astype(np.uint64) << np.uint64(48) | _mix(mixed[begins]) >> np.uint64(16))
    new = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else np.zeros(0, np.int64)
    return (packed[new] >> np.uint64(48)).astype(np.int64), packed[new] & np.uint64(2**48 - 1), np.diff(np.append(new, len(packed)))
