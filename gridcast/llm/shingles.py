"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridcast.llm.arrow import text_bytes

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
FACTORS = np.random.default_rng(1).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
VALUES = np.random.default_rng(2).integers(1, 2**63, 256, np.uint64)
VALUES[ord("A"):ord("Z") + 1] = VALUES[ord("a"):ord("z") + 1]  # A-Z count as a-z
GAPS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Texts are hashed together up to this many bytes; a longer one is hashed alone.
BYTES_AT_ONCE = 4_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words and the number of words of each text.

    Words lie between space characters (0x20, 0x09-0x0D); A-Z count as a-z.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    gap = GAPS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= gap[:-1] | gap[1:]
    starts = np.flatnonzero(edge[:-1] & ~gap)
    ends = np.flatnonzero(edge[1:] & ~gap) + 1
    powers = np.cumprod(np.full(len(data), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[data] * powers)])
    back = np.cumprod(np.full(len(data), INVERSE, np.uint64))
    counts = np.searchsorted(starts, offsets)
    return mix((sums[ends] - sums[starts]) * back[starts]), np.diff(counts)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words, sorted; with fewer words, all of them as one."""
    if not len(words):
        return words
    size = min(width, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total + words[i:i + count] * FACTORS[i]
    return np.unique(mix(total))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, in order."""
    offsets, data = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, "right")) - 1)
        words, counts = word_hashes(offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]])
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends):
            yield shingle_set(words[start:end], width)
        first = last
