"""Distinct word shingles of whole texts as 64-bit hashes, for many texts at once.

The helpers work on Arrow string arrays inside a Spark task. Words are runs of
anything but the six ASCII white-space characters, with A-Z in lower case. All steps are numpy passes over
the joined bytes of a slice of texts, so the cost per byte does not depend on how
the bytes are spread over texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_PLACE_CODES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        steps = np.full(n, base & _MASK, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        return self.up, self.down


_POWERS = _Powers()


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, end, bytes, offsets) of runs of whole texts with about ``size`` bytes; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (with the end)."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _POWERS.upto(n + 1)
    word = ~_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True  # a text's end also ends its last word
    before = np.concatenate(([False], word[:-1])) & ~cut[:-1]
    after = np.concatenate((word[1:], [False])) & ~cut[1:]
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(values, offsets) of each slice of texts: every text's distinct shingles, ascending.

    A text with fewer than ``width`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    for _, _, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        counts = np.diff(first)
        n = len(words)
        sums = np.zeros(n, np.uint64)
        for k in range(width):
            sums[:n - k if n > k else 0] += words[k:] * _PLACE_CODES[k]
        hashes = mix(sums)
        sets = []
        for i, c in enumerate(counts):
            at = first[i]
            if c >= width:
                s = np.sort(hashes[at:at + c - width + 1])
                sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
            elif c:
                whole = (words[at:at + c] * _PLACE_CODES[:c]).sum(dtype=np.uint64) + np.uint64(c)
                sets.append(mix(np.array([whole], np.uint64)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield np.concatenate(sets), np.cumsum([0, *map(len, sets)])
