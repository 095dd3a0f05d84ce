"""Vectorised 64-bit hashes of words, word sequences and shingles over Arrow text columns.

Texts of an Arrow batch are handled in blocks as one byte buffer, so the work
per word is a few array operations.  Hashes depend on content alone and agree
between tasks, batches and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole result."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span ``values[start:end]``; equal spans have equal hashes wherever they stand."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    spans = (sums[ends] - sums[starts]) * down[starts]
    return mix(spans + (ends - starts).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


class Words(NamedTuple):
    """The words of a block of texts: byte spans, hashes, and the first word of each text (one more at the end)."""

    hashes: np.ndarray
    first: np.ndarray


def text_blocks(texts: pa.Array, max_bytes: int = _BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts: (first row, bytes, text offsets).  Nulls count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words are runs of bytes other than space and the control characters 9 to 13; ``lower`` folds A-Z."""
    solid = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    values = BYTE_VALUES[_LOWER[data] if lower else data]
    return Words(span_hashes(values, starts, ends), np.searchsorted(starts, offsets))


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive values (empty when there are fewer)."""
    count = max(0, len(values) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9FB21C651E98DF25) + values[i : i + count]
    return mix(out)


def shingle_sets(texts: pa.Array, n: int, lower: bool = True) -> Iterator[np.ndarray]:
    """For each text its distinct ``n``-word shingles as sorted hashes; a shorter text is one shingle, no words none."""
    for _, data, offsets in text_blocks(texts):
        words = words_of(data, offsets, lower)
        grams = ngram_hashes(words.hashes, n)
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if last - first >= n:
                found = np.sort(grams[first : last - n + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif last > first:
                yield span_hashes(words.hashes[first:last], np.array([0]), np.array([last - first]))
            else:
                yield np.zeros(0, np.uint64)
