"""Texts of Arrow batches as NumPy arrays: words, lines, hashes and windows.

Tasks handle texts in blocks of about a megabyte, so their memory follows the
longest text and not the size of a partition. Words are runs of bytes other
than the six ASCII white-space characters; UTF-8 never uses those bytes
inside a longer character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Hashing every place of a text takes some 70 bytes for each byte of it.
BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Odd and 5 modulo 8, so its powers run through a full cycle modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base to the powers 0..n-1, and the inverses of those."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for every pair of bounds, whatever their place."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` neighbouring values."""
    start = np.arange(max(0, len(values) - width + 1))
    return range_hashes(values, start, start + width)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    low, span = values, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    total = int(length.sum())
    before = np.cumsum(length) - length
    return np.arange(total) + np.repeat(start - before, length)


@dataclass
class Texts:
    """The texts of one block as UTF-8 bytes; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Null texts count as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        if len(column) == 0 or data is None:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        return cls(np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def runs(self, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of the runs of bytes not flagged as outside, and each text's first run."""
        inside = ~outside
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= outside[:-1]
        closes[:-1] &= outside[1:]
        edge = self.bounds[:-1][self.bounds[1:] > self.bounds[:-1]]
        opens[edge] = inside[edge]
        closes[edge[1:] - 1] = inside[edge[1:] - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return start, end, np.searchsorted(start, self.bounds)


@dataclass
class Words:
    """Word i is data[start[i]:end[i]]; text t has the words first[t]:first[t + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Texts, lower: bool = False) -> Words:
        return cls(LOWER[texts.data] if lower else texts.data, *texts.runs(SPACE[texts.data]))

    def hashes(self) -> np.ndarray:
        return range_hashes(BYTE_VALUES[self.data], self.start, self.end)

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def within(first: np.ndarray, width: int) -> np.ndarray:
    """The starts of all windows of ``width`` items that do not leave their text."""
    length = np.maximum(np.diff(first) - width + 1, 0)
    return spread(first[:-1], length)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes)
        row = 0
        while row < batch.num_rows:
            before = total[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop
