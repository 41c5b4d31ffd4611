"""Words and rolling fingerprints of text columns as numpy arrays.

A column of strings is one byte buffer plus offsets, so words, word windows and byte
windows of many documents are found in a few passes over that buffer.  Fingerprints
are polynomial sums modulo 2**64 over random values per byte, finished with a bit
mixer; equal strings have equal fingerprints wherever they stand.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII that is neither a digit nor a lower-case letter; other UTF-8 bytes belong to words
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240506).integers(1, 1 << 63, 256, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sum with a leading zero; see :func:`between`."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64, out=out[1:])
    return out


def between(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the spans [start, end) from the running sum of their values."""
    return mix((running[ends] - running[starts]) * powers(INVERSE, len(running))[starts] + (ends - starts).astype(np.uint64))


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of ``size`` consecutive values."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    running = sums(values)
    n = len(values) - size + 1
    return mix((running[size:] - running[:n]) * powers(INVERSE, n) + np.uint64(size))


def buffer_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; null is empty."""
    column = column.cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES):
    """Ranges of rows with about ``size`` bytes each; a longer row is a range of its own."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, n, row + BLOCK_ROWS)
        yield row, end
        row = end


@dataclass
class Words:
    """Words of many rows in order: their row, byte span and fingerprint."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    #: index of each row's first word, with the number of all words at the end
    first: np.ndarray

    def position(self) -> np.ndarray:
        """Each word's place in its own row, from 0."""
        return np.arange(len(self.row)) - self.first[self.row]

    def windows(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each possible start lie in one row."""
        n = max(0, len(self.row) - size + 1)
        return self.row[:n] == self.row[size - 1 :][:n]


def words_of(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Maximal runs of bytes that are not separators, within each row."""
    parts = []
    for a, b in row_blocks(offsets):
        base, text = offsets[a], data[offsets[a] : offsets[b]]
        if not len(text):
            continue
        inside = np.zeros(len(text) + 2, bool)
        inside[1:-1] = ~separators[text]
        edges = (offsets[a:b] - base)[offsets[a:b] < offsets[b]]
        opens = inside[1:-1] & ~inside[:-2]
        opens[edges] = inside[1:-1][edges]
        closes = inside[1:-1] & ~inside[2:]
        last = edges[edges > 0] - 1
        closes[last] = inside[1:-1][last]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        key = between(sums(BYTE_VALUES[text]), start, end)
        parts.append((start + base, end + base, key))
    start, end, key = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(row, start, end, key, first)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, by one sort."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n places lie in a span of ``size`` places from any of the starts."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(np.minimum(starts + size, n), minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of many spans, one after the other."""
    shift = np.cumsum(lengths) - lengths
    return data[np.repeat(starts - shift, lengths) + np.arange(int(lengths.sum()))]


def ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
