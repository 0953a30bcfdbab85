"""Vectorised work on UTF-8 text held in Arrow columns.

Texts of a batch lie end to end in one byte array; ``offsets`` says where each row
starts and ends. Hashes are polynomial over 64-bit words with wrap-around.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SLICE_BYTES = 2 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows and the offsets of the rows in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``most`` bytes (one row at least): first row, bytes, offsets.

    Keeps the working arrays small however many long texts a batch holds.
    """
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _square(x: np.uint64) -> np.uint64:
    return np.uint64(int(x) ** 2 % (1 << 64))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` codes, by where it starts; joins runs of doubled length."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    block, size, power = codes, 1, FACTOR
    out, done = None, 0
    while True:
        if width & size:
            if out is None:
                out, done = block, size
            else:
                keep = len(codes) - done - size + 1
                out, done = out[:keep] * power + block[done : done + keep], done + size
        if size * 2 > width:
            return out
        keep = len(codes) - 2 * size + 1
        block, power, size = block[:keep] * power + block[size : size + keep], _square(power), size * 2


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    powers = [np.cumprod(np.full(size, f, np.uint64)) for f in (FACTOR, INVERSE)]
    return powers[0], powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span, the same wherever the span lies."""
    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]) if len(starts) else np.zeros(0, np.uint64)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes other than ASCII white space: starts, ends and row of each."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = solid & edge[:-1]
    starts[1:] |= solid[1:] & ~solid[:-1]
    ends = solid & edge[1:]
    ends[:-1] |= solid[:-1] & ~solid[1:]
    at = np.flatnonzero(starts)
    return at, np.flatnonzero(ends) + 1, np.searchsorted(offsets, at, "right") - 1
