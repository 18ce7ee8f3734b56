"""Numpy views of Arrow text columns, for functions that work on whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
#: Rows, and bytes, that a function turns into Python objects at a time.
ROWS_AT_ONCE = 512
BYTES_AT_ONCE = 1 << 23


def small_batches(batches: Iterator, rows: int = ROWS_AT_ONCE) -> Iterator:
    """The same rows in batches of at most ``rows`` and about ``BYTES_AT_ONCE``, so that a worker holds few of them
    as Python objects. Batches are Arrow arrays or record batches, or tuples of arrays for functions of several columns."""
    for batch in batches:
        parts = batch if isinstance(batch, tuple) else (batch,)
        first, n = 0, parts[0].num_rows if isinstance(batch, pa.RecordBatch) else len(parts[0])
        while first < n:
            step = min(rows, n - first)
            while step > 1 and sum(p.slice(first, step).nbytes for p in parts) > BYTES_AT_ONCE:
                step //= 2
            some = tuple(p.slice(first, step) for p in parts)
            yield some if isinstance(batch, tuple) else some[0]
            first += step


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's UTF-8 bytes in runs of whole texts, as (bytes, offsets into them).

    A run holds about ``chunk_bytes`` bytes, or one text if that is longer, so temporary
    arrays stay small whatever the batch size. Null texts count as empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        last = min(last, len(column))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def run_bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of True in ``inside``; a run never crosses a text's end."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums before each position and after the last, modulo 2**64 for unsigned values."""
    out = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=out[1:])
    return out


ODD = np.uint64(0x9E3779B97F4A7C13)


def _byte_codes() -> np.ndarray:
    """A 64-bit code per byte, the same for A-Z as for a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * ODD)
    codes[65:91] = codes[97:123]
    return codes


BYTE_CODES = _byte_codes()
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(ODD), -1, 1 << 64))
    ones = np.ones(n + 1, np.uint64)
    up, down = ones.copy(), ones.copy()
    up[1:], down[1:] = ODD, inverse
    return np.cumprod(up), np.cumprod(down)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where it starts and ends. Words are what lies between ASCII white
    space, with A-Z lower-cased."""
    up, down = _powers(1 << max(18, int(len(data)).bit_length()))
    starts, ends = run_bounds(~_SEPARATOR[data], offsets)
    sums = prefix_sums(BYTE_CODES[data] * up[:len(data)])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends
