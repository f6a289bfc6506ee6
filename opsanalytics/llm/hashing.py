"""Hashes of many byte spans at once, for texts held in Arrow batches.

A batch's bytes are read as one buffer.  Its prefix sums of a polynomial modulo 2**64 give
the hash of any span from two of them, so hashing every window of a text costs a few array
operations, however long the windows are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(1).integers(1, 1 << 64, 256, dtype=np.uint64)
SLICE_BYTES = 1 << 19


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit hashes, differently for each salt."""
    x = x + np.uint64((salt * _BASE + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Spans:
    """Hashes of spans of one buffer of bytes."""

    def __init__(self, data: np.ndarray):
        room = max(SLICE_BYTES, 1 << int(len(data)).bit_length()) + 1
        self._inverse = _powers(_INVERSE, room)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(_BASE, room)[:len(data)], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per span ``[start, end)``; equal bytes give equal hashes anywhere."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` bytes, by its start."""
        last = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:last]) * self._inverse[:last]) if last > 0 else np.empty(0, np.uint64)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for parts of a string column of about ``size`` bytes.

    NULL counts as empty.  A text is never split, so one longer than that comes alone.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
