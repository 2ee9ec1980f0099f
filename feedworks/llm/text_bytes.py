"""Vectorised scanning of Arrow text columns as UTF-8 bytes.

Operators that look at every byte of a corpus work on blocks: many short
documents laid end to end in one array, so numpy handles them without a
Python step per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Documents are joined into blocks of about this many bytes.
BLOCK_BYTES = 1 << 20
#: Odd multipliers of the polynomial hashes, one per independent hash.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_powers: dict[int, np.ndarray] = {}


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, data)`` of a string or binary column; a null is empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return bounds, np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, starts, data)`` for runs of whole documents.

    ``starts`` has one entry per document and a last one for the end, counted
    from the beginning of ``data``. A document longer than ``size`` is a block
    of its own.
    """
    bounds, data = text_buffers(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = min(rows, max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1))
        yield row, bounds[row : end + 1] - bounds[row], data[bounds[row] : bounds[end]]
        row = end


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        with np.errstate(over="ignore"):
            have = np.ones(1, np.uint64)
            while len(have) < count:
                have = np.concatenate([have, have * (have[-1] * np.uint64(base))])
        _powers[base] = have
    return have[:count]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of a 64-bit hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class PrefixHash:
    """Prefix polynomial hashes: the hash of any substring in constant time.

    ``base`` selects one of the independent multipliers. Equal substrings have
    equal hashes wherever they stand, also in other arrays.
    """

    def __init__(self, values: np.ndarray, base: int = 0):
        self.base = BASES[base]
        self.inverse = pow(self.base, -1, 1 << 64)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(self.base, len(values)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * powers(self.inverse, len(self.sums))[start]

    def sliding(self, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` values, by their start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.empty(0, np.uint64)
        return (self.sums[width:] - self.sums[:n]) * powers(self.inverse, n)
