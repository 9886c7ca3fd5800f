"""Vectorised text segmentation and hashing over Arrow string batches.

Texts of a batch lie one after another in one UTF-8 buffer, so words are found and hashed with a few
numpy passes over bytes instead of a Python loop over words. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_slices(bounds: np.ndarray, most_bytes: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows holding about ``most_bytes`` each; a longer row is a range of its own."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1)
        yield first, min(last, rows)
        first = last


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    up = np.full(length, _BASE, np.uint64)
    down = np.full(length, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each segment; equal bytes give equal hashes anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def split_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: their starts, their ends, and each row's first word index."""
    space = np.ones(len(data) + 1, bool)
    np.take(SPACES, data, out=space[:-1])
    begins = np.empty(len(data) + 1, bool)
    begins[0] = not space[0]
    np.greater(space[:-1], space[1:], out=begins[1:])
    stops = np.empty(len(data) + 1, bool)
    stops[0] = False
    np.less(space[:-1], space[1:], out=stops[1:])
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    joined = inner[~space[inner - 1] & ~space[inner]]
    begins[joined] = True
    stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, bounds)
