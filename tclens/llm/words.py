"""Words of many texts at once, as NumPy arrays over the texts' UTF-8 bytes.

A word is a maximal run of bytes outside space, tab, line feed, vertical tab,
form feed and carriage return. Texts are handled in slices of a few MB, so
memory does not follow the batch size; one text is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# One random value per byte, and an odd base with its inverse modulo 2^64.
_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@dataclass
class Words:
    """The words of consecutive texts: ``first[i]:first[i+1]`` are those of text ``rows.start + i``."""

    rows: range
    hashes: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text each word belongs to, counted from the first text."""
        return np.repeat(np.arange(len(self.rows)), np.diff(self.first))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null is the empty text."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, most: int = SLICE_BYTES, most_rows: int = 1 << 20) -> Iterator[range]:
    """Ranges of consecutive texts of ``most`` bytes together, or of one longer text."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        end = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
        end = min(max(end, at + 1), at + most_rows, rows)
        yield range(at, end)
        at = end


def giving_back(results: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``results`` of one task; after the last, the memory that it freed goes back to the system.

    Python workers outlive their tasks, and would keep it while the executor beside them needs it.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """64-bit hashes of every word of every text, slice by slice; ``lower`` folds A-Z."""
    data, offsets = utf8(texts)
    powers = inverse = np.zeros(0, dtype=np.uint64)
    for rows in slices(offsets):
        part = data[offsets[rows.start] : offsets[rows.stop]]
        bounds = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
        if len(part) >= len(powers):
            powers, inverse = _powers(_BASE, len(part)), _powers(_INVERSE, len(part))
        word = ~_SPACE[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[bounds] = True
        before = np.concatenate(([False], word[:-1])) if len(part) else word
        after = np.concatenate((word[1:], [False])) if len(part) else word
        starts = np.flatnonzero(word & (~before | edge[:-1]))
        ends = np.flatnonzero(word & (~after | edge[1:])) + 1
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[part] * powers[: len(part)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
        yield Words(rows, hashes, np.searchsorted(starts, bounds))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; shorter input has none."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for j in range(1, n):
        out = out * np.uint64(_BASE) + hashes[j : len(hashes) - n + 1 + j]
    return mixed(out)


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)
