"""Vectorised word access for batches of UTF-8 texts.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased. All work is done on the
Arrow buffers; texts never become Python strings one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ODD = np.random.default_rng(17).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` holding about ``max_bytes`` of text each; one
    longer text is a range of its own."""
    ends = np.cumsum(np.diff(text_offsets(column)))
    start = 0
    while start < len(ends):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield start, stop
        start = stop


def text_offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
    return raw.astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offset where each text starts (NULL texts
    are empty)."""
    if column.null_count:
        column = column.fill_null("")
    offsets = text_offsets(column)
    data = column.buffers()[2] if len(column) else None
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """``(codes, distinct, offsets)``: every word of every text as an index into
    the distinct words (a binary array), and each text's first word. Without
    ``lower`` words keep their case."""
    data, text_at = text_bytes(column)
    solid = ~SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = text_at[:-1][text_at[:-1] < len(data)]
    first[inner] = solid[inner]
    at = np.flatnonzero(first)
    packed = LOWER[data[solid]] if lower else data[solid]
    starts = np.append((np.cumsum(solid, dtype=np.int32)[at] - 1), len(packed)).astype(np.int32)
    array = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(starts), pa.py_buffer(packed)])
    coded = array.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, np.searchsorted(at, text_at)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each text's first word."""
    codes, distinct, offsets = words(column)
    table = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))
    return (table[codes] if len(table) else np.zeros(0, np.uint64)), offsets


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; a shorter sequence is one run."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(width, n)
    total = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        total += hashes[i:n - width + 1 + i] * ODD[i]
    return mix(total)
