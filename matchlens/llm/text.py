"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow batch.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Words and runs of words are compared by
64-bit polynomial hashes, which prefix sums give for any span in constant
time, so nothing here loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
#: Bytes whose words are hashed at once, at eight times their size in memory.
HASHED_BYTES = 1 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BASE = 0x9E3779B97F4A7C15
_ROW = 4096


class Words(NamedTuple):
    """Words of a chunk of texts; the words of text i are first[i] to first[i + 1]."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_STEP = _powers(_BASE, _ROW)
_INVERSE = pow(_BASE, -1, 1 << 64)
_BACK = _powers(_INVERSE, _ROW)


class SpanHasher:
    """Hashes of any spans of one sequence, equal for equal content wherever it stands."""

    def __init__(self, values: np.ndarray):
        rows = len(values) // _ROW + 1
        padded = np.zeros((rows, _ROW), np.uint64)
        padded.reshape(-1)[1 : len(values) + 1] = values
        padded *= _STEP
        padded *= _powers(pow(_BASE, _ROW, 1 << 64), rows)[:, None]
        self._sums = np.cumsum(padded.reshape(-1), out=padded.reshape(-1))
        self._back = _powers(pow(_INVERSE, _ROW, 1 << 64), rows)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = self._sums[end] - self._sums[start]
        return mix(total * _BACK[start % _ROW] * self._back[start // _ROW])


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about size bytes of text each, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def all_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from chunks(batch, column, size)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offsets where each begins; null counts as empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of the texts; with lower, A to Z count as a to z."""
    data, offsets = raw_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.zeros(len(start), np.uint64)
    cuts = np.searchsorted(start, np.arange(0, len(data) + HASHED_BYTES, HASHED_BYTES))
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            part = data[start[a] : end[b - 1]].astype(np.uint64) + np.uint64(1)
            hashes[a:b] = SpanHasher(part)(start[a:b] - start[a], end[a:b] - start[a])
    return Words(hashes, start, end, np.searchsorted(start, offsets), data)


def windows(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of length words within one text, and the position of its first word."""
    at = np.arange(max(0, len(found.hashes) - length + 1))
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    at = at[text[at] == text[at + length - 1]] if len(at) else at
    return SpanHasher(found.hashes)(at, at + length), at


def join_kept(found: Words, offsets: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    change = np.zeros(len(found.data) + 1, np.int8)
    data = found.data.copy()
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
    at = np.flatnonzero(kept)
    # All but the last kept word of a text also keep the white space byte behind them, as a space.
    more = np.zeros(len(at), bool)
    more[:-1] = text[at[1:]] == text[at[:-1]]
    end = found.end[at]
    data[end[more]] = 32
    change[found.start[at]] += 1
    np.subtract.at(change, end + more, 1)
    inside = np.cumsum(change[:-1], dtype=np.int8).view(bool)
    sizes = np.concatenate([[0], np.cumsum(inside)])[offsets].astype(np.int64)
    buffers = [None, pa.py_buffer(sizes), pa.py_buffer(data[inside])]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())
