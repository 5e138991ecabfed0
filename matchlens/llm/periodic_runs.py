"""Find stretches of words that repeat periodically, and reduce them to one period.

A run is a stretch in which words q apart are equal, at least three times as
long as q, and not extensible to either side. Runs are found with a suffix
array over the words of many texts at once and two further arrays, the
positions in it (places) and the lengths of common prefixes of neighbours:

* Two suffixes that share exactly q words and begin q words apart form a
  square that the next word breaks. Both lie in the same interval of common
  prefixes, in different parts of it. So for every interval and every suffix
  outside its largest part, only the places of the two suffixes q words
  before and after are looked up.
* Each square is then moved to the left as far as its period holds, which
  gives the run.

Intervals are plain rows of arrays; no suffix tree is built. Texts in which
no long sequence of words occurs twice cannot hold a run and take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.text import HASHED_BYTES, Words, all_chunks, join_kept, mix, raw_bytes, windows, words
from matchlens.llm.tokens import cut

LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Suffixes whose neighbours are looked up at once.
LOOKED_UP = 1 << 20
_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_RUNS = "array<struct<start: long, length: long, period: long>>"


class Suffixes:
    """Suffix array of a sequence, with the lengths of common prefixes on both sides of any two positions."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        # blocks[k] numbers the distinct stretches of 2**k symbols in sorted order; 0 lies behind the end.
        self.blocks = [self._numbered(symbols)]
        while self.blocks[-1].max() < self.size:
            half, step = self.blocks[-1].astype(np.int64), 1 << len(self.blocks) - 1
            after = np.zeros(self.size, np.int64)
            after[: self.size - step] = half[step : self.size]
            self.blocks.append(self._numbered(half[:-1] * (self.size + 1) + after))
        self.place = self.blocks[-1][:-1] - 1
        self.order = np.empty(self.size, np.int64)
        self.order[self.place] = np.arange(self.size)

    @staticmethod
    def _numbered(keys: np.ndarray) -> np.ndarray:
        return np.append(np.unique(keys, return_inverse=True)[1] + 1, 0).astype(np.int32)

    def shared_after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal symbols from each i and j on."""
        i, j = i.copy(), j.copy()
        begin = i.copy()
        for k in reversed(range(len(self.blocks))):
            same = self.blocks[k][i] == self.blocks[k][j]
            i[same] += 1 << k
            j[same] += 1 << k
        return i - begin

    def shared_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal symbols that end before each i and j, where i < j."""
        i, j = i.copy(), j.copy()
        end = i.copy()
        for k in reversed(range(len(self.blocks))):
            step = 1 << k
            same = (i >= step) & (self.blocks[k][np.maximum(i - step, 0)] == self.blocks[k][np.maximum(j - step, 0)])
            i[same] -= step
            j[same] -= step
        return end - i


def _intervals(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbours, the rows of the widest interval around it that is as deep."""
    first, behind = np.zeros(len(depths), np.int64), np.full(len(depths), len(depths), np.int64)
    values, left, right, open_ = depths.tolist(), first.tolist(), behind.tolist(), []
    for at, depth in enumerate(values):
        while open_ and values[open_[-1]] > depth:
            right[open_.pop()] = at
        if open_:
            top = open_[-1]
            left[at] = left[top] if values[top] == depth else top
        open_.append(at)
    # Borders that are still open have no lower one behind them.
    return np.array(left, np.int64), np.array(right, np.int64)


def _small_parts(depths: np.ndarray, most: int) -> np.ndarray:
    """Rows (depth, interval, part) of all parts but the largest of each interval up to the depth most."""
    left, right = _intervals(depths)
    border = np.flatnonzero((depths > 0) & (depths <= most))
    border = border[np.lexsort((border, right[border], left[border]))]
    left, right, depth = left[border], right[border], depths[border]
    opens = np.ones(len(border), bool)
    opens[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    closes = np.append(opens[1:], True)[: len(border)]
    until = np.where(closes, right, np.roll(border, -1))
    number = np.cumsum(opens)
    parts = np.stack([
        np.concatenate([depth, depth[opens]]),
        np.concatenate([left, left[opens]]),
        np.concatenate([right, right[opens]]),
        np.concatenate([border, left[opens]]),
        np.concatenate([until, border[opens]]),
    ])
    number = np.concatenate([number, number[opens]])
    order = np.lexsort((parts[4] - parts[3], number))
    largest = np.append(np.diff(number[order]) > 0, True)[: len(order)]
    return parts[:, order[~largest]]


def _squares(found: Suffixes, most: int) -> np.ndarray:
    """Distinct rows (start, period) of all squares that the word behind them breaks."""
    depths = np.zeros(found.size, np.int64)
    depths[1:] = found.shared_after(found.order[:-1], found.order[1:])
    parts = _small_parts(depths, most)
    sizes = parts[4] - parts[3]
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum() + LOOKED_UP, LOOKED_UP))
    out = [np.zeros(0, np.int64)]
    for a, b in zip(cuts, np.append(cuts[1:], len(sizes))):
        size = sizes[a:b]
        depth, left, right, begin, end = np.repeat(parts[:, a:b], size, axis=1)
        row = begin + np.arange(len(begin)) - np.repeat(np.cumsum(size) - size, size)
        for other in (found.order[row] - depth, found.order[row] + depth):
            inside = (other >= 0) & (other < found.size)
            place = found.place[np.where(inside, other, 0)]
            hit = inside & (place >= left) & (place < right) & ((place < begin) | (place >= end))
            out.append(np.minimum(other, found.order[row])[hit] * found.size + depth[hit])
    return np.stack(np.divmod(np.unique(np.concatenate(out)), found.size))


def runs(symbols: np.ndarray, most: int, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows (start, length, period), in order, of all runs of a sequence with a period up to most."""
    if not len(symbols):
        return np.zeros((3, 0), np.int64)
    found = Suffixes(symbols)
    start, period = _squares(found, most)
    end = start + 2 * period
    start = start - found.shared_before(start, start + period)
    enough = end - start >= np.maximum(least, repeats * period)
    start, end, period = start[enough], end[enough], period[enough]
    # A multiple of a period gives the same stretch again; the smallest one counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return np.stack([start, end - start, period])[:, order]


def _holders(found: Words, length: int) -> np.ndarray:
    """Texts in which some sequence of length words may occur twice."""
    hashes, at = windows(found, length)
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))[at]
    own = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.sort(own)
    twice = order[1:][order[1:] == order[:-1]]
    return np.unique(text[np.isin(own, twice)]) if len(twice) else text[:0]


def _find(texts: pa.Array, least: int, repeats: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of the texts, and the runs with the text of each; starts count over all words."""
    found = words(texts)
    # A run also stands in its text one period later, so this many words occur twice.
    chosen = _holders(found, max(1, least - least // repeats))
    strings, text = cut(texts.take(pa.array(chosen)), _WORD)
    coded = strings.dictionary_encode()
    # Symbols of different texts differ, so nothing reaches over the end of a text.
    symbols = text * max(1, len(coded.dictionary)) + coded.indices.to_numpy()
    sizes = np.diff(found.first)[chosen]
    rows = runs(symbols, int(sizes.max(initial=0)) // repeats, least, repeats)
    owner = text[rows[0]]
    rows[0] += found.first[chosen][owner] - (np.cumsum(sizes) - sizes)[owner]
    return found, rows, chosen[owner]


def _collapse(batch: pa.RecordBatch, least: int, repeats: int) -> pa.RecordBatch:
    texts = batch.column("text")
    found, (start, length, period), owner = _find(texts, least, repeats)
    depth = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    fields = [start - found.first[owner], length, period]
    listed = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
    held = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            pa.array(np.diff(found.first)),
            pa.ListArray.from_arrays(held, listed),
            join_kept(found, raw_bytes(texts)[1], np.cumsum(depth[:-1]) == 0),
        ],
        names=["doc_id", "n_words", "runs", "text"],
    )


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> DataFrame:
    """doc_id, n_words, runs and text for every row of docs.

    runs lists start (from 0), length and period, in words, of every
    periodic stretch of at least least words and repeats periods, by start,
    then period. text keeps every word that no run holds behind its first
    period, joined by single spaces. Null and empty texts have no words, no
    runs and an empty text. Every row gives one row, repeated ones too;
    other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in all_chunks(batches, size=HASHED_BYTES):
            yield _collapse(batch, least, repeats)

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(run, f"doc_id long, n_words long, runs {_RUNS}, text string")
