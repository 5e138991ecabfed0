"""Remove passages that an earlier document already holds.

Documents are parsed relative to the rest of the collection, as in relative
Lempel-Ziv coding. The reference is an index of every run of 13 words,
divided into blocks by hash; each knows the first document of its runs.
Every document is looked up in every block. A factor is a stretch in which
run after run is known from an earlier document: it begins at the first
such run and goes on greedily while the next one is known too, so factors
of different origin that overlap at their boundary join into one span.
Words inside factors are removed.

Documents travel in groups. A group asks a block about its distinct runs
with one packed array, and gets one bit for each back, so what is shuffled
is a few bytes a word and a passage that millions of documents share is
asked about once per group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.lookup import GROUP_BYTES, bits, block_cuts, in_groups, pack, unpack
from matchlens.llm.text import join_kept, raw_bytes, windows, words

WINDOW = 13
#: Runs of words in a block of the index.
BLOCK_RUNS = 4 << 20


def _runs(texts: pa.Array, ids: np.ndarray, length: int):
    """The words of a group; where each run begins; its number among the distinct runs; their
    hashes in order; and the position of the first document of each in the sorted ids."""
    found = words(texts)
    hashes, at = windows(found, length)
    owner = np.repeat(np.arange(len(ids)), np.diff(found.first))[at]
    _, place = np.unique(ids, return_inverse=True)
    distinct, number = np.unique(hashes, return_inverse=True)
    first = np.full(len(distinct), len(ids), np.uint32)
    np.minimum.at(first, number, place[owner].astype(np.uint32))
    return found, at, number, distinct, first, place[owner]


def _columns(docs: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Texts and ids of a group; a missing id comes after all others."""
    ids = docs.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
    return docs.column("text").combine_chunks(), ids


def _questions(docs: pa.Table, blocks: int, length: int) -> pa.Table:
    """What a group asks each block of the index: its distinct runs and their first documents."""
    texts, ids = _columns(docs)
    _, _, _, distinct, first, _ = _runs(texts, ids, length)
    held = block_cuts(distinct, blocks)
    known = pack(np.unique(ids))
    return pa.table(
        {
            "block": pa.array([b for b, _, _ in held], pa.int32()),
            "group_id": pa.array([docs.column("group_id")[0].as_py()] * len(held), pa.int64()),
            "ids": pa.array([known] * len(held), pa.binary()),
            "runs": pa.array([pack(distinct[i:j]) for _, i, j in held], pa.binary()),
            "first": pa.array([first[i:j].reshape(-1, 1).view(np.uint8).T.tobytes() for _, i, j in held], pa.binary()),
        }
    )


def _answers(asked: pa.Table) -> pa.Table:
    """For every run asked about, one bit: does a document before the group's first one hold it?"""
    runs, first = [], []
    for row in range(asked.num_rows):
        ids = unpack(asked.column("ids")[row].as_py(), np.int64)
        runs.append(unpack(asked.column("runs")[row].as_py(), np.uint64))
        place = np.frombuffer(asked.column("first")[row].as_py(), np.uint8).reshape(4, -1).T.copy().view(np.uint32)
        first.append(ids[place.reshape(-1)])
    every, document = np.concatenate(runs), np.concatenate(first)
    order = np.argsort(every)
    start = np.flatnonzero(np.diff(every[order], prepend=~every[order[:1]]))
    earliest = np.minimum.reduceat(document[order], start)
    seen = np.empty(len(every), bool)
    seen[order] = np.repeat(earliest, np.diff(start, append=len(order))) < document[order]
    cuts = np.cumsum([len(r) for r in runs])[:-1]
    packed = [np.packbits(part).tobytes() for part in np.split(seen, cuts)]
    sizes = pa.array([len(r) for r in runs], pa.int64())
    return pa.table({"group_id": asked.column("group_id"), "block": asked.column("block"), "n": sizes, "bits": packed})


def _parse(docs: pa.Table, answers: pa.Table, length: int) -> pa.Table:
    """Cut the factors out of every document of a group."""
    texts, ids = _columns(docs)
    found, at, number, distinct, first, place = _runs(texts, ids, length)
    seen = bits(answers.to_pylist(), len(distinct))
    known = at[seen[number] | (first[number] < place)]
    # Words inside at least one known run: a factor with all runs that overlap its ends.
    depth = np.zeros(len(found.hashes) + 1, np.int32)
    depth[known] += 1
    depth[known + length] -= 1
    inside = np.cumsum(depth[:-1]) > 0
    total = np.concatenate([[0], np.cumsum(inside)])
    _, offsets = raw_bytes(texts)
    return pa.table(
        {
            "doc_id": docs.column("doc_id"),
            "n_words": np.diff(found.first),
            "n_removed": np.diff(total[found.first]),
            "text": join_kept(found, offsets, ~inside),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    length: int = WINDOW,
    group_bytes: int = GROUP_BYTES,
    block_runs: int = BLOCK_RUNS,
) -> DataFrame:
    """doc_id, n_words, n_removed and the text without repeated passages, for every row of docs.

    A passage is repeated if its words, length or more, also stand in a
    document with a smaller doc_id. The kept words are joined by single
    spaces. Null and empty texts have no words and give an empty text. Rows
    with the same doc_id do not count as earlier than each other; a null
    doc_id counts as the last. Other columns are left out.
    """
    grouped, total = in_groups(docs, group_bytes)
    blocks = math.ceil(total / 6 / block_runs) or 1
    asked = grouped.groupBy("group_id").applyInArrow(
        lambda table: _questions(table, blocks, length),
        "block int, group_id long, ids binary, runs binary, first binary",
    )
    answers = asked.groupBy("block").applyInArrow(_answers, "group_id long, block int, n long, bits binary")
    return (
        grouped.groupBy("group_id")
        .cogroup(answers.groupBy("group_id"))
        .applyInArrow(
            lambda table, known: _parse(table, known, length), "doc_id long, n_words long, n_removed long, text string"
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document and a digest of what is left."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
