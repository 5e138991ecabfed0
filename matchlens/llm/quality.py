"""Quality of texts by a vote of the most similar labelled texts.

A text is described by how often each sequence of three character classes
occurs in it, and how often a word repeats the one before. A singular value
decomposition of a bounded labelled sample turns these counts into short
latent vectors. The sample's vectors are broadcast; every document is
compared with all of them in blocks, and the nearest ones vote with their
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.labelled import held_out, training_sample
from matchlens.llm.text import all_chunks, raw_bytes, words

#: Labelled texts to compare with, at 4 * DIMENSIONS bytes each.
SAMPLE = 2000
DIMENSIONS = 32
NEIGHBOURS = 25
_CLASSES = 16


def _byte_classes() -> np.ndarray:
    """Lower case, upper case, digit, space, line end, not ASCII; other signs are dealt over the rest."""
    out = np.array([6 + b % 10 for b in range(256)], np.int64)
    for number, group in enumerate([range(97, 123), range(65, 91), range(48, 58), (32, 9), (10, 13), range(128, 256)]):
        out[list(group)] = number
    return out


_CLASS = _byte_classes()


def term_counts(texts: pa.Array) -> np.ndarray:
    """A row for each text, a column for each sequence of three classes, and one for repeated words."""
    data, offsets = raw_bytes(texts)
    size = _CLASSES**3
    kind = _CLASS[data]
    code = (kind[:-2] * _CLASSES + kind[1:-1]) * _CLASSES + kind[2:]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    inside = text[:-2] == text[2:]
    counts = np.bincount(text[:-2][inside] * size + code[inside], minlength=len(texts) * size)
    found = words(texts, lower=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
    again = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[1:][again], minlength=len(texts))
    return np.column_stack([counts.reshape(len(texts), size), 5 * repeats]).astype(np.float32)


class LatentVote(NamedTuple):
    """Term weights, projection and the labelled vectors with their labels."""

    weight: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> LatentVote:
        counts = np.concatenate([term_counts(texts[i : i + 500]) for i in range(0, len(texts), 500)])
        weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
        terms = _scaled(counts, weight)
        # The right singular vectors, from the smaller square matrix of the sample.
        values, left = np.linalg.eigh(terms @ terms.T)
        keep = np.argsort(-values)[:DIMENSIONS]
        keep = keep[values[keep] > 1e-6]
        axes = (terms.T @ left[:, keep]) / np.sqrt(values[keep])
        return cls(weight, axes, _unit(terms @ axes), labels.astype(np.float32))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled texts."""
        near = _unit(_scaled(term_counts(texts), self.weight) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        place = np.argpartition(-near, k - 1, axis=1)[:, :k]
        vote = np.maximum(np.take_along_axis(near, place, axis=1), 0.01) ** 8
        return np.minimum((vote * self.labels[place]).sum(axis=1) / vote.sum(axis=1), 1)


def _scaled(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return _unit(np.sqrt(share) * weight)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE) -> DataFrame:
    """doc_id and score (0 to 1, higher for label 1) for every row of docs.

    labels holds doc_id and the label column; at most rows of them are
    learned from. Null texts count as empty. Without any usable label every
    score is 0.5. Other columns are left out.
    """
    texts, known = training_sample(docs, labels, label, rows)
    model = docs.sparkSession.sparkContext.broadcast(LatentVote.fit(texts, known) if len(known) else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in all_chunks(batches, size=1 << 20):
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                score = model.value.score(part.column("text")) if model.value else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(score.astype(np.float64))], names=["doc_id", "score"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document and mark those of good quality."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_quality(docs, labels)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
