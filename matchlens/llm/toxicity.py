"""Toxicity of texts by a small bidirectional recurrent network.

Each word enters as three numbers: how much more often the word itself, and
the strongest and the average of its character sequences, stand in toxic
than in clean texts of a bounded labelled sample. Gated recurrent units read
a window of words in both directions, attention weighs the positions, and
the pooled state gives the window's score. A text is as toxic as the worst
of its overlapping windows, which cover all of it.

Labels belong to whole texts, so training goes by the window that currently
scores highest in each. Forward and backward passes are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.labelled import held_out, training_sample
from matchlens.llm.text import Words, all_chunks, mix, words
from matchlens.session import new_run_dir

#: Labelled texts to learn from, words in a window and between the starts of two windows.
SAMPLE = 2500
WINDOW = 32
STRIDE = 16
UNITS = 8
_BUCKETS = 1 << 18
_AT_ONCE = 4096


def _grams(found: Words, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the four-byte sequences of the words at place, ends included, and where each word's begin."""
    start, end = found.start[place], found.end[place]
    size = end - start
    first = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(start - first, size)
    low, high = np.repeat(start, size), np.repeat(end, size)
    code = np.zeros(len(at), np.uint64)
    for step in (-1, 0, 1, 2):
        near = at + step
        inside = (near >= low) & (near < high)
        byte = np.where(inside, found.data[np.clip(near, 0, len(found.data) - 1)], 0)
        code = code * np.uint64(257) + byte.astype(np.uint64)
    return (mix(code) % np.uint64(_BUCKETS)).astype(np.int64), first


class WordInputs:
    """How many toxic and clean texts hold each word and each character sequence."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        self.words, self.grams = np.zeros((2, _BUCKETS), np.int32), np.zeros((2, _BUCKETS), np.int32)
        for label in (0, 1):
            found = words(texts.filter(pa.array(labels == label)), lower=True)
            owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
            bucket = (found.hashes % np.uint64(_BUCKETS)).astype(np.int64)
            self._add(self.words[label], owner, bucket)
            gram, first = _grams(found, np.arange(len(bucket)))
            self._add(self.grams[label], np.repeat(owner, np.diff(first, append=len(gram))), gram)

    @staticmethod
    def _add(counts: np.ndarray, owner: np.ndarray, bucket: np.ndarray) -> None:
        once = np.unique(owner * _BUCKETS + bucket) % _BUCKETS
        counts += np.bincount(once, minlength=_BUCKETS).astype(np.int32)

    @staticmethod
    def _odds(counts: np.ndarray, own: int | None) -> np.ndarray:
        """Smoothed log odds; own is the label of the texts that are looked up, to leave each out itself."""
        held = [np.maximum(counts[label] - (own == label), 0) + 2.0 for label in (0, 1)]
        return np.log(held[1] / held[0]).astype(np.float32)

    def tables(self, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        return self._odds(self.words, own), self._odds(self.grams, own)


def word_inputs(found: Words, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The three numbers of every word; a last row of zeros stands for no word."""
    _, place, number = np.unique(found.hashes, return_index=True, return_inverse=True)
    out = np.zeros((len(number) + 1, 3), np.float32)
    if len(place):
        gram, first = _grams(found, place)
        odds = tables[1][gram]
        mean = np.add.reduceat(odds, first) / np.diff(first, append=len(gram))
        own = tables[0][(found.hashes[place] % np.uint64(_BUCKETS)).astype(np.int64)]
        out[:-1] = np.column_stack([own, np.maximum.reduceat(odds, first), mean])[number]
    return out


def window_places(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words in each window, -1 behind the end of a short text, and the window's text."""
    n = np.diff(first)
    count = np.where(n > 0, np.maximum(0, -(-(n - WINDOW) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(n)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    # The last window ends with the text.
    start = np.minimum(number * STRIDE, np.maximum(n[text] - WINDOW, 0))
    place = start[:, None] + np.arange(WINDOW)
    return np.where(place < n[text][:, None], first[:-1][text][:, None] + place, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityNetwork:
    """Gated recurrent units in both directions, attention pooling and one output."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.p = {"attend": start(2 * UNITS), "out": start(2 * UNITS), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.p |= {f"w{way}": start(3, 3 * UNITS), f"u{way}": start(UNITS, 3 * UNITS), f"c{way}": np.zeros(3 * UNITS, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str, steps: list | None) -> np.ndarray:
        """States after each word; steps, if given, collects what the way back needs."""
        given = x @ self.p[f"w{way}"] + self.p[f"c{way}"]
        state = np.zeros((x.shape[1], UNITS), np.float32)
        states = np.empty((*x.shape[:2], UNITS), np.float32)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            inner = state @ self.p[f"u{way}"]
            gates = _sigmoid(given[t, :, : 2 * UNITS] + inner[:, : 2 * UNITS])
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(given[t, :, 2 * UNITS :] + reset * inner[:, 2 * UNITS :])
            if steps is not None:
                steps.append((t, state, inner[:, 2 * UNITS :], keep, reset, new))
            state = np.where(mask[t][:, None], keep * state + (1 - keep) * new, state)
            states[t] = state
        return states

    def forward(self, x: np.ndarray, mask: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Score of each window; x is words by windows by inputs."""
        steps = {way: None if kept is None else [] for way in "fb"}
        states = np.concatenate([self._read(x, mask, way, steps[way]) for way in "fb"], axis=2)
        attention = np.where(mask, states @ self.p["attend"], -1e9)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = (attention[:, :, None] * states).sum(axis=0)
        score = _sigmoid(pooled @ self.p["out"] + self.p["bias"])
        if kept is not None:
            kept |= {"steps": steps, "states": states, "attention": attention, "pooled": pooled}
        return score

    def gradient(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy by every parameter."""
        kept: dict = {}
        error = (self.forward(x, mask, kept) - y) / len(y)
        states, attention, pooled = kept["states"], kept["attention"], kept["pooled"]
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_attention = (states * to_pooled).sum(axis=2)
        to_attention = attention * (to_attention - (attention * to_attention).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", to_attention, states)
        to_states = attention[:, :, None] * to_pooled + to_attention[:, :, None] * self.p["attend"]
        for number, way in enumerate("fb"):
            own = to_states[:, :, number * UNITS : (number + 1) * UNITS]
            u, later = self.p[f"u{way}"], np.zeros((x.shape[1], UNITS), np.float32)
            to_given, gu = np.zeros((*x.shape[:2], 3 * UNITS), np.float32), np.zeros_like(u)
            for t, state, inner, keep, reset, new in reversed(kept["steps"][way]):
                total = later + own[t]
                moved = total * mask[t][:, None]
                to_new = moved * (1 - keep) * (1 - new**2)
                to_keep = moved * (state - new) * keep * (1 - keep)
                to_reset = to_new * inner * reset * (1 - reset)
                to_given[t] = np.concatenate([to_keep, to_reset, to_new], axis=1)
                to_inner = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
                gu += state.T @ to_inner
                later = total - moved + moved * keep + to_inner @ u.T
            g |= {f"u{way}": gu, f"w{way}": np.einsum("tbi,tbh->ih", x, to_given), f"c{way}": to_given.sum(axis=(0, 1))}
        return g

    def fit(self, x: np.ndarray, mask: np.ndarray, text: np.ndarray, labels: np.ndarray, rounds: int = 4) -> None:
        """Adam steps on the window of each text that scores highest at the start of a round."""
        rng = np.random.default_rng(2)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        # At first the window with the most suspicious word stands for its text.
        score = x[:, :, 1].max(axis=0)
        for _ in range(rounds):
            order = np.lexsort((score, text))
            worst = order[np.flatnonzero(np.diff(text[order], append=-1))]
            for _ in range(3):
                for part in np.array_split(rng.permutation(worst), max(1, len(worst) // 128)):
                    step += 1
                    for k, g in self.gradient(x[:, part], mask[:, part], labels[text[part]]).items():
                        mean[k] = 0.9 * mean[k] + 0.1 * g
                        square[k] = 0.99 * square[k] + 0.01 * g**2
                        size = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                        self.p[k] = (self.p[k] - 0.02 * size).astype(np.float32)
            score = self.scores(x, mask)

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        parts = [self.forward(x[:, i : i + _AT_ONCE], mask[:, i : i + _AT_ONCE]) for i in range(0, x.shape[1], _AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)


class ToxicityModel:
    """The word inputs and the network, fitted on labelled texts."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        counts = WordInputs(texts, labels)
        parts, begin = [], 0
        for label in (0, 1):
            found = words(texts.filter(pa.array(labels == label)), lower=True)
            place, text = window_places(found.first)
            parts.append((word_inputs(found, counts.tables(label))[place], place >= 0, text + begin))
            begin += len(found.first) - 1
        x, mask, text = map(np.concatenate, zip(*parts))
        self.tables = counts.tables()
        self.network = ToxicityNetwork()
        self.network.fit(
            np.ascontiguousarray(x.transpose(1, 0, 2)), mask.T, text, np.sort(labels).astype(np.float32)
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest window score of each text, 0 for a text without words."""
        found = words(texts, lower=True)
        inputs = word_inputs(found, self.tables)
        place, text = window_places(found.first)
        out = np.zeros(len(texts))
        for i in range(0, len(place), _AT_ONCE):
            part = place[i : i + _AT_ONCE].T
            np.maximum.at(out, text[i : i + _AT_ONCE], self.network.forward(inputs[part], part >= 0))
        return out


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE) -> DataFrame:
    """doc_id and score (0 to 1, higher for label 1) for every row of docs.

    labels holds doc_id and the label column; at most rows of them are
    learned from. Null, empty and blank texts score 0, and so does every
    text if the labels do not hold both values. Other columns are left out.
    """
    texts, known = training_sample(docs, labels, label, rows)
    fitted = ToxicityModel(texts, known) if len(np.unique(known)) == 2 else None
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in all_chunks(batches):
            score = model.value.score(batch.column("text")) if model.value else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document and mark the toxic ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_toxicity(docs, labels)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """docs without the rows whose doc_id has a text that scores threshold or more."""
    path = new_run_dir(docs.sparkSession, "toxic")
    toxic = score_toxicity(docs, labels).where(F.col("score") >= threshold)
    toxic.select(F.col("doc_id").alias("_toxic")).write.parquet(path)
    # Read from files, so Spark knows its size when it chooses how to join the texts with it.
    toxic = docs.sparkSession.read.parquet(path)
    return docs.join(toxic, docs["doc_id"].cast("long").eqNullSafe(F.col("_toxic")), "left_anti")
