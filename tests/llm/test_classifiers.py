"""Both classifiers separate held-out texts and give every odd row a score."""

import random

import numpy as np
import pytest

from matchlens.llm.labelled import held_out
from matchlens.llm.quality import score_quality
from matchlens.llm.toxicity import ToxicityNetwork, drop_toxic, score_toxicity, window_places


def _documents(spark, spoil):
    """Made-up texts of random syllables; every third is spoiled."""
    rng = random.Random(4)
    rows = []
    for i in range(900):
        found = ["".join(rng.choices(["an", "er", "th", "on", "re"], k=rng.randint(1, 3))) for _ in range(rng.randint(20, 150))]
        rows.append((i, " ".join(spoil(found, rng) if i % 3 == 0 else found), "x"))
    rows += [(10_000 + i, text, None) for i, text in enumerate([None, "", " \n", "x", "é" * 50_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = [(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(900)] + [(10_000, 1, 0), (5, None, None)]
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def _insult(found, rng):
    for _ in range(3):
        found[rng.randrange(len(found))] = "zork" + rng.choice(["an", "er", "is", "um"])
    return found


def _check(spark, scored, docs, good):
    test = docs.select("doc_id").where(held_out(docs["doc_id"])).toPandas()["doc_id"]
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    known = [i for i in test if i < 900]
    right = np.mean([(scores[i] >= 0.5) == good(i) for i in known])
    assert len(known) > 100 and right > 0.95


def test_quality(spark):
    docs, labels = _documents(spark, lambda found, rng: [w.upper() + "!!" for w in found])
    _check(spark, score_quality(docs, labels), docs, lambda i: i % 3 != 0)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_toxicity(spark):
    docs, labels = _documents(spark, _insult)
    _check(spark, score_toxicity(docs, labels), docs, lambda i: i % 3 == 0)
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and 595 <= kept.count() <= 620
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_windows_cover_every_word():
    first = np.cumsum([0, 0, 1, 32, 33, 100, 48])
    place, text = window_places(first)
    assert set(place[place >= 0]) == set(range(first[-1]))
    assert all((place[i][place[i] >= 0] >= first[t]).all() and place[i].max() < first[t + 1] for i, t in enumerate(text))


def test_gradient_matches_differences():
    net, rng = ToxicityNetwork(), np.random.default_rng(0)
    x, y = rng.normal(size=(5, 4, 3)).astype(np.float32), np.array([0, 1, 1, 0])
    mask = np.ones((5, 4), bool)
    mask[3:, 1] = False

    def loss():
        score = net.forward(x, mask).astype(np.float64)
        return -np.mean(y * np.log(score) + (1 - y) * np.log(1 - score))

    for name, gradient in net.gradient(x, mask, y).items():
        at = (0,) * gradient.ndim
        value = net.p[name][at]
        net.p[name][at] = value + 0.01
        above = loss()
        net.p[name][at] = value - 0.01
        assert gradient[at] == pytest.approx((above - loss()) / 0.02, abs=1e-4)
        net.p[name][at] = value
