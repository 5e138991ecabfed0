"""Runs equal those found by trying every period at every word."""

import random

import numpy as np

from matchlens.llm.periodic_runs import collapse_runs, runs


def _plain(words, least=24, repeats=3):
    """Every maximal stretch for every period; the smallest period of a stretch counts."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, repeats * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def _kept(words, found):
    drop = {i for a, n, q in found for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def _periodic(rng):
    words = []
    for _ in range(rng.randint(1, 6)):
        root = rng.choices("abc", k=rng.randint(1, 9))
        words += (root * 30)[: rng.randint(1, 90)]
    return words


def test_small_alphabets():
    rng = random.Random(3)
    for case in range(600):
        words = rng.choices("ab"[: 1 + case % 2], k=rng.randint(0, 80)) if case % 3 else _periodic(rng)
        symbols = np.array([ord(w) for w in words], np.int64)
        for least, repeats in ((24, 3), (2, 2), (5, 2)):
            got = list(map(tuple, runs(symbols, len(words) // repeats, least, repeats).T.tolist()))
            assert got == _plain(words, least, repeats), words


def test_documents(spark):
    rng = random.Random(4)
    texts = [" ".join(_periodic(rng)) for _ in range(200)]
    texts += [None, "", " \n", "é " * 30, "A a " * 12, "x" * 50, "a\x00 b " * 20, " y z\t" * 15]
    texts += [" ".join(map(str, range(3000))) + " tail" * 40_000 + " end", " ".join(_periodic(rng) * 300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        r = by_id[doc_id]
        assert r.n_words == len(words)
        if len(words) < 2000:
            want = _plain(words)
            assert [tuple(x) for x in r.runs] == want
            assert r.text == _kept(words, want)
    long = by_id[len(texts) - 2]
    assert [tuple(x) for x in long.runs] == [(3000, 40_000, 1)]
    assert long.text == " ".join(map(str, range(3000))) + " tail end"
    assert collapse_runs(docs.limit(0)).count() == 0
