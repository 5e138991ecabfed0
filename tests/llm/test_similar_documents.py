"""Groups agree with a comparison of all pairs of sets."""

import random
import re

import pytest

from matchlens.llm.similar_documents import group_similar, keep_one_of_each

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _set(text, length):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + length]) for i in range(max(1, len(found) - length + 1))} if found else set()


def _expected(rows, length, percent):
    sets = [_set(text, length) for _, text in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                label[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def _rows():
    rng = random.Random(11)
    shared = rng.choices("abcdefghijklmnop", k=40)
    texts = [None, "", " \n ", "one", "One", "one two", "ONE  two", "É x y", "é x y"]
    for _ in range(60):
        base = rng.choices([a + b for a in "abcdefgh" for b in "xyzw"], k=rng.choice([5, 12, 20, 60, 150, 400]))
        base = base + shared * (rng.random() < 0.3)
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice("qrstuv")
            texts.append(" ".join(copy))
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("length,percent", [(3, 90), (5, 80), (1, 90)])
def test_matches_all_pairs(spark, length, percent, monkeypatch):
    monkeypatch.setattr("matchlens.llm.similar_documents.BLOCK_DOCS", 5)
    rows = _rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    got = group_similar(docs, length, percent, group_bytes=20000, block_keys=500).collect()
    assert sorted(map(tuple, got)) == _expected(rows, length, percent)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f"), (1, "A b c d e f"), (2, "other words"), (4, None), (5, None), (2, "other words")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, component long")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 2, 4, 5]
    assert keep_one_of_each(docs.limit(0)).count() == 0
