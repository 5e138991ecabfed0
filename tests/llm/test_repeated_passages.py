"""Removed passages agree with a plain search for every run of words."""

import random
import re

from matchlens.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(rows, length):
    first = {}
    for doc_id, text in rows:
        found = WORD.findall(text or "")
        for i in range(len(found) - length + 1):
            run = tuple(found[i : i + length])
            first[run] = min(first.get(run, 1 << 62), doc_id)
    out = []
    for doc_id, text in rows:
        found = WORD.findall(text or "")
        gone = set()
        for i in range(len(found) - length + 1):
            if first[tuple(found[i : i + length])] < doc_id:
                gone.update(range(i, i + length))
        out.append((doc_id, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)))
    return sorted(out)


def test_matches_plain_search(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choices("abcdefgé", k=rng.randint(3, 30))) for _ in range(30)]
    rows = [(i * 3 % 401, "\n ".join(rng.choices(passages, k=rng.randint(1, 6))) + rng.choice(["", " ", "\t"])) for i in range(401)]
    rows += [(900, None), (901, ""), (902, " \n "), (903, "x" * 100000), (7, rows[0][1]), (7, rows[0][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, group_id string")
    for length in (4, 13):
        got = remove_repeated_passages(docs, length, group_bytes=3000, block_runs=500).collect()
        assert sorted(map(tuple, got)) == _expected(rows, length)


def test_empty(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
