"""Most of the true neighbours are found, and exactly those when every list is searched."""

import os

import numpy as np
import pytest

from matchlens.llm import nearest_vectors
from matchlens.llm.nearest_vectors import find_nearest


def _expected(ids, x, asked, k):
    out = {}
    for i in asked:
        score = (x * x[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r["rank"]
    return out


def test_exact_when_all_lists_are_searched(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK", 50)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8)) * rng.uniform(0.5, 2, size=(300, 1))
    x[100:200] = x[100]
    ids = rng.permutation(1000)[:300]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [float("nan")] * 8), (None, [1.0] * 8)]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, x)] + odd
    table = spark.createDataFrame([(*r, "x") for r in [*rows, rows[3]]], "vec_id long, embedding array<double>, rank string")
    asked = range(0, 300, 7)
    got = _found(find_nearest(table, table.where(table.vec_id.isin([int(ids[i]) for i in asked] + [2000])), k=6, reach=1e9))
    want = _expected(ids, x, asked, 6)
    assert got.keys() == want.keys()
    for query, best in want.items():
        assert [v for v, _ in got[query]] == [v for v, _ in best]
        assert [s for _, s in got[query]] == pytest.approx([s for _, s in best])
    assert find_nearest(table.limit(0), table).count() == 0


@pytest.mark.parametrize("k", [20, 200])
def test_small_distant_groups_get_all_their_rows(spark, k):
    rng = np.random.default_rng(2)
    x = np.repeat(np.eye(6) * 5, 15, axis=0) + rng.normal(size=(90, 6)) * 0.01
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = _found(find_nearest(table, table, k=k))
    assert {i: len({v for v, _ in got.get(i, [])}) for i in range(90)} == dict.fromkeys(range(90), min(k, 89))


def test_recall(spark):
    for name in ("sf0.01", "sf0.1"):
        table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "embeddings.parquet"))
        got = _found(find_nearest(table, table.where("vec_id % 20 = 0")))
        held = table.orderBy("vec_id").toPandas()
        ids, x = held["vec_id"].to_numpy(), np.stack(held["embedding"]).astype(np.float64)
        want = _expected(ids, x, np.flatnonzero(ids % 20 == 0), 20)
        hits = [len({v for v, _ in got[q]} & {v for v, _ in best}) / len(best) for q, best in want.items()]
        assert np.mean(hits) >= 0.9
