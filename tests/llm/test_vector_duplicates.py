"""Links, counts and groups agree with all pairs of cosines."""

import numpy as np
import pytest

from matchlens.llm import vector_duplicates
from matchlens.llm.vector_duplicates import link_vectors


def _vectors():
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(25):
        base = rng.normal(size=16)
        rows += [list(map(float, base + rng.normal(size=16) * 0.07)) for _ in range(rng.integers(1, 12))]
    rows += [rows[0]] * 30 + [[v * 3 for v in rows[1]], [v * 1e-200 for v in rows[2]]]
    return rows


def _one_large_group():
    """A third of the vectors are near copies of one, and no two are equal."""
    rng = np.random.default_rng(5)
    base, others = rng.normal(size=64), rng.normal(size=(800, 64))
    return [*(base + rng.normal(size=(400, 64)) * 0.2).tolist(), *others.tolist()]


@pytest.mark.parametrize(
    ("made", "block", "pivots"),
    [(_vectors, 7, 256), (_vectors, 1000, 2), (_one_large_group, 100, 256), (_one_large_group, 1000, 2)],
)
def test_matches_all_pairs(spark, made, block, pivots, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    rows = made()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    table = [(i * 7 % 2003, v, "x") for i, v in enumerate(rows + odd)]
    found = link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, node string"), pivots=pivots).collect()
    unit = np.array(rows) / np.abs(rows).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    reach = near
    while (reach @ reach != reach).any():
        reach = reach @ reach
    ids = np.array([t[0] for t in table])
    want = [(int(ids[i]), int(near[i].sum()) - 1, int(ids[: len(rows)][reach[i]].min())) for i in range(len(rows))]
    want += [(int(i), 0, int(i)) for i in ids[len(rows) :]]
    assert sorted(map(tuple, found)) == sorted(want)


def test_all_alike(spark):
    """Where no two vectors lie apart every pair is still compared."""
    rows = [(i, [1.0, i / 1000]) for i in range(40)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == [(i, 39, 0) for i in range(40)]


def test_empty(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
