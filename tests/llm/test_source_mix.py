"""Sources come near their targets, no document exceeds its limit, reruns agree."""

from collections import defaultdict

import pytest

from matchlens.llm.source_mix import mix_sources, repeat_documents


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Reference: refill the sources that are not full until none overflows."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        left = total - sum(full.values())
        over = {s for s, w in rest.items() if left * w / sum(rest.values()) > most * sizes[s]}
        if not over:
            return full | {s: left * w / sum(rest.values()) for s, w in rest.items()}
        full |= {s: most * sizes[s] for s in over}


def test_targets_and_copies(spark):
    rows = [
        (i, " ".join(["w"] * (1 + i * 7 % 40)), ["hot", "a", "b", None, "é"][i % 9 if i % 9 < 5 else 0], "x")
        for i in range(3000)
    ] + [(9000, None, "a", "x"), (9001, "", "a", "x"), (9002, "  ", "blank", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    source = {r[0]: r[2] for r in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2
    want = _targets(sizes)
    for r in got:
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - want[s]) <= 20 for s in sizes)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    repeated = repeat_documents(docs)
    assert repeated.columns == docs.columns
    assert repeated.count() == sum(r["copies"] for r in got)


def _expected_copies(sizes, target, most=2.0):
    """Reference: by bisection, copies in proportion to the digits of a size, at most ``most``, that meet the target."""
    low, high = 0.0, most
    for _ in range(100):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(most, level * len(f"{s:b}")) * s for s in sizes) < target else (low, level)
    return {s: min(most, low * len(f"{s:b}")) for s in sizes}


def test_documents_have_their_own_chances(spark):
    """Averaged over many draws every size is taken as often as expected, and none outside its whole numbers."""
    sizes = [1 + i % 60 for i in range(600)] + [3000, 3000]
    rows = [(i, " ".join(["w"] * s), "ab"[i % 3 == 0]) for i, s in enumerate(sizes)]
    rows += rows[:6]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(2).cache()
    got = [r for seed in range(12) for r in mix_sources(docs, seed=seed).collect()]
    assert len(got) == 12 * len(rows)
    taken = defaultdict(list)
    for r in got:
        taken["ab"[r.doc_id % 3 == 0], r["size"]].append(r.copies)
    for source in "ab":
        own = [len(text.split()) for _, text, s in rows if s == source]
        want = _expected_copies(own, _targets({s: sum(len(t.split()) for _, t, x in rows if x == s) for s in "ab"})[source])
        for s in set(own):
            assert {int(want[s] + 1e-6), -int(-want[s] // 1)} >= set(taken[source, s])
        for low, high in ((1, 7), (8, 31), (32, 60)):
            sample = [(c, want[s]) for s in set(own) if low <= s <= high for c in taken[source, s]]
            assert sum(c for c, _ in sample) / len(sample) == pytest.approx(sum(e for _, e in sample) / len(sample), abs=0.1)


def test_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0
