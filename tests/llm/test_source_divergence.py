"""Distances and typical words of sources equal a plain count."""

import random
import re
from collections import Counter, defaultdict

import pytest

from matchlens.llm.source_divergence import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows, min_docs=10, top=10):
    """The same audit, word by word."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    kept = {lang: sorted(t for t, n in c.items() if n >= min_docs) for lang, c in held.items()}
    out = set()
    share = {}
    for lang, terms in kept.items():
        sources = [s for g, s in counts if g == lang]
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])
        for name, c in [*((s, counts[lang, s]) for s in sources), (None, whole)]:
            total = sum(c[t] for t in terms)
            share[lang, name] = [1 + 10**9 * (c[t] + 2) // (total + 2 * len(terms)) for t in terms]
        for s in sources:
            p = share[lang, s]
            far = [(sum((a - b) ** 2 // (a + b) for a, b in zip(p, share[lang, o])), o) for o in sources if o != s]
            own = [((a - b) ** 2 // (a + b), t) for a, b, t in zip(p, share[lang, None], terms)
                   if a > b and counts[lang, s][t]]
            for part, found in (("pair", far), ("term", own)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                best = found if part == "pair" else found[:top]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(best)}
    return out


@pytest.mark.parametrize("block_shares", [1 << 20, 40])
def test_equals_plain_count(spark, block_shares):
    rng = random.Random(5)
    words = ["Über", "été", "the", "THE", "a1b", "x_y", "née", "\x00z", "日本", "q"] + [f"w{c}{d}" for c in "abcdefg" for d in "hijklm"]
    weights = [1 / (1 + i) for i in range(len(words))]
    rows = [
        (" ".join(rng.choices(words, weights, k=rng.randint(0, 60))), rng.choice(["en", "de", None]),
         rng.choice(["a", "a", "a", "b", "é", None]), "x")
        for _ in range(400)
    ] + [(None, "en", "silent", "x"), ("", "fr", "a", "x"), ("rare", "fr", "b", "x"), ("alone", "it", "only", "x")]
    rows += rows[:30]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term string")
    got = [tuple(r) for r in divergence(docs, block_shares=block_shares).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _plain([r[:3] for r in rows])


def test_empty(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence(docs).count() == 0
