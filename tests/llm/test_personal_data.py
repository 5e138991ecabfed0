"""Spans agree with a plain search by the patterns; revealing words go with their entity."""

import random
import re

from matchlens.llm.personal_data import find_personal_data, remove_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
        "card": 16 <= len(digits) <= 19 and _luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def _spans(text, kind):
    return [m.span() for m in re.finditer(PLAIN[kind], text or "") if _valid(kind, m[0])]


#: Made up for the test.
MADE_UP = [
    None, "", "a@b.c@d.e _x@y.z", "x@y a@b@c.dd", "1.2.3.4.5.6.7.8 256.1.1.1 10.0.0.1", "4111 1111 1111 1111",
    "é😀 mail me: jo.doe+1@mail.example.com or +1 (375) 555-4393", "a" * 20000 + "@x.y", "9" * 20000,
    "a@b" + ".c" * 8000, "+1 23", "4111-1111-1111-1112", "1 " * 3000, "0255.1.1.1",
]


def test_matches_plain_search(spark):
    rng = random.Random(3)
    made = ["".join(rng.choices("a1.@+- (é4", k=rng.randint(5, 60))) for _ in range(1500)]
    texts = MADE_UP + made + ["4111" + "".join(rng.choices("0123456789 -", k=14)) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r._personal_data for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        for kind in PLAIN:
            assert [(s.start, s.end) for s in got[i][kind]] == _spans(text, kind), (text, kind)


def test_revealing_words_are_generalised(spark):
    rows = [(i, f"{'abcd'[i] * 5} ask zorblatt jo@mail.example or so", "x") for i in range(4)]
    rows += [(10 + i, f"ask anyone or so {i}", "x") for i in range(20)] + [(99, None, "x"), (98, "", "x"), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _found string")
    clean = remove_personal_data(docs)
    assert clean.columns == docs.columns
    texts = sorted((r.doc_id, r.text) for r in clean.collect() if r.text)
    assert texts[0] == texts[1] == (0, "aaaaa ask [term] [email] or so")
    assert texts[-1] == (98, "") or texts[-1] == (29, "ask anyone or so 19")
    assert clean.count() == len(rows)
    assert remove_personal_data(docs.limit(0)).count() == 0


def test_revealing_words_are_generalised_wherever_they_stand(spark):
    # The name and address are made up for the test.
    filler = "this is what we all have to say about it " * 5
    rows = [(i, f"Zorblatt wrote: {filler} zorblatt@mail.example {filler} ZORBLATT {i}") for i in range(4)]
    rows += [(4, "zorblatt was here"), *((10 + i, f"{i} {filler}") for i in range(20))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in remove_personal_data(docs).collect()}
    assert texts[0] == f"[term] [term]: {filler} [email] {filler} [term] 0"
    assert texts[4] == "[term] was here"
    assert texts[10] == f"0 {filler}"


def _revealing(texts, min_docs=3, threshold=0.5, min_lift=4.0):
    """Terms that reveal an entity, by comparing every term with every entity."""
    held = []
    for text in set(t or "" for t in texts):
        entities = {text[a:b] for kind in PLAIN for a, b in _spans(text, kind)}
        words = re.sub(PLAIN["email"], " ", text)
        held.append((set(re.findall(r"[^\W\d_]+", words.lower())), entities))
    terms, entities = (set().union(*(h[i] for h in held)) for i in (0, 1))
    out = set()
    for t in terms:
        n = sum(t in h[0] for h in held)
        for e in entities:
            common, both = sum(e in h[1] for h in held), sum(t in h[0] and e in h[1] for h in held)
            if both >= max(min_docs, threshold * n) and both * len(held) >= min_lift * n * common:
                out.add(t)
    return out


def test_common_entities_reveal_nothing_and_terms_equal_plain_count(spark):
    # Names and addresses are made up for the test.
    rng = random.Random(8)
    words = [a + b for a in ("ka", "mo", "ti", "ru") for b in ("lan", "ber", "sol", "dim", "fex")]
    texts = [" ".join(rng.choices(words, k=6)) + (" write to office@all.example" if i % 10 < 7 else "") for i in range(100)]
    texts += [f"{rng.choice(words)} Quillon {quiet} quillon@rare.example" for quiet in words[:5]] + texts[:30] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r._personal_data.term for r in find_personal_data(docs).collect()}
    want = _revealing(texts)
    assert "quillon" in want and not want & {*words, "write", "to"}
    for i, text in enumerate(texts):
        assert [s.found.lower() for s in got[i]] == [w for w in re.findall(r"[^\W\d_]+", re.sub(PLAIN["email"], " ", text.lower())) if w in want]


def test_many_matches_in_one_text(spark):
    # Addresses are made up for the test.
    text = "é " + " ".join(f"u{i}@mail.example then" for i in range(40_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert remove_personal_data(docs).first().text == "é " + " ".join(["[email] then"] * 40_000)
