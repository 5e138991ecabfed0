"""Ids equal those of the sentencepiece library, and decoding gives the text back."""

import os
import random

from matchlens.llm.pieces import MODEL, PieceCoder, decode_pieces, encode_pieces, round_trip

PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _texts():
    rng = random.Random(9)
    letters = "aaeinrsth  .,\n\tÉé日本😀\x00-_09"
    texts = ["", " ", "   a  b ", "a" * 3000, "ab" * 2000, "日本語" * 500, " " * 300, "😀‍👧", "naïve coöperation\r\n", "<s> </s> <unk> <0x41>"]
    return texts + ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(3000)]


def test_matches_library():
    import numpy as np
    from sentencepiece import SentencePieceProcessor

    coder, library = PieceCoder(PATH), SentencePieceProcessor(model_file=PATH)
    for text in _texts():
        ids = np.frombuffer(coder.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text
        assert coder.decode(ids) == text


def test_many_texts_are_searched_side_by_side(monkeypatch):
    import pyarrow as pa
    from sentencepiece import SentencePieceProcessor

    coder, library = PieceCoder(PATH), SentencePieceProcessor(model_file=PATH)
    monkeypatch.setattr("matchlens.llm.pieces.BLOCK", 1000)
    alone = []
    monkeypatch.setattr(coder, "stream", lambda text: alone.append(text) or PieceCoder.stream(coder, text))
    texts = [*_texts(), "b" * 499, "b" * 500, None, " \u2581 a", "\u2581"]
    ids = coder.encode_all(pa.array(texts)[1:])
    assert ids.to_pylist() == [library.encode(text or "") for text in texts[1:]]
    # Only long stretches are searched one at a time.
    assert alone and min(map(len, alone)) > 500
    # Bytes that form no text, as no encoder gives them, become marks.
    broken = pa.array([[coder.byte[0xE2]], None, ids[1].as_py()], pa.list_(pa.int32()))
    assert coder.decode_all(broken).to_pylist() == ["\ufffd", "", texts[2]]


def test_neighbours_stay_apart_as_merging_says():
    coder, rng = PieceCoder(PATH), random.Random(1)
    pieces = [p for p in coder.id if coder.merge(p) == [p]]
    pieces += [p for p in pieces if len(set(p)) == 1] * 50
    for _ in range(40_000):
        pair = rng.choices(pieces, k=2)
        assert coder.fits(coder.id[pair[0]], coder.id[pair[1]]) == (coder.merge("".join(pair)) == pair), pair


def test_ids_become_final_while_the_text_is_read():
    coder = PieceCoder(PATH)
    parts = list(coder.stream("internationalisation" * 200))
    assert len(parts) > 20 and max(map(len, parts)) < 200


def test_round_trip_of_a_table(spark):
    rows = [(i, text, "x") for i, text in enumerate(_texts()[:200])] + [(5000, None, "x"), (0, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    back = decode_pieces(encode_pieces(docs, PATH), PATH).collect()
    assert sorted((r.doc_id, r.text) for r in back) == sorted((i, text or "") for i, text, _ in rows)
    assert encode_pieces(docs.limit(0), PATH).count() == 0


def test_registered_round_trip(spark):
    texts = [*_texts()[:50], None, "a\u2581b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {r.doc_id: r.ids for r in encode_pieces(docs, PATH).collect()}
    got = round_trip(docs, PATH).collect()
    assert {r.doc_id: r.ids for r in got} == want
    # A space mark in a text comes back as a space.
    assert [r.doc_id for r in got if not r.restored] == [len(texts) - 1]
