"""Formatted conversations read back as they were, and only the learned role is under the mask."""

import os
import random

import numpy as np

from matchlens.llm.chat_format import ChatTemplate, format_conversations, read_conversations

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip_of_texts_that_hold_marks():
    # Made-up turns, many of which imitate the marks of the format.
    rng = random.Random(2)
    pieces = ["<|end|>", "<\\|end|>", "<|turn|>", "<|text|>", "<|endoftext|>", "<", "|", "\\", " ", "\n", "é", "日本", "ok", "|>"]
    template = ChatTemplate(VOCABULARY)
    for _ in range(500):
        turns = [
            {"role": rng.choice(["user", "assistant", "assistant", "<|text|>", ""]), "text": "".join(rng.choices(pieces, k=rng.randint(0, 12)))}
            for _ in range(rng.randint(1, 6))
        ]
        text, spans = template.render(turns, "assistant")
        assert template.read(text) == turns
        [(ids, mask)] = template.encode([text], [spans])
        said = [t["text"] for t in turns if t["role"] == "assistant" and t["text"]]
        assert template.learned(np.array(ids), mask) == said


def test_rows(spark):
    # Made-up chat turns.
    rows = [
        (1, 1, "assistant", " Good day\n", "x"), (1, 0, "user", "Hello", "x"), (2, 0, "user", None, "x"),
        (3, None, "assistant", "last", "x"), (3, 5, None, "é", "x"), (3, 5, None, "é", "x"),
        (4, 0, "user", "long " * 300_000, "x"), (4, 1, "assistant", "yes " * 300_000, "x"), (None, 0, "assistant", "", None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tokens string")
    formatted = format_conversations(turns, VOCABULARY)
    got = {r.conv_id: r for r in read_conversations(formatted, VOCABULARY).collect()}
    assert {k: ([tuple(t) for t in r.turns], r.learned) for k, r in got.items()} == {
        1: ([("user", "Hello"), ("assistant", " Good day\n")], [" Good day\n"]),
        2: ([("user", "")], []),
        3: ([("", "é"), ("", "é"), ("assistant", "last")], ["last"]),
        4: ([("user", "long " * 300_000), ("assistant", "yes " * 300_000)], ["yes " * 300_000]),
        None: ([("assistant", "")], []),
    }
    text = formatted.where("conv_id = 1").first().text
    assert text == "<|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|> Good day\n<|end|>"
    assert format_conversations(turns.limit(0), VOCABULARY).count() == 0
