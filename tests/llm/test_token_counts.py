"""Token counts agree with the tokenizers library on odd and random texts."""

import os
import random

from pyspark.sql import functions as F

from matchlens.llm.token_counts import MergeCounter, count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "", " ", "  ", "a  ", " a", "a\n \nb", "a\n ", "x\n <|endoftext|>  y", "<|endoftext|><|endoftext|>",
    "a" * 5000, "\x1c\x1d a\x85b   c", "日本語テキスト", "'s 'S it's", "a\x00b", "one two  three   four",
]


def _expected(texts):
    from tokenizers import Tokenizer

    encoded = Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)
    return [len(e.ids) for e in encoded]


def test_matches_library():
    rng = random.Random(7)
    letters = "aA1 .  \n\t'sé日\x1c\x85 ٣½ⅷ—!"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 50))) for _ in range(5000)]
    assert MergeCounter(VOCABULARY).count(texts) == _expected(texts)


def test_rows_nulls_repeats_and_extra_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "two words", "x"), (3, "two words", "x"), (None, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, count_tokens(docs, VOCABULARY).collect()), key=str)
    one = _expected(["é"])[0]
    assert got == sorted([(1, 0, 0), (2, 0, 0), (3, 9, 2), (3, 9, 2), (None, 2, one)], key=str)
    assert count_tokens(docs.where(F.lit(False)), VOCABULARY).count() == 0
