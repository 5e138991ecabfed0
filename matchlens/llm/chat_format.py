"""Format conversations as token ids, with a mask of the tokens that a model learns to write.

A conversation becomes one text:

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Good day<|end|>

The marks are added to the vocabulary as special tokens, so that no token
reaches over the edge of a text. Where a conversation itself contains a mark
or a special token of the vocabulary, a backslash behind its first character
disarms it: ``<|end|>`` becomes ``<\\|end|>``, and ``<\\|end|>`` becomes
``<\\\\|end|>``. Reading removes one backslash again, so every text comes back
as it was.

Each conversation is encoded once, with the offsets of its tokens. The
texts to learn are known by their offsets too, and a binary search finds
the tokens of each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
#: Characters of the conversations that are encoded at once.
CHUNK_CHARS = 1 << 20


class ChatTemplate:
    """Writes and reads formatted conversations with one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.add_special_tokens([TURN, TEXT, END])
        controls = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._armed = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in controls))
        self._disarmed = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in controls))
        self._turns = re.compile("(.*?)".join(map(re.escape, (TURN, TEXT, END))), re.DOTALL)

    def escape(self, text: str) -> str:
        return self._armed.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self._disarmed.sub(lambda m: m[0][0] + m[0][2:], text)

    def render(self, turns: list[dict], learned: str) -> tuple[str, np.ndarray]:
        """The text of a conversation, and where each text of the learned role begins and ends."""
        parts, spans, at = [], [], 0
        for turn in turns:
            head, text = TURN + self.escape(turn["role"]) + TEXT, self.escape(turn["text"])
            if turn["role"] == learned:
                spans.append((at + len(head), at + len(head) + len(text)))
            parts += [head, text, END]
            at += len(head) + len(text) + len(END)
        return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)

    def encode(self, texts: list[str], spans: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray]]:
        """Token ids of each text, and a mask of the tokens inside its spans."""
        for found, inside in zip(self._tokenizer.encode_batch(texts, add_special_tokens=False), spans):
            begin, end = np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2).T
            change = np.zeros(len(begin) + 1, np.int64)
            np.add.at(change, np.searchsorted(end, inside[:, 0], "right"), 1)
            np.add.at(change, np.searchsorted(begin, inside[:, 1], "left"), -1)
            yield found.ids, np.cumsum(change[:-1]) > 0

    def read(self, text: str) -> list[dict]:
        """The turns of a formatted conversation."""
        return [{"role": self.unescape(r), "text": self.unescape(t)} for r, t in self._turns.findall(text)]

    def learned(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """The text of every stretch of tokens under a mask."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
        stretches = [ids[a:b].tolist() for a, b in edges.reshape(-1, 2)]
        return [self.unescape(t) for t in self._tokenizer.decode_batch(stretches, skip_special_tokens=False)]


@lru_cache(maxsize=1)
def _template(path: str) -> ChatTemplate:
    return ChatTemplate(path)


def _parts(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of conversations that are encoded at once, one conversation at least."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_CHARS)) + 1
    yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)])


def format_conversations(turns: DataFrame, vocabulary: str, learned: str = LEARNED_ROLE) -> DataFrame:
    """conv_id, text, tokens and loss of every conversation in turns (conv_id, turn, role, text).

    loss has one flag for each token: whether it belongs to a text of the
    learned role. Turns stand in order of their number, those without one
    last; equal numbers, and so repeated rows, follow role, then text. A null
    role or text counts as empty. Rows without conv_id form one conversation.
    Other columns are left out, and an empty table gives no rows. vocabulary
    is a path that all workers have.

    A conversation is one row of the result and is held in memory as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _template(vocabulary)
        for batch in batches:
            for a, b in _parts(batch.column("chars").to_numpy()):
                part = batch.slice(a, b - a)
                texts, spans = zip(*(template.render(t, learned) for t in part.column("turns").to_pylist()))
                tokens, loss = zip(*template.encode(list(texts), list(spans)))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("conv_id"),
                        pa.array(texts, pa.string()),
                        pa.array(tokens, pa.list_(pa.int32())),
                        pa.array(loss, pa.list_(pa.bool_())),
                    ],
                    names=["conv_id", "text", "tokens", "loss"],
                )

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    row = F.struct(F.col("turn").isNull().alias("unnumbered"), F.col("turn").cast("long").alias("turn"), role, text)
    ordered = F.transform(F.array_sort(F.collect_list(row)), lambda t: F.struct(t.role, t.text))
    return (
        turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(ordered.alias("turns"), F.sum(F.coalesce(F.char_length("text"), F.lit(0))).cast("long").alias("chars"))
        .mapInArrow(run, "conv_id long, text string, tokens array<int>, loss array<boolean>")
    )


def read_conversations(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """conv_id, turns (role, text), learned and formatted_chars, read back from formatted conversations.

    learned lists what the tokens under the loss mask say, one string for
    each unbroken stretch of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _template(vocabulary)
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            learned = [
                template.learned(ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False))
                for ids, loss in zip(batch.column("tokens"), batch.column("loss"))
            ]
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    pa.array(map(template.read, texts), kind),
                    pa.array(learned, pa.list_(pa.string())),
                    pa.array(map(len, texts), pa.int64()),
                ],
                names=["conv_id", "turns", "learned", "formatted_chars"],
            )

    schema = "conv_id long, turns array<struct<role: string, text: string>>, learned array<string>, formatted_chars long"
    return formatted.select("conv_id", "text", "tokens", "loss").mapInArrow(run, schema)
