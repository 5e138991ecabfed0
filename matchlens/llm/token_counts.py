"""Token counts of a byte-level BPE vocabulary, merged in numpy.

A text is cut into pre-tokens; those not met before are held together as
one ragged array of symbols. In every round each pre-token applies its
lowest-ranked pair wherever that pair occurs, all pre-tokens at once, until
no pair of the vocabulary is left. A text has as many tokens as symbols
survive in its pre-tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.text import all_chunks

#: Where byte-level vocabularies cut a text before merging.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pieces between spaces whose counts a worker remembers, about 100 bytes each.
REMEMBERED = 1_500_000
_NONE = np.iinfo(np.int64).max


def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeCounter:
    """Counts tokens by one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self._byte_id = np.array([vocab[c] for c in _byte_symbols()], np.int64)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self._keys, self._rank = keys[order], order
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._pre_token = regex.compile(PRE_TOKEN)
        self._joined = re.compile(r"\s (?:\s|\Z)")
        self._specials = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, self._specials)))
        self._known: dict[str, int] = {}

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each symbol."""
        out = np.full(len(symbols), _NONE)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pair = symbols[inner] << 32 | symbols[inner + 1]
        at = np.minimum(np.searchsorted(self._keys, pair), len(self._keys) - 1)
        found = self._keys[at] == pair
        out[inner[found]] = self._rank[at[found]]
        return out

    def merge(self, tokens: list[bytes]) -> np.ndarray:
        """Number of symbols that survive in each non-empty pre-token."""
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        counts = lengths.copy()
        symbols = self._byte_id[np.frombuffer(b"".join(tokens), np.uint8)]
        owner = np.repeat(np.arange(len(tokens)), lengths)
        while len(symbols):
            rank = self._ranks(symbols, owner)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.minimum.reduceat(rank, starts)
            sizes = np.diff(starts, append=len(owner))
            counts[owner[starts]] = sizes
            hit = (rank == np.repeat(least, sizes)) & (rank < _NONE)
            at = np.flatnonzero(hit)
            # In a run such as "aaaa" hits overlap: every second one merges, from the left.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            nth = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            at = at[nth % 2 == 0]
            symbols[at] = self._merged[rank[at]]
            keep = np.repeat(least < _NONE, sizes)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def _plain(self, texts: list[str]) -> list[int]:
        """Tokens of texts without special tokens, each cut on its own."""
        cut = list(map(self._pre_token.findall, texts))
        new = list(set(chain.from_iterable(cut)))
        size = dict(zip(new, self.merge([t.encode() for t in new]).tolist())) if new else {}
        return [sum(map(size.__getitem__, tokens)) for tokens in cut]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token written in a text is one token.

        No pre-token reaches over a space into what stands before it, unless
        white space stands on both sides of that space. So most texts are the
        sum of their pieces between spaces, and pieces recur.
        """
        out = [0] * len(texts)
        cut: dict[int, list[str]] = {}
        for i, text in enumerate(texts):
            if any(s in text for s in self._specials):
                parts = self._special.split(text)
                out[i] = len(parts) - 1 + sum(self._plain(parts))
            elif self._joined.search(text):
                out[i] = sum(self._plain([text]))
            else:
                cut[i] = text.split(" ")
        heads = self._plain([pieces.pop(0) for pieces in cut.values()])
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = list(set(chain.from_iterable(cut.values())).difference(self._known))
        self._known.update(zip(new, self._plain([" " + p for p in new])))
        for (i, pieces), head in zip(cut.items(), heads):
            out[i] = head + sum(map(self._known.__getitem__, pieces))
        return out


@lru_cache(maxsize=1)
def _counter(path: str) -> MergeCounter:
    return MergeCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row, by the vocabulary file at a path all workers have.

    A null or empty text has 0 bytes and 0 tokens. Every row of docs gives
    one row, repeated ones too; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in all_chunks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counter.count(texts), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    narrow = docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def token_counts(
    spark: SparkSession, data_dir: str, limit: int = 512, vocabulary: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Tokens of every document and whether they exceed a context of limit tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    counted = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
