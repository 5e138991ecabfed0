"""Groups of documents that ask an index, divided into blocks by hash, about their keys.

A group sends each block one packed array of its distinct keys, so a key
that very many documents share is asked about once per group.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes of a group of documents.
GROUP_BYTES = 4 << 20


def in_groups(docs: DataFrame, group_bytes: int) -> tuple[DataFrame, int]:
    """group_id, doc_id and text of all rows, in groups of about group_bytes, and the bytes in total."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil(total / group_bytes) or 1
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group_id")
    return docs.select(group, F.col("doc_id").cast("long"), "text"), total


def pack(values: np.ndarray) -> bytes:
    """Sorted numbers as differences, byte by byte, so that the leading zeros compress."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind)
    return np.cumsum(steps.reshape(-1), dtype=kind)


def block_cuts(keys: np.ndarray, blocks: int) -> list[tuple[int, int, int]]:
    """For each block that holds some of the sorted 64-bit keys: its number and where they lie."""
    block = (keys >> np.uint64(32)).astype(np.int64) * blocks >> 32
    cuts = np.searchsorted(block, np.arange(blocks + 1)).tolist()
    return [(b, cuts[b], cuts[b + 1]) for b in range(blocks) if cuts[b] < cuts[b + 1]]


def bits(answers: list[dict], n: int) -> np.ndarray:
    """The answers of all blocks, in the order of the n keys asked about."""
    out, begin = np.zeros(n, bool), 0
    for row in sorted(answers, key=lambda r: r["block"]):
        out[begin : begin + row["n"]] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=row["n"])
        begin += row["n"]
    return out
