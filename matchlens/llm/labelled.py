"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int = 4000, max_bytes: int = 20_000
) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most rows documents, half of them of each label if there are enough.

    Chosen by hash, so reruns agree. Texts of more than max_bytes are not
    learned from, which bounds what reaches the driver; scoring reads whole
    texts of any length. Rows without a label or text are left out.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label")).where(
        F.col("_label").isin(0, 1) & ~held_out(F.col("_id"))
    )
    draw = F.xxhash64(F.lit(7), "_id")
    # Only the chosen keys fetch their texts.
    halves = [known.where(F.col("_label") == v).orderBy(draw, "_id").limit(rows // 2) for v in (0, 1)]
    found = (
        docs.where(F.octet_length("text") <= max_bytes)
        .join(F.broadcast(halves[0].union(halves[1])), docs["doc_id"] == F.col("_id"))
        .select(F.col("_id").alias("doc_id"), "text", "_label")
        .limit(rows)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )
    return found.column("text").combine_chunks(), found.column("_label").to_numpy()
