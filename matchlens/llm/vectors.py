"""Reading tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is not null, empty or zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A row for each vector; all must have the same length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def sample(vectors: DataFrame, key: str, rows: int) -> np.ndarray:
    """At most rows distinct vectors, chosen by hash of their content so that reruns agree."""
    found = (
        vectors.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(rows).toArrow()
    )
    return matrix(found.column("vector")) if found.num_rows else np.zeros((0, 1))
