"""Link embedding vectors that point in nearly the same direction.

A pivot-permutation index finds the candidates. Reference vectors that lie
apart, the pivots, are chosen from a sample, and every vector is described by
those nearest to it. Vectors that share two of them are compared by their
exact cosine. Each pivot has a list of the vectors near it; a pair is compared
in the list of its first common pivot, among those that also share its second.

Close vectors nearly always share two pivots: of two million pairs with a
cosine just above 0.95 at most one was missed. With two pivots every vector is
near both, so all pairs are compared and none can be missed.

Equal vectors are one entry with a count. Long lists are dealt to blocks by
hash, and each task compares two blocks, however many vectors lie together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.components import components
from matchlens.llm.vectors import matrix, sample, usable
from matchlens.session import new_run_dir

#: Vectors of one list in one block, and those compared with another block at once.
BLOCK = 4000
STRIP = 250
#: Pivots are chosen from this many vectors and have a lower cosine than this with each other.
SAMPLE = 8000
APART = 0.8
#: Each vector is described by this many pivots.
NEAREST = 8


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, as squares of very small or large numbers leave the range of doubles.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _choose_pivots(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the vectors that lie apart, after the first one and its opposite."""
    chosen = np.concatenate([vectors[:1], -vectors[:1]])
    for vector in vectors[1:]:
        if len(chosen) >= most:
            break
        if (chosen @ vector).max() < APART:
            chosen = np.concatenate([chosen, vector[None]])
    return chosen


def _describe(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds the numbers of the nearest pivots, in ascending order."""
    for batch in batches:
        if batch.num_rows:
            cosines = _unit(matrix(batch.column("vector"))) @ pivots.T
            near = np.sort(np.argsort(-cosines, axis=1, kind="stable")[:, :NEAREST], axis=1)
            yield batch.append_column("near", pa.array(near.tolist(), pa.list_(pa.int32())))


def _linked(vectors, near, left, right, pivot, threshold) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs of left and right whose first common pivot is the given one and that share another."""
    for second in np.unique(near[near > pivot]):
        has = (near == second).any(axis=1)
        # Pivots before the second, as bits. Pairs with one of these in common belong to another list.
        before = np.zeros((len(near), second + 1), bool)
        np.put_along_axis(before, np.minimum(near, second), True, axis=1)
        before[:, [pivot, second]] = False
        bits = np.packbits(before, axis=1)
        rows, columns = left[has[left]], right[has[right]]
        rows = rows[np.lexsort(bits[rows].T)]
        for start in range(0, len(rows), STRIP):
            strip = rows[start : start + STRIP]
            common = np.bitwise_and.reduce(bits[strip], axis=0)
            open_ = columns[~(bits[columns] & common).any(axis=1)]
            a, b = np.nonzero(vectors[strip] @ vectors[open_].T >= threshold)
            a, b = strip[a], open_[b]
            first = np.ones(len(a), bool)
            for byte in np.flatnonzero(bits.any(axis=0)):
                first &= (bits[a, byte] & bits[b, byte]) == 0
            yield a[first], b[first]


def _compare(block: pa.Table, threshold: float) -> pa.Table:
    """Links found between two blocks of a pivot's list, or within one."""
    pivot, i, j = (block.column(c)[0].as_py() for c in ("pivot", "i", "j"))
    node, own, copies = (block.column(c).to_numpy() for c in ("node", "own", "copies"))
    vectors, near = _unit(matrix(block.column("vector"))), matrix(block.column("near")).astype(np.int64)
    left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
    links = np.zeros(len(node), np.int64)
    # Each vector names the smallest it can reach here, which keeps the links few.
    label = np.arange(len(node))
    for a, b in _linked(vectors, near, left, right, pivot, threshold):
        a, b = (a[a < b], b[a < b]) if i == j else (a, b)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while (label[a] != label[b]).any():
            one, two = label[a], label[b]
            np.minimum.at(label, one, two)
            np.minimum.at(label, two, one)
            while (label[label] != label).any():
                label = label[label]
    held = np.flatnonzero(links)
    return pa.table({"a": node[held], "b": node[label[held]], "links": links[held]})


def link_vectors(vectors: DataFrame, threshold: float = 0.95, pivots: int = 256) -> DataFrame:
    """vec_id, n_links and component_id for every row of vectors (vec_id, embedding).

    Rows are linked if the cosine of their vectors is threshold or more;
    n_links counts the other rows linked directly, component_id is the
    smallest vec_id that links can reach. Null, empty and zero vectors and
    those with null or non-finite numbers are linked with nothing. All other
    vectors must have one length. Other columns are left out. With more
    pivots fewer pairs are compared; with two of them all are.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vectors")
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(usable(F.col("embedding")), F.col("embedding").cast("array<double>")).alias("vector"),
    )
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    rows.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("least")
    ).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    sampled = sample(distinct, "node", SAMPLE)
    chosen = _choose_pivots(_unit(sampled), pivots) if sampled.any() else sampled
    distinct.select("node", "vector", "copies").mapInArrow(
        lambda batches: _describe(batches, chosen), "node long, vector array<double>, copies long, near array<int>"
    ).write.parquet(f"{folder}/described")
    # No pair has its first common pivot in the last place of a vector.
    listed = spark.read.parquet(f"{folder}/described").withColumn("pivot", F.explode(F.expr("slice(near, 1, size(near) - 1)")))
    # One row for each pivot.
    blocks = listed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    met = (
        listed.join(F.broadcast(blocks), "pivot")
        .withColumn("own", F.pmod("node", "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                "own", "node", "vector", "copies", "near")
    )
    met.groupBy("pivot", "i", "j").applyInArrow(
        lambda t: _compare(t, threshold), "a long, b long, links long"
    ).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    joined = components(links).withColumnRenamed("id", "node")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    marked = distinct.select("node", "copies", "least").join(counts, "node", "left").join(joined, "node", "left")
    marked = marked.withColumn("component", F.coalesce("component", "node"))
    first = marked.groupBy("component").agg(F.min("least").alias("component_id"))
    found = marked.join(first, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.join(found, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embeddings, of which the first one is kept."""
    found = link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
