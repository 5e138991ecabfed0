"""Nearest vectors by inner product, from balanced posting lists.

Vectors are dealt to lists by their nearest centroids; one that lies close
to a boundary stands in the lists on both sides. A list that is too long is
split, so none is larger than a block. The centroids form a graph that is
searched in memory: from a few entries the search spreads to neighbours as
long as they are within a given ratio of the nearest distance found, which
also decides which lists a query visits. If these hold too few vectors, it
visits the next nearest ones too.

Inner products become distances by one more coordinate that gives every
stored vector the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.vectors import matrix, sample, usable
from matchlens.session import new_run_dir

#: Distinct vectors that the centroids are fitted on, and the most centroids there are.
SAMPLE = 20_000
MOST_LISTS = 4096
#: A vector stands in up to two lists if the second is at most this much farther than the first.
BOUNDARY = 1.02
#: Lists up to this much farther than the nearest one are searched.
REACH = 1.2
#: Stored vectors, and queries, that one task compares at once.
BLOCK = 2000


class CentroidGraph:
    """Centroids of the lists, each joined to its nearest ones."""

    def __init__(self, vectors: np.ndarray, lists: int, degree: int = 16, rounds: int = 8):
        rng = np.random.default_rng(0)
        self.points = vectors[np.sort(rng.choice(len(vectors), min(lists, len(vectors)), replace=False))]
        for _ in range(rounds):
            near = self._squares(vectors).argmin(axis=1)
            count = np.bincount(near, minlength=len(self.points))
            total = np.zeros_like(self.points)
            np.add.at(total, near, vectors)
            self.points = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], self.points)
        order = np.argsort(self._squares(self.points), axis=1)[:, : degree + 1]
        self.joined = np.zeros((len(self.points),) * 2, np.float32)
        np.put_along_axis(self.joined, order, 1, axis=1)
        self.joined = np.maximum(self.joined, self.joined.T)

    def _squares(self, x: np.ndarray) -> np.ndarray:
        """Squared distances less the squared length of each x."""
        return (self.points**2).sum(axis=1) - 2 * x @ self.points.T

    def within(self, x: np.ndarray, ratio: float) -> np.ndarray:
        """Distance of each x to every centroid within ratio times the nearest one, infinite elsewhere."""
        distance = np.full((len(x), len(self.points)), np.inf)
        new = np.zeros(distance.shape, bool)
        new[:, :: max(1, len(self.points) // 16)] = True
        spread = np.zeros_like(new)
        while new.any():
            row, point = np.nonzero(new)
            distance[row, point] = np.linalg.norm(x[row] - self.points[point], axis=1)
            fresh = (distance <= ratio * distance.min(axis=1, keepdims=True)) & ~spread
            spread |= fresh
            new = (fresh.astype(np.float32) @ self.joined > 0) & np.isinf(distance)
        return np.where(distance <= ratio * distance.min(axis=1, keepdims=True), distance, np.inf)

    def holding(self, x: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
        """For each x, True for the fewest nearest centroids whose sizes sum up to least, or for all."""
        order = np.argsort(self._squares(x), axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        needed = np.zeros(order.shape, bool)
        np.put_along_axis(needed, order, before < least, axis=1)
        return needed


def _dealt(
    batches: Iterator[pa.RecordBatch],
    graph: CentroidGraph,
    longest: float,
    ratio: float,
    sizes: np.ndarray | None = None,
    least: int = 0,
) -> Iterator[pa.RecordBatch]:
    """The lists in which each vector stands, nearest first.

    With sizes, the number of vectors nearest to each centroid, they are the
    lists that it searches, which hold at least so many different vectors.
    """
    stored = sizes is None
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            x = matrix(part.column("vector"))
            more = np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0)) if stored else np.zeros(len(x))
            if not stored:
                # A query's length doesn't change its order, so it is brought to that of the stored ones.
                x = x * (longest / np.linalg.norm(x, axis=1, keepdims=True))
            x = np.column_stack([x, more])
            distance = graph.within(x, ratio)
            if stored:
                distance[distance > np.sort(distance, axis=1)[:, : min(2, distance.shape[1])][:, -1:]] = np.inf
                order = np.argsort(distance, axis=1, kind="stable")
                count = np.isfinite(distance).sum(axis=1)
                lists = [row[:n].astype(np.int32) for row, n in zip(order, count)]
            else:
                searched = np.isfinite(distance)
                short = np.flatnonzero(searched @ sizes < least)
                searched[short] |= graph.holding(x[short], sizes, least)
                lists = [np.flatnonzero(row).astype(np.int32) for row in searched]
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), part.column("vector"), pa.array(lists, pa.list_(pa.int32()))],
                names=["vec_id", "vector", "lists"],
            )


def _search(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """The k nearest stored vectors of one block for each query of one block."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if stored.num_rows and queries.num_rows:
        stored = stored.sort_by("vec_id")
        ids, x = stored.column("vec_id").to_numpy(), matrix(stored.column("vector"))
        asked, q = queries.column("vec_id").to_numpy(), matrix(queries.column("vector"))
        rough = q @ x.T
        rough[asked[:, None] == ids] = -np.inf
        least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        # Products of a matrix may differ in their last digits: near ties are decided by plain sums.
        slack = 1e-9 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
        for i, close in enumerate((rough >= (least - slack)[:, None]) & np.isfinite(rough)):
            at = np.flatnonzero(close)
            score = (x[at] * q[i]).sum(axis=1)
            best = np.argsort(-score, kind="stable")[:k]
            out["query_id"].append(asked[i])
            out["vec_id"].append(ids[at[best]])
            out["score"].append(score[best])
    kinds = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())
    return pa.table({name: pa.array(column, kind) for (name, column), kind in zip(out.items(), kinds)})


def _merge(found: pa.Table, k: int) -> pa.Table:
    """The k nearest of one query over all lists, each vector once."""
    ids, place = np.unique(found.column("vec_id").combine_chunks().flatten().to_numpy(), return_index=True)
    score = found.column("score").combine_chunks().flatten().to_numpy()[place]
    best = np.argsort(-score, kind="stable")[:k]
    query = np.full(len(best), found.column("query_id")[0].as_py(), np.int64)
    rank = np.arange(1, len(best) + 1, dtype=np.int32)
    return pa.table({"query_id": query, "rank": rank, "vec_id": ids[best], "score": score[best]})


def find_nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, reach: float = REACH) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k nearest vectors found for each query.

    Both tables hold vec_id and embedding; score is the inner product in
    double precision, and equal scores go by vec_id. A query's own vec_id is
    no candidate. Null, empty and zero vectors and those with null or
    non-finite numbers take no part; all others must have one length. Rows
    without a vec_id are left out; a repeated row counts once. A larger reach
    searches more lists.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "nearest")

    def read(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>").alias("vector")
        kept = table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        return kept.select(F.col("vec_id").cast("long"), vector).distinct()

    # Of equal vectors only the first can be among the nearest.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    read(vectors).withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1).drop("nth").write.parquet(
        f"{folder}/stored"
    )
    stored = spark.read.parquet(f"{folder}/stored")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    count, longest = stored.agg(F.count("*"), F.max(length)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = sample(stored, "vec_id", SAMPLE)
    more = np.sqrt(np.maximum(longest**2 - (chosen**2).sum(axis=1), 0))
    lists = int(np.clip(np.sqrt(count) / 2, 4, MOST_LISTS))
    graph = spark.sparkContext.broadcast(CentroidGraph(np.column_stack([chosen, more]), lists))

    def dealt(table: DataFrame, name: str, *how) -> DataFrame:
        rows = table.mapInArrow(
            lambda batches: _dealt(batches, graph.value, longest, *how),
            "vec_id long, vector array<double>, lists array<int>",
        )
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    postings = dealt(stored, "postings", BOUNDARY)
    # Each vec_id counts once, though it may stand in two lists.
    nearest = postings.groupBy("vec_id").agg(F.min(F.col("lists")[0]).alias("list")).groupBy("list").count()
    sizes = np.zeros(len(graph.value.points), np.int64)
    for held, n in nearest.collect():
        sizes[held] = n
    # One more than k, as the query itself may be among them.
    asked = dealt(read(queries), "queries", reach, sizes, k + 1)
    postings, asked = (t.withColumn("list", F.explode("lists")).drop("lists") for t in (postings, asked))

    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    # One row per list, of which there are at most MOST_LISTS.
    parts = F.broadcast(blocks(postings, "n_stored").join(blocks(asked, "n_asked"), "list"))

    def spread(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        block = F.pmod(F.xxhash64("vec_id"), f"n_{own}").cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)).alias(other)
        return table.join(parts, "list").select("list", "vec_id", "vector", block, every)

    keys = ("list", "stored", "asked")
    found = (
        spread(asked, "asked", "stored")
        .groupBy(*keys)
        .cogroup(spread(postings, "stored", "asked").groupBy(*keys))
        .applyInArrow(lambda q, x: _search(q, x, k), "query_id long, vec_id array<long>, score array<double>")
    )
    return found.groupBy("query_id").applyInArrow(
        lambda t: _merge(t, k), "query_id long, rank int, vec_id long, score double"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_nearest(vectors, vectors.where("vec_id % 20 = 0"))
