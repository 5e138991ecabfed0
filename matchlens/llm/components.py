"""Connected components of a table of links, computed as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.session import new_run_dir


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _pull(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself.

    With larger_only the neighbours above the node move, otherwise those below it do.
    """
    if larger_only:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a")
    if larger_only:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select("b", "least").union(moved.select("a", "least")).toDF("a", "b")
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """id and component (its smallest reachable id) of every id that a link between a and b touches.

    Alternates between moving larger and smaller neighbours to the local
    minimum, which ends in stars around each component's smallest id after
    about as many rounds as the logarithm of its size. Each round is written
    to the shared folder, so a lost executor costs one round at most. Links
    of an id to itself and links with a null count for nothing.
    """
    folder = new_run_dir(links.sparkSession, "components")
    edges = _written(links.select("a", "b").where("a != b").distinct(), f"{folder}/0")
    before = None
    for number in range(1, 100):
        edges = _written(_pull(_pull(edges, True), False), f"{folder}/{number}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError("links did not settle into components")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
