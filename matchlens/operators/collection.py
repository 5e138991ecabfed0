"""One document per id, and the report of ids held more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions import iso_instant

#: Repeated ids that are broadcast at most, about 100 bytes each.
BROADCAST_IDS = 1_000_000


def kept_copy_order() -> Column:
    """Sort key choosing the copy to keep: earliest ``created`` instant, then smallest
    ``status``, ``visibility`` and ``title`` in code-point order, nulls last at each step."""
    created = iso_instant("created")
    parts = [created.isNull(), created]
    for c in ["status", "visibility", "title"]:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def dedupe_collection(replays: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-null ``id`` holding the kept copy, plus ``n_copies``.

    A single aggregation on ``id``: partial aggregation collapses repeated
    copies before the shuffle. ``columns`` limits the copy to what a caller
    needs, so the scan reads only those columns and the sort keys. A final
    hash of the copy breaks ties between copies equal on every sort key, so
    the choice never depends on partitioning.
    """
    wanted = [c for c in (columns or replays.columns) if c != "id"]
    payload = F.struct(*[F.col(c) for c in wanted]) if wanted else F.struct(F.lit(None).alias("_"))
    order = F.struct(kept_copy_order().alias("k"), F.xxhash64(payload).alias("h"))
    kept = (
        replays.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(payload, order).alias("doc"), F.count(F.lit(1)).alias("n_copies"))
    )
    return kept.select("id", *[F.col(f"doc.{c}").alias(c) for c in wanted], "n_copies")


def dedupe_in_place(
    replays: DataFrame, columns: list[str] | None = None, max_repeated: int = BROADCAST_IDS
) -> DataFrame:
    """As ``dedupe_collection``, for copies that are large: only those of repeated ids are moved.

    A narrow count finds the repeated ids. They are broadcast, unless there are
    more than ``max_repeated``; then all copies are grouped.
    """
    known = replays.where(F.col("id").isNotNull())
    repeated = known.groupBy("id").count().where(F.col("count") >= 2).select("id")
    if repeated.count() > max_repeated:
        return dedupe_collection(replays, columns)
    repeated = F.broadcast(repeated)
    wanted = [c for c in (columns or replays.columns) if c != "id"]
    single = known.join(repeated, "id", "left_anti").select("id", *wanted, F.lit(1).cast("bigint").alias("n_copies"))
    return single.unionByName(dedupe_collection(known.join(repeated, "id", "left_semi"), columns))


def duplicate_replays(replays: DataFrame) -> DataFrame:
    """Ids stored more than once: copies, distinct copies by content, first and last upload.

    Only the ids that repeat are looked at in full: a narrow count on ``id``
    finds them, and a semi-join brings just their rows to the content check.
    """
    repeated = (
        replays.where(F.col("id").isNotNull())
        .groupBy("id").count().where(F.col("count") >= 2).select("id")
    )
    rows = replays.join(repeated, "id", "left_semi")
    content = F.struct(*[F.col(c) for c in replays.columns])
    created = iso_instant("created")
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct(content).alias("n_distinct"),
        F.min(created).alias("first_created"),
        F.max(created).alias("last_created"),
    ).select(
        "id", "n_copies", "n_distinct", (F.col("n_distinct") > 1).alias("differs"),
        "first_created", "last_created",
    )
