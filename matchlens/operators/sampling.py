"""Seeded stratified splits (population, test, train) and the train holdout cut.

Every cut here is exact and independent of partitioning: rows are ordered by
a seeded hash and ties are broken by the row key, so the same input always
yields the same split however it is laid out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import seeded_md5

POPULATION, TEST, TRAIN = "population", "test", "train"
DEFAULT_SIZE = 3000
DEFAULT_SEED = 42
#: Sampled keys that are broadcast at most, about 100 bytes each.
BROADCAST_ROWS = 1_000_000


def distinct_count(df: DataFrame, column: str) -> int:
    """Exact number of distinct non-null values: a one-number aggregate."""
    return int(df.select(F.count_distinct(column)).first()[0])


def quota_for(distinct_tiers: int, size: int = DEFAULT_SIZE) -> int:
    """Rows per stratum: the split size divided by the number of distinct tiers."""
    return size // distinct_tiers if distinct_tiers else 0


def stratum_quota(players: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Strata (playlist_id, tier) with their size, the distinct tier count ``d``, the
    quota ``size // d`` and whether the stratum is too short to fill two quotas."""
    rows = players.where(F.col("tier").isNotNull() & F.col("playlist_id").isNotNull())
    strata = rows.groupBy("playlist_id", "tier").agg(F.count(F.lit(1)).alias("n"))
    # d over the strata table, which has one row per stratum and stays small.
    d = F.size(F.collect_set("tier").over(Window.partitionBy())).cast("int")
    quota = F.floor(F.lit(size) / F.col("d")).cast("int")
    return (
        strata.withColumn("d", d)
        .withColumn("quota", quota)
        .withColumn("short", F.col("n") < 2 * F.col("quota"))
        .select("playlist_id", "tier", "n", "d", "quota", "short")
    )


def rank_within_strata(
    rows: DataFrame, strata: list[str], order: list[Column], limit: int
) -> DataFrame:
    """Position (``rn``, 1-based) of the first ``limit`` rows of each stratum by ``order``.

    ``limit`` is a literal, so Spark keeps only the leading rows of each
    stratum in every task before the shuffle (a window group limit); the
    shuffle and the final sort see at most tasks × strata × limit rows.
    """
    w = Window.partitionBy(*strata).orderBy(*order)
    return rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= limit)


def label_splits(
    rows: DataFrame, ranked: DataFrame, keys: list[str], quota: int, strata: int | None = None
) -> DataFrame:
    """Join the leading positions back: first quota 'population', next quota 'test', rest 'train'.

    With the number of strata given, the most positions there can be are
    known; if these are few, they are broadcast and the rows stay where they are.
    """
    ranked = ranked.select(*keys, "rn")
    if strata is not None and strata * 2 * quota <= BROADCAST_ROWS:
        ranked = F.broadcast(ranked)
    labelled = rows.join(ranked, keys, "left")
    split = (
        F.when(F.col("rn") <= quota, F.lit(POPULATION))
        .when(F.col("rn") <= 2 * quota, F.lit(TEST))
        .otherwise(F.lit(TRAIN))
    )
    return labelled.withColumn("split", split).drop("rn")


def leading_players(rows: DataFrame, quota: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Key, stratum and position (``rn``) of the first two quotas of player rows in each stratum.

    Order within a stratum: MD5 of ``'<seed>:' + id`` (null id last), then
    ``id``, ``replay_id``, ``slot``.
    """
    order = [
        seeded_md5(seed, "id").asc_nulls_last(), F.col("id").asc_nulls_last(),
        F.col("replay_id").asc(), F.col("slot").asc(),
    ]
    keys = rows.select("replay_id", "slot", "id", "playlist_id", "tier")
    return rank_within_strata(keys, ["playlist_id", "tier"], order, 2 * quota)


def ranked_rows(players: DataFrame) -> DataFrame:
    """Player rows with a tier and playlist, the only ones that take part in splits."""
    return players.where(F.col("tier").isNotNull() & F.col("playlist_id").isNotNull())


def player_splits(
    players: DataFrame, size: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Stratified player splits over rows with a tier and playlist; adds ``split``.

    See ``leading_players`` for the order within a stratum. A short stratum
    fills population first.
    """
    rows = ranked_rows(players)
    tiers, strata = rows.select("tier", "playlist_id").distinct().agg(F.count_distinct("tier"), F.count("*")).first()
    quota = quota_for(tiers, size)
    return label_splits(rows, leading_players(rows, quota, seed), ["replay_id", "slot"], quota, strata)


def match_splits(
    replays: DataFrame, size: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Stratified splits of whole matches: one row per match (``id``, ``playlist_id``,
    ``tier``, ``n_players``, ``split``), strata (playlist_id, lowest tier). Takes documents or
    rows already carrying ``tier`` and ``n_players``."""
    if "n_players" not in replays.columns:
        replays = replays.select("id", "playlist_id", F.col("min_rank.tier").alias("tier"),
                                 match_size().alias("n_players"))
    rows = replays.select("id", "playlist_id", "tier", "n_players").where(
        F.col("playlist_id").isNotNull() & F.col("tier").isNotNull() & (F.col("n_players") > 0)
    )
    quota = quota_for(distinct_count(rows, "tier"), size)
    order = [seeded_md5(seed, "id").asc(), F.col("id").asc()]
    ranked = rank_within_strata(
        rows.select("id", "playlist_id", "tier"), ["playlist_id", "tier"], order, 2 * quota
    )
    return label_splits(rows, ranked, ["id"], quota).select(
        "id", "playlist_id", "tier", "n_players", "split"
    )


def match_size() -> Column:
    """Players in a match, both sides, from one leaf array per side."""
    return (F.size(F.coalesce(F.col("blue.players.name"), F.array()))
            + F.size(F.coalesce(F.col("orange.players.name"), F.array()))).cast("bigint")


def exclude_ids(rows: DataFrame, taken: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is not among ``taken``'s."""
    return rows.join(taken.select(key), key, "left_anti")


def fraction_cut(
    rows: DataFrame,
    group: list[str],
    keys: list[str],
    fraction: float = 0.25,
    seed: int = DEFAULT_SEED,
    buckets: int = 1024,
) -> DataFrame:
    """Mark exactly ``round(fraction × n)`` rows of each group (``cut`` true), at least one
    on each side of a group of two or more, chosen by a seeded hash of ``keys``.

    Exact without moving the rows: the hash's top bits put them into
    ``buckets`` ordered buckets, and a small histogram per group finds the
    bucket where the count is reached. Only the rows of that bucket, about
    n / buckets, are ranked; all others lie wholly on one side.
    """
    bits = (buckets - 1).bit_length()
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    hashed = rows.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - bits))
    hist = hashed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    g = Window.partitionBy(*group)
    running = g.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("_cnt").over(g)
    k = F.round(F.lit(fraction) * n).cast("bigint")
    k = F.when(n >= 2, F.least(F.greatest(k, F.lit(1)), n - 1)).otherwise(F.lit(0))
    upto = F.sum("_cnt").over(running)
    reached = (
        hist.withColumn("_k", k)
        .withColumn("_left", F.col("_k") - upto + F.col("_cnt"))
        .where((F.col("_left") >= 0) & (F.col("_left") < F.col("_cnt")))
        .select(*group, F.col("_b").alias("_edge"), "_left")
    )
    # One row for each group.
    placed = hashed.join(F.broadcast(reached), group, "left")
    at_edge = F.coalesce(F.col("_b") == F.col("_edge"), F.lit(False))
    within = Window.partitionBy(*group).orderBy("_h", *keys)
    ranked = placed.where(at_edge).withColumn("cut", F.row_number().over(within) <= F.col("_left"))
    sides = placed.where(~at_edge).withColumn("cut", F.col("_b") < F.col("_edge"))
    return sides.unionByName(ranked).drop("_h", "_b", "_edge", "_left")


def whole_cut(
    rows: DataFrame,
    units: DataFrame,
    group: list[str],
    keys: list[str],
    fraction: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mark rows as ``fraction_cut`` marks the unit they belong to, such as their match.

    ``units`` has each unit's group and keys once. Cut units come first in the
    order of their hashes, so rows are compared with the last one of their group
    where they are; only units are moved.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    # Negative hashes come last, as their top bit is set.
    place = F.struct((h < 0).alias("late"), h.alias("h"), *keys)
    cut = fraction_cut(units, group, keys, fraction, seed).where("cut")
    last = cut.groupBy(*group).agg(F.max(place).alias("_last"))
    # One row for each group.
    placed = rows.join(F.broadcast(last), group, "left")
    return placed.withColumn("cut", F.coalesce(place <= F.col("_last"), F.lit(False))).drop("_last")
