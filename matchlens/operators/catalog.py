"""Looking matches up in the collection: by id, by filters, by crawl cell, by model support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions import iso_instant, rank_name
from matchlens.operators.players import player_names
from matchlens.schema import RANK_LADDER, RANKED_PLAYLISTS

DEFAULT_SEASONS = [14, 15]
CELL_TARGET = 200


def rank_ladder(spark: SparkSession) -> DataFrame:
    """The 22 ranks as ``(tier, rank_id)``, tier 1 first."""
    ladder = F.array(*[F.lit(r) for r in RANK_LADDER])
    return spark.range(1).select(F.posexplode(ladder).alias("pos", "rank_id")).select(
        (F.col("pos") + 1).cast("int").alias("tier"), "rank_id"
    )


def with_rank_name(replays: DataFrame) -> DataFrame:
    """Names of each match's lowest and highest rank tier; outside 1-22 gives null."""
    return replays.select(
        "id",
        F.col("min_rank.tier").alias("min_tier"),
        F.col("max_rank.tier").alias("max_tier"),
        rank_name(F.col("min_rank.tier")).alias("min_rank_name"),
        rank_name(F.col("max_rank.tier")).alias("max_rank_name"),
    )


def replays_by_id(replays: DataFrame, ids: list[str] | DataFrame) -> DataFrame:
    """Matches with the given ids: a short list, or a one-column DataFrame ``id`` of any size."""
    if isinstance(ids, DataFrame):
        return replays.join(ids.select("id").distinct(), "id", "left_semi")
    return replays.where(F.col("id").isin(ids))


def for_playlist(df: DataFrame, playlist_id: str) -> DataFrame:
    """Rows of one playlist (prunes whole folders on a table partitioned by playlist)."""
    return df.where(F.col("playlist_id") == playlist_id)


def supported_flag(playlists: list[str] = RANKED_PLAYLISTS):
    """True for a playlist with a model, compared exactly; null playlist is not supported."""
    return F.coalesce(F.col("playlist_id").isin(playlists), F.lit(False))


def route_by_model(
    replays: DataFrame, playlists: list[str] = RANKED_PLAYLISTS
) -> tuple[DataFrame, DataFrame]:
    """(supported, rejected): matches whose playlist has a model, and the rest."""
    flag = supported_flag(playlists)
    return replays.where(flag), replays.where(~flag)


def search_replays(
    replays: DataFrame,
    playlists: list[str] | None = None,
    season: int | None = None,
    season_type: str | None = "free2play",
    min_tier: int | None = None,
    max_tier: int | None = None,
    player_name: DataFrame | str | None = None,
) -> DataFrame:
    """Conjunction of optional filters; a null in a tested field fails its test.

    ``player_name`` is a name, or a one-column DataFrame ``name`` of names,
    matched exactly against any player on either side.
    """
    cond = F.lit(True)
    if playlists is not None:
        cond = cond & F.col("playlist_id").isin(playlists)
    if season is not None:
        cond = cond & (F.col("season") == season)
        if season_type is not None:
            cond = cond & (F.col("season_type") == season_type)
    if min_tier is not None:
        cond = cond & (F.col("min_rank.tier") >= min_tier)
    if max_tier is not None:
        cond = cond & (F.col("max_rank.tier") <= max_tier)
    out = replays.where(F.coalesce(cond, F.lit(False)))
    if player_name is not None:
        if isinstance(player_name, str):
            wanted = out.sparkSession.createDataFrame([(player_name,)], "name string")
        else:
            wanted = player_name.select("name")
        with_name = player_names(out).join(wanted, "name", "left_semi").select(
            F.col("replay_id").alias("id")
        )
        out = out.join(with_name.distinct(), "id", "left_semi")
    return out


def most_frequent_name(replays: DataFrame) -> DataFrame:
    """One row ``name``: the commonest non-null player name, ties to the smallest."""
    counts = player_names(replays).groupBy("name").count()
    return counts.orderBy(F.desc("count"), F.asc("name")).limit(1).select("name")


def crawl_cells(spark: SparkSession, seasons=DEFAULT_SEASONS, playlists=RANKED_PLAYLISTS):
    """Season × playlist × tier cells (132 by default), a small literal table."""
    rows = [(s, p, t) for s in seasons for p in playlists for t in range(1, len(RANK_LADDER) + 1)]
    return spark.createDataFrame(rows, "season int, playlist_id string, tier int")


def _in_cells(replays: DataFrame, seasons, playlists) -> DataFrame:
    return replays.where(
        F.col("season").isin(seasons)
        & F.col("playlist_id").isin(playlists)
        & (F.col("season_type") == "free2play")
        & F.col("min_rank.tier").between(1, len(RANK_LADDER))
    )


def harvest_grid(
    replays: DataFrame, seasons=DEFAULT_SEASONS, playlists=RANKED_PLAYLISTS, target=CELL_TARGET
) -> DataFrame:
    """Stored matches per crawl cell against the target, empty cells included."""
    stored = (
        _in_cells(replays, seasons, playlists)
        .groupBy("season", "playlist_id", F.col("min_rank.tier").alias("tier"))
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    cells = F.broadcast(crawl_cells(replays.sparkSession, seasons, playlists))
    grid = cells.join(stored, ["season", "playlist_id", "tier"], "left")
    stored_n = F.coalesce(F.col("stored"), F.lit(0)).cast("bigint")
    return grid.select(
        "season",
        F.concat(F.lit("f"), F.col("season").cast("string")).alias("season_code"),
        "playlist_id", "tier",
        rank_name("tier").alias("rank_id"),
        stored_n.alias("stored"),
        F.greatest(F.lit(0), F.lit(target) - stored_n).cast("bigint").alias("shortfall"),
    )


def cap_per_cell(
    replays: DataFrame, n: int = CELL_TARGET, seasons=DEFAULT_SEASONS, playlists=RANKED_PLAYLISTS
) -> DataFrame:
    """At most ``n`` newest matches per crawl cell (date instant descending, then id).

    The limit is a literal, so Spark trims each cell to ``n`` rows per task
    before the shuffle (a window group limit) instead of sorting whole cells.
    """
    cell = ["season", "playlist_id", "tier"]
    rows = _in_cells(replays, seasons, playlists).select(
        "id", "season", "playlist_id", F.col("min_rank.tier").alias("tier"), "date",
        iso_instant("date").alias("_ts"),
    )
    w = Window.partitionBy(*cell).orderBy(F.col("_ts").desc_nulls_last(), F.col("id").asc())
    return (
        rows.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= n)
        .select("id", "season", "playlist_id", "tier", "date", F.col("rn").cast("int"))
    )
