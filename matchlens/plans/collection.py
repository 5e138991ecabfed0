"""Jobs over the stored collection as a whole: deduplication, winners, ranks, routing,
crawl cells and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import catalog, collection, players
from matchlens.plans.context import MatchData
from matchlens.plans.sql import KEPT, PLAYERS, RANKS, instant, with_ctes
from matchlens.session import new_run_dir
from matchlens.sources.tables import written


def dedupe_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per id (earliest upload kept) written back as a collection with all
    columns; returns the kept copies' summary with the number of stored copies."""
    m = MatchData(spark, data_dir)
    kept = written(m.collection(), new_run_dir(spark, "dedupe_collection") + "/replays")
    return kept.select("id", "created", "status", "visibility", "playlist_id", "n_copies")


DEDUPE_COLLECTION_SQL = with_ctes(KEPT, " counts AS (SELECT id, count(*) AS n FROM replays "
                                  "WHERE id IS NOT NULL GROUP BY id)") + """
SELECT k.id, k.created, k.status, k.visibility, k.playlist_id, c.n AS n_copies
FROM kept k JOIN counts c USING (id)"""


def duplicate_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored more than once and whether their copies differ."""
    return collection.duplicate_replays(MatchData(spark, data_dir).replays)


def match_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning side of every stored match from the teams' goal totals."""
    m = MatchData(spark, data_dir)
    return players.match_winner(m.collection(["overtime"], players.goal_columns()))


MATCH_WINNER_SQL = with_ctes(KEPT) + """
SELECT id, blue.stats.core.goals AS blue_goals, orange.stats.core.goals AS orange_goals,
  CASE WHEN blue.stats.core.goals IS NULL OR orange.stats.core.goals IS NULL THEN NULL
       WHEN blue.stats.core.goals > orange.stats.core.goals THEN 'blue' ELSE 'orange' END AS winner,
  overtime
FROM kept"""


def with_rank_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank names of each stored match's lowest and highest tier."""
    m = MatchData(spark, data_dir)
    return catalog.with_rank_name(m.collection(["min_rank", "max_rank"]))


WITH_RANK_NAME_SQL = with_ctes(KEPT, RANKS) + """
SELECT k.id, k.min_rank.tier AS min_tier, k.max_rank.tier AS max_tier,
  a.rank_id AS min_rank_name, b.rank_id AS max_rank_name
FROM kept k LEFT JOIN ranks a ON a.tier = k.min_rank.tier LEFT JOIN ranks b ON b.tier = k.max_rank.tier"""


def route_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored match with whether its playlist has a model; rejected matches are
    also written apart with their playlist."""
    m = MatchData(spark, data_dir)
    routed = m.collection(["playlist_id"]).select(
        "id", "playlist_id", catalog.supported_flag().alias("supported")
    )
    out = written(routed, new_run_dir(spark, "route_by_model") + "/routed", ["supported"])
    return out.select("id", "playlist_id", F.col("supported").cast("boolean"))


ROUTE_BY_MODEL_SQL = with_ctes(KEPT) + """
SELECT id, playlist_id,
  coalesce(playlist_id IN ('ranked-duels', 'ranked-doubles', 'ranked-standard'), false) AS supported
FROM kept"""


def harvest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored matches per crawl cell against the target of 200, with the shortfall."""
    m = MatchData(spark, data_dir)
    return catalog.harvest_grid(m.collection(["season", "season_type", "playlist_id", "min_rank"]))


HARVEST_GRID_SQL = with_ctes(KEPT, RANKS) + """,
cells AS (SELECT s AS season, p AS playlist_id, r.tier, r.rank_id FROM
  (SELECT unnest([14, 15]) AS s), (SELECT unnest(['ranked-doubles','ranked-duels','ranked-standard']) AS p), ranks r),
stored AS (SELECT season, playlist_id, min_rank.tier AS tier, count(*) AS n FROM kept
  WHERE season_type = 'free2play' GROUP BY ALL)
SELECT c.season, 'f' || c.season AS season_code, c.playlist_id, c.tier, c.rank_id,
  coalesce(s.n, 0)::BIGINT AS stored, greatest(0, 200 - coalesce(s.n, 0))::BIGINT AS shortfall
FROM cells c LEFT JOIN stored s USING (season, playlist_id, tier)"""


def cap_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most the 200 newest stored matches of each crawl cell."""
    m = MatchData(spark, data_dir)
    return catalog.cap_per_cell(
        m.collection(["season", "season_type", "playlist_id", "min_rank", "date"])
    )


CAP_PER_CELL_SQL = with_ctes(KEPT) + f"""
SELECT * FROM (
  SELECT id, season, playlist_id, min_rank.tier AS tier, date,
    row_number() OVER (PARTITION BY season, playlist_id, min_rank.tier
      ORDER BY {instant('date')} DESC NULLS LAST, id ASC)::INT AS rn
  FROM kept WHERE season IN (14, 15) AND season_type = 'free2play'
    AND playlist_id IN ('ranked-doubles','ranked-duels','ranked-standard')
    AND min_rank.tier BETWEEN 1 AND 22)
WHERE rn <= 200"""


def search_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doubles and standard matches of season code f14 between tiers 10 and 15 in which the
    collection's most frequent player name plays."""
    m = MatchData(spark, data_dir)
    names = {f"_{t}_names": F.col(f"{t}.players.name") for t in ("blue", "orange")}
    kept = m.collection(
        ["playlist_id", "season", "season_type", "min_rank", "max_rank", "date"], names
    )
    found = catalog.search_replays(
        kept, playlists=["ranked-doubles", "ranked-standard"], season=14,
        min_tier=10, max_tier=15, player_name=catalog.most_frequent_name(kept),
    )
    return found.select(
        "id", "playlist_id", "season", F.col("min_rank.tier").alias("min_tier"),
        F.col("max_rank.tier").alias("max_tier"), "date",
    )


DUPLICATE_REPLAYS_SQL = f"""
SELECT id, count(*) AS n_copies, count(DISTINCT r) AS n_distinct, count(DISTINCT r) > 1 AS differs,
  min({instant('created')}) AS first_created, max({instant('created')}) AS last_created
FROM replays r WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""


SEARCH_REPLAYS_SQL = with_ctes(KEPT, PLAYERS) + """,
top AS (SELECT name FROM players WHERE name IS NOT NULL GROUP BY name
        ORDER BY count(*) DESC, name LIMIT 1)
SELECT id, playlist_id, season, min_rank.tier AS min_tier, max_rank.tier AS max_tier, date
FROM kept
WHERE playlist_id IN ('ranked-doubles', 'ranked-standard') AND season = 14
  AND season_type = 'free2play' AND min_rank.tier >= 10 AND max_rank.tier <= 15
  AND id IN (SELECT replay_id FROM players WHERE name = (SELECT name FROM top))"""
