"""Jobs over the flat player table: splits, strata, profiles, summaries and peer ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import groups, percentiles, reports, sampling, strength

from matchlens.operators.scoring import MAX_NULL_RATE, feature_lists, null_rates
from matchlens.plans.context import MatchData
from matchlens.plans.sql import KEPT, PLAYERS, SPLITS, instant, with_ctes
from matchlens.schema import NUMERIC_STAT_COLUMNS, STAT_COLUMNS
from matchlens.session import new_run_dir
from matchlens.sources.history import STATISTICS, RankHistory
from matchlens.sources.tables import written


def playlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player rows and matches per playlist, largest first."""
    return reports.playlist_counts(MatchData(spark, data_dir).players_with(stats=[]))


PLAYLIST_COUNTS_SQL = with_ctes(KEPT, PLAYERS) + """
SELECT playlist_id, count(*) AS n_players, count(DISTINCT replay_id) AS n_replays
FROM players GROUP BY playlist_id ORDER BY n_players DESC, playlist_id ASC NULLS LAST"""


def stratum_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strata of the player table with the quota the splits use."""
    return sampling.stratum_quota(MatchData(spark, data_dir).players_with(stats=[]))


STRATUM_QUOTA_SQL = with_ctes(KEPT, PLAYERS) + """,
rows_ AS (SELECT * FROM players WHERE tier IS NOT NULL AND playlist_id IS NOT NULL),
d AS (SELECT count(DISTINCT tier)::INT AS d FROM rows_)
SELECT playlist_id, tier, count(*) AS n, any_value(d) AS d, (3000 // any_value(d))::INT AS quota,
  count(*) < 2 * (3000 // any_value(d)) AS short
FROM rows_, d GROUP BY playlist_id, tier"""


def build_player_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified population / test / train splits of the player rows, written as
    a table of all player columns partitioned by split."""
    m = MatchData(spark, data_dir)
    # The splits are already a table partitioned by split (see MatchData.player_splits).
    return m.player_splits.select("replay_id", "slot", "id", "playlist_id", "tier", "split")


BUILD_PLAYER_SPLITS_SQL = with_ctes(KEPT, PLAYERS, SPLITS) + """
SELECT replay_id, slot, id, playlist_id, tier, split FROM splits"""


def build_match_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified splits that keep every match whole; the player rows of each split are
    written partitioned by split."""
    m = MatchData(spark, data_dir)
    run = new_run_dir(spark, "build_match_splits")
    matches = written(
        sampling.match_splits(m.collection(
            ["playlist_id"], {"tier": F.col("min_rank.tier"), "n_players": sampling.match_size()}
        )),
        run + "/matches",
    )
    players = m.players.join(matches.select(F.col("id").alias("replay_id"), "split"), "replay_id")
    written(players, run + "/players", ["split"])
    return matches


BUILD_MATCH_SPLITS_SQL = with_ctes(KEPT) + """,
m AS (SELECT id, playlist_id, min_rank.tier AS tier,
        (coalesce(len(blue.players), 0) + coalesce(len(orange.players), 0))::BIGINT AS n_players
      FROM kept),
r AS (SELECT * FROM m WHERE playlist_id IS NOT NULL AND tier IS NOT NULL AND n_players > 0),
q AS (SELECT (3000 // count(DISTINCT tier))::INT AS q FROM r),
n AS (SELECT r.*, row_number() OVER (PARTITION BY playlist_id, tier ORDER BY md5('42:' || id), id) AS rn
      FROM r)
SELECT id, playlist_id, tier, n_players,
  CASE WHEN rn <= q THEN 'population' WHEN rn <= 2 * q THEN 'test' ELSE 'train' END AS split
FROM n, q"""


def split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes overall, by tier and by playlist."""
    return reports.split_distribution(MatchData(spark, data_dir).player_splits)


SPLIT_DISTRIBUTION_SQL = with_ctes(KEPT, PLAYERS, SPLITS) + """,
g AS (
  SELECT CASE WHEN grouping(tier) = 0 THEN 'split_tier'
              WHEN grouping(playlist_id) = 0 THEN 'split_playlist' ELSE 'split' END AS grouping,
    split, tier, playlist_id, count(*) AS n
  FROM splits GROUP BY GROUPING SETS ((split), (split, tier), (split, playlist_id)))
SELECT g.*, n / sum(CASE WHEN grouping = 'split' THEN n END) OVER (PARTITION BY split) AS share FROM g"""


def replays_for_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored matches behind the test split, each once, with test and total players."""
    m = MatchData(spark, data_dir)
    test = m.test.groupBy("replay_id").agg(F.count(F.lit(1)).alias("n_test_players"))
    sizes = m.players_with(stats=[]).groupBy("replay_id", "playlist_id").agg(
        F.count(F.lit(1)).alias("n_players")
    )
    return test.join(sizes, "replay_id").select(
        F.col("replay_id").alias("id"), "playlist_id", "n_test_players", "n_players"
    )


REPLAYS_FOR_TEST_SQL = with_ctes(KEPT, PLAYERS, SPLITS) + """
SELECT t.replay_id AS id, any_value(p.playlist_id) AS playlist_id,
  (SELECT count(*) FROM splits s WHERE s.replay_id = t.replay_id AND s.split = 'test') AS n_test_players,
  count(*) AS n_players
FROM (SELECT DISTINCT replay_id FROM splits WHERE split = 'test') t JOIN players p USING (replay_id)
GROUP BY t.replay_id"""


def peer_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per peer cohort of the population and non-null counts of the ranked statistics."""
    pop = MatchData(spark, data_dir).population
    return pop.groupBy("playlist_id", "tier").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("stats_core_goals").alias("n_goals"),
        F.count("stats_core_saves").alias("n_saves"),
        F.count("stats_core_assists").alias("n_assists"),
    )


PEER_COHORT_SIZES_SQL = with_ctes(KEPT, PLAYERS, SPLITS) + """
SELECT playlist_id, tier, count(*) AS n, count(stats_core_goals) AS n_goals,
  count(stats_core_saves) AS n_saves, count(stats_core_assists) AS n_assists
FROM splits WHERE split = 'population' GROUP BY ALL"""


def tier_stat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average player statistics per playlist and actual tier."""
    stats = ["stats_core_goals", "stats_core_saves", "stats_core_assists", "stats_core_score",
             "stats_movement_avg_speed", "stats_boost_bpm"]
    return reports.tier_stat_profile(MatchData(spark, data_dir).players_with(stats=stats))


TIER_STAT_PROFILE_SQL = with_ctes(KEPT, PLAYERS) + """
SELECT playlist_id, tier, count(*) AS n, avg(stats_core_goals) AS avg_goals,
  avg(stats_core_saves) AS avg_saves, avg(stats_core_assists) AS avg_assists,
  avg(stats_core_score) AS avg_score, avg(stats_movement_avg_speed) AS avg_speed,
  avg(stats_boost_bpm) AS avg_bpm
FROM players WHERE tier IS NOT NULL GROUP BY ALL"""


def approx_tier_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of score and average speed per stratum."""
    players = MatchData(spark, data_dir).players_with(
        stats=["stats_core_score", "stats_movement_avg_speed"]
    )
    return reports.approx_tier_stat_quantiles(players)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players per playlist and season."""
    players = MatchData(spark, data_dir).players_with(stats=[], context=["season"])
    return reports.approx_distinct_players(players)


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player across all stored matches: matches, wins, goals, MVPs, playlists, names,
    latest match."""
    players = MatchData(spark, data_dir).players_with(stats=["stats_core_goals", "stats_core_mvp"])
    return reports.player_summary(players)


def latest_replay_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stored match of every exact player name."""
    return reports.latest_replay_per_name(MatchData(spark, data_dir).players_with(stats=[]))


def feature_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null rate of every statistic per playlist on the train split, and whether it is dropped."""
    rates = null_rates(MatchData(spark, data_dir).train, STAT_COLUMNS)
    return rates.withColumn("dropped", F.col("null_rate") > MAX_NULL_RATE)


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered model features of each modelled playlist that has train rows."""
    m = MatchData(spark, data_dir)
    return feature_lists(null_rates(m.train, STAT_COLUMNS))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 75 / 25 cut of each modelled playlist's train rows into fit and holdout."""
    m = MatchData(spark, data_dir)
    train = m.train.where(F.col("playlist_id").isin(list(m.manifest))).select(
        "replay_id", "slot", "playlist_id"
    )
    cut = sampling.fraction_cut(train, ["playlist_id"], ["replay_id", "slot"], 0.25)
    return cut.select("replay_id", "slot", "playlist_id", F.col("cut").alias("holdout"))


def _probes(m: MatchData, stats=None) -> DataFrame:
    return m.players_with(stats=stats).where(F.col("tier").isNotNull())


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals, saves and assists percentiles of every player among population peers of the
    same playlist and actual tier."""
    m = MatchData(spark, data_dir)
    probes = _probes(m, percentiles.PEER_METRICS)
    ranked = percentiles.peer_percentiles(
        probes, m.population.select("playlist_id", "tier", *percentiles.PEER_METRICS)
    )
    return ranked.select("replay_id", "slot", "id", "n_peers", "pct_goals", "pct_saves",
                         "pct_assists")


PEER_PERCENTILES_SQL = with_ctes(KEPT, PLAYERS, SPLITS) + """,
pop AS (SELECT * FROM splits WHERE split = 'population'),
probes AS (SELECT * FROM players WHERE tier IS NOT NULL)
SELECT p.replay_id, p.slot, p.id,
  (SELECT count(*) FROM pop c WHERE c.playlist_id = p.playlist_id AND c.tier = p.tier) AS n_peers,
  CASE WHEN p.stats_core_goals IS NOT NULL THEN
    ((SELECT count(*) FROM pop c WHERE c.playlist_id = p.playlist_id AND c.tier = p.tier AND c.stats_core_goals < p.stats_core_goals)
     + ((SELECT count(*) FROM pop c WHERE c.playlist_id = p.playlist_id AND c.tier = p.tier AND c.stats_core_goals = p.stats_core_goals) + 2) / 2)
    / ((SELECT count(c.stats_core_goals) FROM pop c WHERE c.playlist_id = p.playlist_id AND c.tier = p.tier) + 1) END AS pct_goals,
  CASE WHEN p.stats_core_saves IS NOT NULL THEN
    ((SELECT count(*) FROM pop c WHERE c.playlist_id = p.playlist_id AND c.tier = p.tier AND c.stats_core_saves < p.stats_core_saves)
     + ((SELECT count(*) FROM pop c WHERE c.playlist_id = p.playlist_id AND c.tier = p.tier AND c.stats_core_saves = p.stats_core_saves) + 2) / 2)
    / ((SELECT count(c.stats_core_saves) FROM pop c WHERE c.playlist_id = p.playlist_id AND c.tier = p.tier) + 1) END AS pct_saves,
  CASE WHEN p.stats_core_assists IS NOT NULL THEN
    ((SELECT count(*) FROM pop c WHERE c.playlist_id = p.playlist_id AND c.tier = p.tier AND c.stats_core_assists < p.stats_core_assists)
     + ((SELECT count(*) FROM pop c WHERE c.playlist_id = p.playlist_id AND c.tier = p.tier AND c.stats_core_assists = p.stats_core_assists) + 2) / 2)
    / ((SELECT count(c.stats_core_assists) FROM pop c WHERE c.playlist_id = p.playlist_id AND c.tier = p.tier) + 1) END AS pct_assists
FROM probes p"""


def approx_peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer percentiles of goals, saves and assists from a fixed-size quantile sketch per
    cohort, within 0.01 of the exact values."""
    m = MatchData(spark, data_dir)
    probes = _probes(m, percentiles.PEER_METRICS)
    ranked = percentiles.approx_peer_percentiles(
        probes, m.population.select("playlist_id", "tier", *percentiles.PEER_METRICS)
    )
    return ranked.select("replay_id", "slot", "id", "n_peers", "pct_goals", "pct_saves",
                         "pct_assists")


def full_peer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer percentile of every numeric statistic of every player."""
    m = MatchData(spark, data_dir)
    probes = _probes(m, NUMERIC_STAT_COLUMNS)
    peers = m.population.select("playlist_id", "tier", *NUMERIC_STAT_COLUMNS)
    return percentiles.peer_profile(probes, peers, NUMERIC_STAT_COLUMNS)




LATEST_REPLAY_PER_NAME_SQL = with_ctes(KEPT, PLAYERS) + f""",
named AS (SELECT * FROM players WHERE name IS NOT NULL),
ranked AS (SELECT name, replay_id, date, row_number() OVER (PARTITION BY name
  ORDER BY {instant('date')} DESC NULLS LAST, replay_id) AS rn FROM named),
counts AS (SELECT name, count(DISTINCT replay_id) AS n_matches FROM named GROUP BY name)
SELECT r.name, r.replay_id, r.date, c.n_matches FROM ranked r JOIN counts c USING (name)
WHERE r.rn = 1"""

PLAYER_SUMMARY_SQL = with_ctes(KEPT, PLAYERS) + f""",
pr AS (SELECT * FROM players WHERE player_id IS NOT NULL),
ranked AS (SELECT player_id, replay_id, row_number() OVER (PARTITION BY player_id
  ORDER BY {instant('date')} DESC NULLS LAST, replay_id) AS rn FROM pr),
agg AS (SELECT player_id, count(DISTINCT replay_id) AS n_matches,
  count(DISTINCT CASE WHEN winner THEN replay_id END) AS n_wins,
  sum(stats_core_goals)::BIGINT AS goals, count(*) FILTER (WHERE stats_core_mvp) AS mvp_count,
  coalesce(list_sort(list_distinct(list(playlist_id) FILTER (WHERE playlist_id IS NOT NULL))), [])
    AS playlists,
  coalesce(list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))), []) AS names
  FROM pr GROUP BY player_id)
SELECT a.*, r.replay_id AS last_replay_id FROM agg a JOIN ranked r USING (player_id) WHERE r.rn = 1"""


def rank_stat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How score and speed at each rank develop: four weeks up to every day, from daily summaries."""
    history = RankHistory(spark, new_run_dir(spark, "rank_stat_history"))
    history.add(MatchData(spark, data_dir).unnest_players(stats=list(STATISTICS.values())), 0)
    return history.trailing()


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's strength per playlist, from the results of all stored matches."""
    players = MatchData(spark, data_dir).players_with(stats=[])
    return strength.player_strength(players, new_run_dir(spark, "player_strength"))


def winning_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and trios who played on one side at least twice, and how often they win together and apart."""
    players = MatchData(spark, data_dir).players_with(stats=[])
    return groups.winning_groups(players, new_run_dir(spark, "winning_groups"))


WINNING_GROUPS_SQL = with_ctes(KEPT, PLAYERS) + """,
listed AS (SELECT DISTINCT replay_id, team, player_id, winner FROM players
  WHERE player_id IS NOT NULL AND winner IS NOT NULL),
own AS (SELECT replay_id, player_id, bool_or(winner) AS won FROM listed GROUP BY ALL),
met AS (
  SELECT a.replay_id, a.player_id AS a, b.player_id AS b, NULL AS c, a.winner
  FROM listed a JOIN listed b ON a.replay_id = b.replay_id AND a.team = b.team AND a.player_id < b.player_id
  UNION ALL
  SELECT a.replay_id, a.player_id, b.player_id, c.player_id, a.winner
  FROM listed a JOIN listed b ON a.replay_id = b.replay_id AND a.team = b.team AND a.player_id < b.player_id
  JOIN listed c ON a.replay_id = c.replay_id AND a.team = c.team AND b.player_id < c.player_id),
once AS (SELECT a, b, c, replay_id, bool_or(winner) AS won FROM met GROUP BY ALL),
together AS (SELECT a, b, c, count(*) AS n, count(*) FILTER (WHERE won) AS wins, list(replay_id) AS ids
  FROM once GROUP BY a, b, c HAVING count(*) >= 2),
apart AS (
  SELECT t.a, t.b, t.c, avg(o.won::INT) AS rate
  FROM (SELECT *, unnest([a, b, c]) AS member FROM together) t
  JOIN own o ON o.player_id = t.member AND NOT list_contains(t.ids, o.replay_id)
  GROUP BY t.a, t.b, t.c)
SELECT t.a AS player_a, t.b AS player_b, t.c AS player_c, t.n AS n_matches, t.wins AS n_wins,
  t.wins / t.n AS win_rate, p.rate AS apart_rate
FROM together t LEFT JOIN apart p ON t.a = p.a AND t.b = p.b AND t.c IS NOT DISTINCT FROM p.c"""
