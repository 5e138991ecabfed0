"""Jobs that score players with the stand-in predictor (average speed mapped to a tier).

The stand-in needs no trained model, so every downstream rule (tags, best
player, match tier, reports, nesting) can be checked exactly; the model jobs
reuse the same operators with learned predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import reports, scoring
from matchlens.operators.catalog import supported_flag
from matchlens.operators.collection import dedupe_in_place
from matchlens.operators.nesting import analysed_documents, nest_analysis, scoreboard
from matchlens.operators.players import goal_columns
from matchlens.operators.scoring import analyse, standin_predict
from matchlens.plans.context import MatchData
from matchlens.schema import RANKED_PLAYLISTS
from matchlens.session import new_run_dir
from matchlens.sources.tables import write_json_documents, written


def _predicted(m: MatchData) -> DataFrame:
    players = m.players.where(F.col("playlist_id").isin(RANKED_PLAYLISTS))
    return standin_predict(players, m.standin_features)


def standin_analysis(m: MatchData) -> DataFrame:
    """Every player of the modelled playlists, scored with the stand-in and analysed."""
    return analyse(_predicted(m), m.population)


def _scored(spark, data_dir) -> DataFrame:
    return standin_analysis(MatchData(spark, data_dir)).where(F.col("scorable"))


def rule_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """MVP, Winner and Smurf tags of every scored player; needs no peers and no shuffle."""
    return _predicted(MatchData(spark, data_dir)).where(F.col("scorable")).select(
        "replay_id", "slot", "predict",
        F.transform(scoring.rule_tags(), lambda t: t["name"]).alias("tags"),
        scoring.smurf_gap().alias("gap"),
    )


def percentile_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Striker, Goalkeaper and Playmaker tags with the count behind each."""
    counts = {"Striker": "stats_core_goals", "Goalkeaper": "stats_core_saves",
              "Playmaker": "stats_core_assists"}
    count = F.when(F.col("tag") == "Striker", F.col(counts["Striker"])).when(
        F.col("tag") == "Goalkeaper", F.col(counts["Goalkeaper"])
    ).otherwise(F.col(counts["Playmaker"]))
    rows = _scored(spark, data_dir).select(
        "replay_id", "slot", "stats_core_goals", "stats_core_saves", "stats_core_assists",
        F.explode(F.filter("tags", lambda t: t.isin(list(counts)))).alias("tag"),
    )
    return rows.select("replay_id", "slot", "tag", count.cast("int").alias("count"))


def best_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best scored player of each match."""
    return _scored(spark, data_dir).where(F.col("is_best")).select(
        "replay_id", "slot", "id", "predict", F.col("stats_core_score").alias("score")
    )


def match_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tier of each scored match next to its actual tier."""
    return _scored(spark, data_dir).groupBy("replay_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.first("match_tier").alias("match_tier"),
        F.first("tier").alias("actual_tier"),
    )


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per tag among scored players, largest first, with match and player totals."""
    analysed = standin_analysis(MatchData(spark, data_dir))
    return reports.tag_frequency(analysed).orderBy(F.desc("n"), F.asc("tag"))


def tag_frequency_by_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per tag among scored players of each playlist."""
    analysed = standin_analysis(MatchData(spark, data_dir))
    return reports.tag_frequency(analysed, ["playlist_id"])


def tier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored players per actual and predicted tier and playlist."""
    analysed = standin_analysis(MatchData(spark, data_dir))
    return reports.tier_confusion(analysed).orderBy("playlist_id", "tier", "predict")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the stand-in's raw predictions per playlist."""
    rows = _scored(spark, data_dir).where(F.col("tier").isNotNull())
    return reports.regression_metrics(rows)


def mvp_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the best player is also the game's own MVP, per playlist."""
    per_match = standin_analysis(MatchData(spark, data_dir)).groupBy("replay_id", "playlist_id").agg(
        F.max(F.col("is_best").cast("int")).alias("has_best"),
        F.max((F.col("is_best") & F.coalesce(F.col("stats_core_mvp"), F.lit(False))).cast("int"))
        .alias("agree"),
        F.max(F.coalesce(F.col("stats_core_mvp"), F.lit(False)).cast("int")).alias("has_mvp"),
    ).where(F.col("has_best") == 1)
    return per_match.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n_replays"),
        F.sum("agree").cast("bigint").alias("agree"),
        F.sum(1 - F.col("has_mvp")).cast("bigint").alias("no_mvp"),
    ).select("playlist_id", "n_replays", "agree", (F.col("agree") / F.col("n_replays")).alias("share"),
             "no_mvp")


def smurf_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players flagged 'Smurf ?' in at least two matches."""
    flagged = _scored(spark, data_dir).where(
        F.array_contains("tags", "Smurf ?") & F.col("player_id").isNotNull()
    )
    return flagged.groupBy("player_id").agg(
        F.count_distinct("replay_id").alias("n_flagged"),
        F.max("gap").alias("max_gap"),
        F.avg("gap").alias("mean_gap"),
        F.array_sort(F.collect_set("playlist_id")).alias("playlists"),
    ).where(F.col("n_flagged") >= 2)


def _modelled_matches(m: MatchData) -> DataFrame:
    return dedupe_in_place(m.replays).where(supported_flag())


def nest_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis put back into the modelled matches, written as JSON documents."""
    m = MatchData(spark, data_dir)
    matches = m.collection(["playlist_id"], goal_columns()).where(supported_flag())
    run = new_run_dir(spark, "nest_analysis")
    nested = written(nest_analysis(matches, standin_analysis(m)), run + "/nested")
    write_json_documents(nested, run + "/json")
    return nested


def scoreboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable scoreboard of every analysed match."""
    return scoreboard(standin_analysis(MatchData(spark, data_dir)))


def write_documents(spark: SparkSession, m: MatchData, analysed: DataFrame, name: str) -> str:
    """Write full match documents with the analysis nested in; returns their location."""
    matches = _modelled_matches(m)
    analysed_ids = analysed.select(F.col("replay_id").alias("id")).distinct()
    winners = matches.select("id", *[c.alias(n) for n, c in goal_columns().items()])
    nested = nest_analysis(winners.join(analysed_ids, "id", "left_semi"), analysed)
    # Full documents are large and moved only once, to meet their analysis.
    docs = analysed_documents(matches, nested)
    path = new_run_dir(spark, name) + "/documents"
    write_json_documents(docs, path, "gzip")
    return path
