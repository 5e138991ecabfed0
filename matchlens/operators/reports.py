"""Aggregate reports over player rows and scored players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import iso_instant, round_half_even


def latest_first(date_text: str = "date", key: str = "replay_id") -> Column:
    """Ordering struct whose minimum is the latest parsable instant, ties to the smallest key;
    null or unparsable dates come last."""
    ts = iso_instant(date_text)
    return F.struct(ts.isNull().alias("a"), (-F.unix_micros(ts)).alias("b"), F.col(key).alias("c"))


def playlist_counts(players: DataFrame) -> DataFrame:
    """Player rows and distinct matches per playlist, largest first."""
    return players.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n_players"), F.count_distinct("replay_id").alias("n_replays")
    ).orderBy(F.desc("n_players"), F.asc_nulls_last("playlist_id"))


def split_distribution(splits: DataFrame) -> DataFrame:
    """Split sizes overall, by tier and by playlist, with the share of the split."""
    grouped = splits.groupingSets(
        [["split"], ["split", "tier"], ["split", "playlist_id"]], "split", "tier", "playlist_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
    name = (
        F.when(F.col("_g") == 3, F.lit("split"))
        .when(F.col("_g") == 1, F.lit("split_tier"))
        .otherwise(F.lit("split_playlist"))
    )
    total = F.sum(F.when(F.col("_g") == 3, F.col("n"))).over(Window.partitionBy("split"))
    return grouped.select(
        name.alias("grouping"), "split", "tier", "playlist_id", "n",
        (F.col("n") / total).alias("share"),
    )


def tier_stat_profile(players: DataFrame) -> DataFrame:
    cols = {
        "avg_goals": "stats_core_goals", "avg_saves": "stats_core_saves",
        "avg_assists": "stats_core_assists", "avg_score": "stats_core_score",
        "avg_speed": "stats_movement_avg_speed", "avg_bpm": "stats_boost_bpm",
    }
    return players.where(F.col("tier").isNotNull()).groupBy("playlist_id", "tier").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(a) for a, c in cols.items()]
    )


def approx_tier_stat_quantiles(players: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of score and average speed per stratum.

    ``percentile_approx`` returns observed values; its sketch merges across
    tasks, so a large stratum never gathers its values in one place.
    """
    def q(c):
        return F.percentile_approx(F.col(c).cast("double"), [0.5, 0.9], accuracy)

    agg = players.where(F.col("tier").isNotNull()).groupBy("playlist_id", "tier").agg(
        F.count(F.lit(1)).alias("n"),
        q("stats_core_score").alias("_s"), q("stats_movement_avg_speed").alias("_v"),
    )
    return agg.select(
        "playlist_id", "tier", "n",
        F.get("_s", 0).alias("score_p50"), F.get("_s", 1).alias("score_p90"),
        F.get("_v", 0).alias("speed_p50"), F.get("_v", 1).alias("speed_p90"),
    )


def approx_distinct_players(players: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Player rows and approximate distinct players (HyperLogLog++) per playlist and season."""
    return players.groupBy("playlist_id", "season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("player_id", rsd).alias("distinct_players"),
    )


def player_summary(players: DataFrame) -> DataFrame:
    """Per player: matches, wins, goals, in-game MVPs, playlists, names and latest match."""
    rows = players.where(F.col("player_id").isNotNull())
    return rows.groupBy("player_id").agg(
        F.count_distinct("replay_id").alias("n_matches"),
        F.count_distinct(F.when(F.col("winner"), F.col("replay_id"))).alias("n_wins"),
        F.sum("stats_core_goals").cast("bigint").alias("goals"),
        F.count(F.when(F.col("stats_core_mvp"), F.lit(1))).alias("mvp_count"),
        F.array_sort(F.collect_set("playlist_id")).alias("playlists"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.min_by("replay_id", latest_first()).alias("last_replay_id"),
    )


def player_rank_estimates(predicted: DataFrame) -> DataFrame:
    """Per player and playlist: matches, rounded mean prediction and mean actual tier."""
    rows = predicted.where(F.col("predict").isNotNull() & F.col("player_id").isNotNull())
    return rows.groupBy("player_id", "playlist_id").agg(
        F.count_distinct("replay_id").alias("n_matches"),
        round_half_even(F.avg("predict")).alias("predicted_tier"),
        F.avg("tier").alias("mean_tier"),
    )


def latest_replay_per_name(players: DataFrame) -> DataFrame:
    """Per exact player name: the latest match (ties to the smaller id), its date text and
    the number of distinct matches with that name."""
    rows = players.where(F.col("name").isNotNull())
    latest = F.min_by(F.struct("replay_id", "date"), latest_first())
    return rows.groupBy("name").agg(
        latest.alias("_l"), F.count_distinct("replay_id").alias("n_matches")
    ).select("name", F.col("_l.replay_id").alias("replay_id"), F.col("_l.date").alias("date"),
             "n_matches")


def tier_confusion(scored: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Scored players per (playlist, actual tier, predicted tier) with the diagonal flagged."""
    rows = scored.where(F.col("scorable") & F.col("tier").isNotNull())
    return rows.groupBy("playlist_id", "tier", "predict").agg(F.count(F.lit(1)).alias("n")).select(
        "playlist_id", "tier", "predict", "n", (F.col("tier") == F.col("predict")).alias("correct")
    )


def tag_frequency(analysed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Players carrying each tag among scored players, with share and the totals.

    One aggregation yields both: every scored player contributes its tags
    plus one null marker, so the marker's group holds the player and match
    totals, which a window over the small per-tag result spreads to each tag.
    """
    by = by or []
    scored = analysed.where(F.col("scorable"))
    marked = F.concat(F.col("tags"), F.array(F.lit(None).cast("string")))
    counts = scored.select(*by, "replay_id", F.explode(marked).alias("tag")).groupBy(
        *by, "tag"
    ).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("replay_id").alias("_r"))
    w = Window.partitionBy(*by)
    return (
        counts.withColumn("n_players", F.max(F.when(F.col("tag").isNull(), F.col("n"))).over(w))
        .withColumn("n_replays", F.max(F.when(F.col("tag").isNull(), F.col("_r"))).over(w))
        .where(F.col("tag").isNotNull())
        .select(*by, "tag", "n", (F.col("n") / F.col("n_players")).alias("share"),
                "n_replays", "n_players")
    )


def regression_metrics(
    scored: DataFrame, y: str = "tier", p: str = "raw", rounded: str = "predict",
    by: list[str] | None = None,
) -> DataFrame:
    """MAE, MSE, RMSE, R², explained variance, maximum error and rounded accuracy per group.

    Plain aggregates in one pass: explained variance is ``1 - var(y - p) / var(y)``
    with population variances; constant labels give null R² and explained variance.
    """
    by = by if by is not None else ["playlist_id"]
    err = F.col(y) - F.col(p)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.col(y)).alias("_vy"),
        F.var_pop(err).alias("_ve"),
        F.max(F.abs(err)).cast("double").alias("max_error"),
        F.avg((F.col(rounded) == F.col(y)).cast("double")).alias("accuracy"),
    )
    return agg.select(
        *by, "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("_vy") > 0, 1 - F.col("_sse") / (F.col("_vy") * F.col("n"))).alias("r2"),
        F.when(F.col("_vy") > 0, 1 - F.col("_ve") / F.col("_vy")).alias("explained_variance"),
        "max_error", "accuracy",
    )
