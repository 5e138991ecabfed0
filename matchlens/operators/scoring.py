"""Scoring players: which rows can be scored, predicted tiers, tags, best player, match tier.

The tags, in the order they are awarded:

1. ``MVP``: the game's own MVP statistic (``stats_core_mvp``) is true.
2. ``Winner``: the player's side won.
3. ``Smurf ?``: the predicted tier is more than ``smurf_gap`` above the actual tier.
4. ``Striker``, ``Goalkeaper``, ``Playmaker``: goals, saves or assists percentile
   among peers above ``threshold``.
5. ``Analyzer MVP``: the match's best player by predicted tier, then score, then slot.

Every comparison is strict. Unscored players get no tags and no prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import round_half_even
from matchlens.operators.percentiles import PEER_METRICS, peer_percentiles
from matchlens.schema import CONTEXT_FEATURES, RANKED_PLAYLISTS, STAT_COLUMNS

MAX_MISSING = 3
MAX_NULL_RATE = 0.02
SMURF_GAP = 5
PERCENTILE_THRESHOLD = 0.85
TAG_ORDER = ["MVP", "Winner", "Smurf ?", "Striker", "Goalkeaper", "Playmaker", "Analyzer MVP"]

TAG = "struct<name:string,description:string>"


def null_rates(players: DataFrame, columns: list[str] = STAT_COLUMNS) -> DataFrame:
    """Null rate of every column per playlist: ``(playlist_id, feature, null_rate)``.

    One aggregation computes all rates side by side (partial aggregation keeps
    the shuffle to one row per task and playlist); they are then unpivoted.
    """
    wide = players.groupBy("playlist_id").agg(
        *[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in columns]
    )
    return wide.unpivot("playlist_id", columns, "feature", "null_rate")


def kept_features(
    rates: DataFrame, max_null_rate: float = MAX_NULL_RATE, playlists=RANKED_PLAYLISTS
) -> dict[str, list[str]]:
    """Per playlist, the context features then the statistics whose null rate is at most
    ``max_null_rate``, in schema order. A small table brought to the driver."""
    order = {c: i for i, c in enumerate(STAT_COLUMNS)}
    kept: dict[str, list[str]] = {}
    for row in rates.where(F.col("playlist_id").isin(playlists)).collect():
        kept.setdefault(row.playlist_id, [])
        if row.null_rate is not None and row.null_rate <= max_null_rate:
            kept[row.playlist_id].append(row.feature)
    return {
        p: CONTEXT_FEATURES + sorted(stats, key=order.__getitem__)
        for p, stats in kept.items()
    }


def feature_lists(
    rates: DataFrame, max_null_rate: float = MAX_NULL_RATE, playlists=RANKED_PLAYLISTS
) -> DataFrame:
    """``(playlist_id, features, n_features)``: the context features, then the statistics
    kept by ``max_null_rate`` in schema order, as one aggregation over the null rates."""
    position = F.array_position(F.array(*[F.lit(c) for c in STAT_COLUMNS]), F.col("feature"))
    kept = F.when(F.col("null_rate") <= max_null_rate, F.struct(position.alias("pos"), "feature"))
    stats = F.transform(F.array_sort(F.collect_list(kept)), lambda x: x["feature"])
    context = F.array(*[F.lit(c) for c in CONTEXT_FEATURES])
    return (
        rates.where(F.col("playlist_id").isin(playlists))
        .groupBy("playlist_id")
        .agg(F.concat(context, stats).alias("features"))
        .withColumn("n_features", F.size("features"))
    )


def missing_count(features: dict[str, list[str]]) -> Column:
    """Number of the row's playlist features that are null; null for other playlists."""
    out = None
    for playlist, cols in features.items():
        # A flat array of null flags keeps the expression shallow however many features.
        flags = F.array(*[F.col(c).isNull() for c in cols])
        n = F.size(F.filter(flags, lambda x: x))
        out = (F.when if out is None else out.when)(F.col("playlist_id") == playlist, n)
    return out if out is not None else F.lit(None).cast("int")


def standin_predict(players: DataFrame, features: dict[str, list[str]]) -> DataFrame:
    """The stand-in tier predictor: average speed maps linearly to a tier.

    Scored rows belong to a modelled playlist, have an average speed and at
    most ``MAX_MISSING`` missing features. ``raw`` is ``(avg_speed - 1220) / 20``
    clamped to 1-22 and ``predict`` its half-to-even rounding.
    """
    speed = F.col("stats_movement_avg_speed")
    raw = F.least(F.greatest((speed - 1220) / 20, F.lit(1.0)), F.lit(22.0))
    rows = players.where(F.col("playlist_id").isin(list(features)))
    scorable = speed.isNotNull() & (missing_count(features) <= MAX_MISSING)
    return rows.withColumn("scorable", F.coalesce(scorable, F.lit(False))).withColumn(
        "raw", F.when(F.col("scorable"), raw)
    ).withColumn("predict", round_half_even("raw"))


def rule_tags(smurf_gap: int = SMURF_GAP) -> Column:
    """Tags 1-3 as an array of (name, description); expects ``predict`` and ``tier``."""
    gap = F.col("predict") - F.col("tier")
    return F.array_compact(F.array(
        F.when(F.col("stats_core_mvp"), F.struct(
            F.lit("MVP").alias("name"), F.lit("Top score of the match.").alias("description"))),
        F.when(F.col("winner"), F.struct(
            F.lit("Winner").alias("name"), F.lit("On the winning side.").alias("description"))),
        F.when(F.col("tier").isNotNull() & (gap > smurf_gap), F.struct(
            F.lit("Smurf ?").alias("name"),
            F.format_string("Plays %d tiers above the actual rank.", gap).alias("description"))),
    ))


def smurf_gap(smurf_gap: int = SMURF_GAP) -> Column:
    gap = F.col("predict") - F.col("tier")
    return F.when(F.col("tier").isNotNull() & (gap > smurf_gap), gap)


def percentile_tags(threshold: float = PERCENTILE_THRESHOLD) -> Column:
    """Tags 4-6; expects ``pct_goals``, ``pct_saves``, ``pct_assists`` and a non-null tier."""
    def tag(name, pct, count, text):
        return F.when(F.col("tier").isNotNull() & (F.col(pct) > threshold), F.struct(
            F.lit(name).alias("name"),
            F.format_string(text, F.col(count)).alias("description"),
        ))

    return F.array_compact(F.array(
        tag("Striker", "pct_goals", "stats_core_goals", "Scored %d goals."),
        tag("Goalkeaper", "pct_saves", "stats_core_saves", "Made %d saves."),
        tag("Playmaker", "pct_assists", "stats_core_assists", "Gave %d assists."),
    ))


def best_tag() -> Column:
    """Tag 7, for the match's best player."""
    return F.struct(
        F.lit("Analyzer MVP").alias("name"),
        F.lit("Best player of the match by predicted tier and score.").alias("description"),
    )


def best_and_match_tier(scored: DataFrame) -> DataFrame:
    """Adds ``is_best`` and ``match_tier`` with one window per match.

    The best scored player has the largest ``predict``, then the largest score
    (null lowest), then the smallest slot. ``match_tier`` is the half-to-even
    rounded mean of the scored players' predictions. A match holds a handful
    of players, so the window partitions are tiny and never skewed.
    """
    per_match = Window.partitionBy("replay_id")
    rank_key = F.when(F.col("scorable"), F.struct(
        F.col("predict"), F.col("stats_core_score"), (-F.col("slot")).alias("neg_slot")))
    best_slot = F.max_by(F.col("slot"), rank_key).over(per_match)
    return scored.withColumn(
        "is_best", F.coalesce(F.col("scorable") & (F.col("slot") == best_slot), F.lit(False))
    ).withColumn(
        "match_tier", round_half_even(F.avg(F.when(F.col("scorable"), F.col("predict"))).over(per_match))
    )


def analyse(
    predicted: DataFrame,
    population: DataFrame,
    threshold: float = PERCENTILE_THRESHOLD,
    smurf: int = SMURF_GAP,
) -> DataFrame:
    """Full analysis of predicted player rows (``scorable``, ``predict`` present).

    Adds ``n_peers``, ``pct_goals/saves/assists``, ``tag_structs`` (name and
    description, in tag order), ``tags`` (names), ``gap``, ``is_best``,
    ``match_tier`` and ``winner_side`` (the match winner).
    """
    peers = population.select("playlist_id", "tier", *PEER_METRICS)
    ranked = peer_percentiles(predicted, peers)
    with_best = best_and_match_tier(ranked)
    best = F.when(F.col("is_best"), F.array(best_tag())).otherwise(F.array().cast(f"array<{TAG}>"))
    structs = F.when(
        F.col("scorable"), F.concat(rule_tags(smurf), percentile_tags(threshold), best)
    )
    side = F.when(F.col("winner").isNull(), F.lit(None).cast("string")).when(
        F.col("winner"), F.col("team")
    ).otherwise(F.when(F.col("team") == "blue", F.lit("orange")).otherwise(F.lit("blue")))
    return (
        with_best.withColumn("tag_structs", structs)
        .withColumn("tags", F.transform("tag_structs", lambda t: t["name"]))
        .withColumn("gap", F.when(F.col("scorable"), smurf_gap(smurf)))
        .withColumn("winner_side", side)
    )
