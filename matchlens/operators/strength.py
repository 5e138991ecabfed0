"""Player strength from who beat whom.

A side is as strong as its players are on average, and the chance that it
wins follows from the difference of both sides, as in chess ratings. The
ratings of a playlist are those under which its results are most likely, with
a normal distribution around 1500 as prior knowledge, so they are unique.

They are approached in rounds. Each one measures for every player how far
results and expectations differ, and moves all ratings at once, a little
further in the direction of the last move as long as that helps. Steps are
divided by a bound on the curvature in each player, so they never overshoot.
Every round is written and read back, so a lost executor costs one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.sources.tables import written

MEAN, SPREAD = 1500.0, 200.0
#: Change in log odds for a difference of one SPREAD; 400 points mean odds of ten to one.
STEEPNESS = math.log(10) * SPREAD / 400
#: Ratings end at most this far from the solution.
TOLERANCE = 0.2
MOST_ROUNDS = 1000
#: Listings that one task of a round holds.
PART_ROWS = 50_000
_KEY = ["player_id", "playlist_id"]


def listings(players: DataFrame) -> DataFrame:
    """Every listing of a known player in a match that a side won and in which both sides have known players.

    ``share`` is the part that the listing has in the difference of winner
    and loser: one over the size of its side, negative for the loser.
    """
    known = players.select("replay_id", "playlist_id", "player_id", "team", "winner").dropna()
    match = Window.partitionBy("replay_id")
    size = F.count("*").over(Window.partitionBy("replay_id", "team"))
    return (
        known.withColumn("sides", F.size(F.collect_set("team").over(match)))
        .withColumn("share", F.when(F.col("winner"), 1.0).otherwise(-1.0) / size)
        .where("sides = 2")
        .drop("sides", "team")
    )


def _numbered(listed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Players with their totals, and the listings of every match; both go by numbers, which are small to move."""
    spark = listed.sparkSession
    bound = 1 + STEEPNESS**2 / 2 * F.sum(F.abs("share"))
    players = listed.groupBy(*_KEY).agg(
        F.count_distinct("replay_id").alias("n_matches"),
        F.count_distinct(F.when(F.col("winner"), F.col("replay_id"))).alias("n_wins"),
        bound.alias("bound"),
    )
    players = written(players.withColumn("player", F.monotonically_increasing_id()), f"{folder}/players")
    # The few players of one match.
    members = F.collect_list(F.struct("player", "share")).alias("members")
    matches = listed.join(players.select(*_KEY, "player"), _KEY).groupBy("replay_id", "playlist_id").agg(members)
    written(matches.select(F.monotonically_increasing_id().alias("match"), "members"), f"{folder}/matches")
    return players, spark.read.parquet(f"{folder}/matches").select("match", F.inline("members"))


def _slopes(by_player: DataFrame, by_match: DataFrame, points: DataFrame, parts: int) -> DataFrame:
    """By how much each player's results beat what the ratings ``point`` make likely."""
    shares = by_player.join(points, "player").select("match", (F.col("share") * F.col("point")).alias("lead"))
    matches = shares.repartition(parts, "match").groupBy("match").agg(F.sum("lead").alias("lead"))
    surprise = STEEPNESS / (1 + F.exp(STEEPNESS * F.col("lead")))
    slopes = by_match.join(matches, "match").select("player", (F.col("share") * surprise).alias("slope"))
    return slopes.repartition(parts, "player").groupBy("player").agg(F.sum("slope").alias("slope"))


def player_strength(players: DataFrame, folder: str, tolerance: float = TOLERANCE) -> DataFrame:
    """player_id, playlist_id, n_matches, n_wins and rating of every player and playlist.

    ``players`` has one row for each listing of a player in a match
    (replay_id, playlist_id, player_id, team, winner), ``folder`` takes the
    rounds. Someone on both sides of a match has won it.
    """
    known, listed = _numbered(written(listings(players), f"{folder}/listings"), folder)
    parts = math.ceil(listed.count() / PART_ROWS) or 1
    # Kept in both orders, so that each round moves one number for a listing and not the listing.
    by_player = listed.repartition(parts, "player").persist()
    by_match = listed.repartition(parts, "match").persist()
    try:
        points = _settled(known, by_player, by_match, parts, folder, tolerance)
    finally:
        by_player.unpersist()
        by_match.unpersist()
    return known.join(points, "player").select(
        *_KEY, "n_matches", "n_wins", (MEAN + SPREAD * F.col("point")).alias("rating")
    )


def _settled(
    known: DataFrame, by_player: DataFrame, by_match: DataFrame, parts: int, folder: str, tolerance: float
) -> DataFrame:
    """The ``point`` of every player at which no rating has to move any more."""
    start = known.select("player", "playlist_id", "bound", F.lit(0.0).alias("rating"), F.lit(0.0).alias("previous"))
    done = written(start, f"{folder}/round=0")
    pace = 1.0
    for number in range(1, MOST_ROUNDS):
        following = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        momentum = (pace - 1) / following
        point = F.col("rating") + momentum * (F.col("rating") - F.col("previous"))
        state = done.repartition(parts, "player").select(
            "player", "playlist_id", "bound", F.col("rating").alias("previous"), point.alias("point")
        )
        slopes = _slopes(by_player, by_match, state.select("player", "point"), parts)
        moved = state.join(slopes, "player").withColumn("gradient", F.col("slope") - F.col("point"))
        rating = F.col("point") + F.col("gradient") / F.col("bound")
        done = written(moved.withColumn("rating", rating).drop("slope"), f"{folder}/round={number}")
        far, ahead = (
            done.groupBy("playlist_id")
            .agg(
                F.sqrt(F.sum(F.col("gradient") ** 2)).alias("far"),
                F.sum(F.col("gradient") * (F.col("rating") - F.col("previous"))).alias("ahead"),
            )
            .agg(F.max("far"), F.sum("ahead"))
            .first()
        )
        # The prior alone curves by one, so the solution lies no further away than the gradient is long.
        if far is None or far * SPREAD <= tolerance:
            return done.select("player", "point")
        pace = following if ahead > 0 else 1.0
    raise RuntimeError(f"ratings have not settled after {MOST_ROUNDS} rounds")
