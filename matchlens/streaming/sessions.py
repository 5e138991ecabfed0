"""Players' sittings, kept current while matches arrive in any order.

Two tables grow with the stream. ``copies`` holds what each stored copy of a
match says about its players, by match id, so that a later copy can take the
place of an earlier one. ``listings`` holds the players of the copy that
counts, by player. A batch reads only the folders of its own matches and adds
to both; it never touches older rows. Sessions are drawn from the listings
when asked for, so a late match extends or joins sessions without a trace of
the old ones, and no watermark ever drops it.

Both tables are written by batch id, so a batch repeated after a stop
replaces its earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions import iso_instant
from matchlens.operators.collection import kept_copy_order
from matchlens.operators.players import array_fields, explode_players, player_arrays
from matchlens.sources.keyed import BUCKETS, KeyedTable

SCORE = "stats_core_score"
#: Longest time in minutes between the starts of two matches of one session.
GAP = 60
SESSIONS = (
    "player_id string, started_at timestamp, last_at timestamp, n_matches bigint, n_wins bigint, scores array<int>"
)


def player_sessions(listings: DataFrame, gap: int = GAP) -> DataFrame:
    """One row per player and session from player_id, replay_id, slot, at, winner and score.

    A session goes on as long as each match starts at most ``gap`` minutes
    after the one before. ``scores`` follow the time of the matches, then
    their id and slot; unknown scores stay as nulls.
    """
    in_order = Window.partitionBy("player_id").orderBy("at")
    pause = F.unix_micros("at") - F.unix_micros(F.lag("at").over(in_order))
    # Matches that start together share a number, as the running sum covers all rows of one time.
    session = F.sum(F.when(pause > gap * 60_000_000, 1).otherwise(0)).over(in_order)
    played = F.array_sort(F.collect_list(F.struct("at", "replay_id", "slot", "winner", "score")))
    wins = F.filter("played", lambda p: p["winner"])

    def matches(rows):
        return F.size(F.array_distinct(F.transform(rows, lambda p: p["replay_id"]))).cast("bigint")

    return (
        listings.withColumn("session", session)
        .groupBy("player_id", "session")
        .agg(F.min("at").alias("started_at"), F.max("at").alias("last_at"), played.alias("played"))
        .select(
            "player_id", "started_at", "last_at", matches(F.col("played")).alias("n_matches"),
            matches(wins).alias("n_wins"), F.transform("played", lambda p: p["score"]).alias("scores"),
        )
    )


class SessionLog:
    """Sessions of all players in the matches that arrived so far; ``out`` keeps them between runs."""

    def __init__(self, spark: SparkSession, out: str, buckets: int = BUCKETS):
        self.spark, self.out = spark, out.rstrip("/")
        self.copies = KeyedTable(spark, f"{self.out}/copies", "id", buckets)
        self.listings = KeyedTable(spark, f"{self.out}/listings", "player_id", buckets)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add one batch of matches, narrowed by ``player_arrays``."""
        self.copies.write(batch, batch_id)
        arrived = self.spark.read.parquet(f"{self.copies.path}/part={batch_id}").select("id")
        found = self.copies.find(arrived).where(F.col("part") <= batch_id)
        copy = F.struct(*(c for c in found.columns if c not in ("part", "id")))
        # Of equal copies the one that came first counts, so repeats change nothing.
        order = F.struct(kept_copy_order().alias("k"), F.xxhash64(copy).alias("h"), "part")
        earlier = F.when(F.col("part") < batch_id, order)
        changed = (
            found.groupBy("id")
            .agg(F.min_by(F.struct("part", copy.alias("copy")), order).alias("now"), F.min_by(copy, earlier).alias("was"))
            .where(F.col("now.part") == batch_id)
        )

        def listed(copy: str) -> DataFrame:
            rows = explode_players(changed.select("id", f"{copy}.*"), names=array_fields([SCORE]))
            return rows.select(
                "player_id", "replay_id", "slot", iso_instant("date").alias("at"), "winner", F.col(SCORE).alias("score")
            )

        # Players of a copy that no longer counts get a row without slot, which ends their earlier rows.
        ended = listed("was").select("player_id", "replay_id").distinct()
        self.listings.write(listed("now.copy").unionByName(ended, allowMissingColumns=True), batch_id)

    def run(self, replays: DataFrame, checkpoint: str) -> None:
        """Add all matches of a stream of documents that have arrived, then stop; run again to go on."""
        narrow = player_arrays(replays, [SCORE], keep=["created", "status", "visibility", "title"])
        query = (
            narrow.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def sessions(self, players: DataFrame | None = None) -> DataFrame:
        """Current sessions of everyone, or of the given ``player_id`` only, read from their folders."""
        rows = self.listings.read() if players is None else self.listings.find(players)
        if rows is None:
            return self.spark.createDataFrame([], SESSIONS)
        latest = F.max("part").over(Window.partitionBy("player_id", "replay_id"))
        # Divided by player first, which serves every later step.
        current = rows.repartition("player_id").withColumn("latest", latest)
        return player_sessions(current.where("part = latest and slot is not null and at is not null"))
