"""Statistics by rank over time, kept as small daily summaries."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from matchlens.functions import iso_instant

GROUP = ["playlist_id", "tier"]
#: Summarised statistics by the name of their quantiles.
STATISTICS = {"score": "stats_core_score", "speed": "stats_movement_avg_speed"}
#: Quantiles by the ending of their names.
QUANTILES = {"p50": 0.5, "p90": 0.9}
#: Size of the quantile sketches; at this one ranks are off by about 0.3% of the values.
SKETCH_SIZE = 1000


def utc_day(date: str) -> Column:
    """The UTC day of an ISO-8601 text, whatever the session's time zone; null if it can't be read."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(iso_instant(date)) / 86400).cast("int"))


def _merged(over: WindowSpec | None = None) -> list[Column]:
    """Number of rows and merged sketches, of a group or over a window."""
    found = {"n": F.sum("n"), **{name: F.kll_merge_agg_double(name) for name in STATISTICS}}
    return [(c if over is None else c.over(over)).alias(name) for name, c in found.items()]


def _quantiles() -> list[Column]:
    """Values of every quantile, each one of those observed; null without any."""
    return [
        F.when(F.kll_sketch_get_n_double(name) > 0, F.kll_sketch_get_quantile_double(name, F.lit(q))).alias(f"{name}_{end}")
        for name in STATISTICS
        for end, q in QUANTILES.items()
    ]


class RankHistory:
    """One summary for each playlist, tier and day: the number of player rows and a sketch of each statistic.

    Matches are added in numbered parts and count on the day they were
    played. A part holds summaries of its own days only, and writing it again
    replaces it. Questions about any days are answered from the summaries,
    which don't grow with the number of matches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def add(self, players: DataFrame, part: int) -> None:
        """Summarise player rows; those without a playlist, tier or readable date are left out."""
        sketches = [
            F.kll_sketch_agg_double(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(SKETCH_SIZE)).alias(name)
            for name, c in STATISTICS.items()
        ]
        days = players.withColumn("day", utc_day("date")).dropna(subset=[*GROUP, "day"])
        days.groupBy(*GROUP, "day").agg(F.count("*").alias("n"), *sketches).write.mode("overwrite").parquet(
            f"{self.folder}/part={part}"
        )

    def days(self) -> DataFrame:
        """The summary of every day, merged over all parts."""
        return self.spark.read.parquet(self.folder).groupBy(*GROUP, "day").agg(*_merged())

    def between(self, first: datetime.date, last: datetime.date) -> DataFrame:
        """playlist_id, tier, n and quantiles of all days from first to last."""
        rows = self.spark.read.parquet(self.folder).where(F.col("day").between(first, last))
        return rows.groupBy(*GROUP).agg(*_merged()).select(*GROUP, "n", *_quantiles())

    def trailing(self, days: int = 28) -> DataFrame:
        """playlist_id, tier, day, n and quantiles, for every day that occurs, of the days that end with it."""
        until = Window.partitionBy(*GROUP).orderBy(F.unix_date("day").cast("long")).rangeBetween(1 - days, 0)
        return self.days().select(*GROUP, "day", *_merged(until)).select(*GROUP, "day", "n", *_quantiles())
