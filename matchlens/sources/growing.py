"""Stratified splits of a player table that keeps growing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import sampling
from matchlens.sources.tables import written


class GrowingSplits:
    """Population, test and train rows of all players added so far.

    Only the leading rows of each stratum decide who is in the population or
    the test split, so only their keys are kept in order. New rows are ranked
    among themselves and merged into them; rows added earlier are never
    sorted again. The splits always equal those cut from all rows at once.

    ``folder`` holds the player rows in numbered parts, and beside each part
    the leading keys as they were after it. Parts count up from 0; adding the
    latest part again replaces it.
    """

    def __init__(self, spark: SparkSession, folder: str, size: int = sampling.DEFAULT_SIZE,
                 seed: int = sampling.DEFAULT_SEED):
        self.spark, self.folder, self.size, self.seed = spark, folder.rstrip("/"), size, seed

    def _leading(self, part: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/leading/{part}")

    def _strata(self, part: int) -> tuple[int, int]:
        """The quota and the number of strata of all rows up to a part."""
        seen = self.spark.read.parquet(f"{self.folder}/strata").where(F.col("part") <= part)
        tiers, strata = seen.select("playlist_id", "tier").distinct().agg(F.count_distinct("tier"), F.count("*")).first()
        return sampling.quota_for(tiers, self.size), strata

    def add(self, players: DataFrame, part: int) -> None:
        """Add player rows that no earlier part holds."""
        rows = written(sampling.ranked_rows(players), f"{self.folder}/rows/part={part}")
        rows.select("playlist_id", "tier").distinct().write.mode("overwrite").parquet(f"{self.folder}/strata/part={part}")
        # More tiers only make the quota smaller, so keys left out once never come back.
        quota, _ = self._strata(part)
        leading = sampling.leading_players(rows, quota, self.seed).drop("rn")
        if part > 0:
            leading = sampling.leading_players(self._leading(part - 1).unionByName(leading), quota, self.seed).drop("rn")
        leading.write.mode("overwrite").parquet(f"{self.folder}/leading/{part}")

    def splits(self, part: int) -> DataFrame:
        """All player rows up to a part, labelled by ``split``."""
        quota, strata = self._strata(part)
        rows = self.spark.read.parquet(f"{self.folder}/rows").where(F.col("part") <= part).drop("part")
        ranked = sampling.leading_players(self._leading(part), quota, self.seed)
        return sampling.label_splits(rows, ranked, ["replay_id", "slot"], quota, strata)
