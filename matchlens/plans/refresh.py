"""Keep the tier models up to date with the matches that the crawler brings."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from matchlens.operators import model as tier_model
from matchlens.operators.players import extract_players
from matchlens.operators.sampling import DEFAULT_SIZE
from matchlens.plans.context import MatchData
from matchlens.plans.feed import collect_into
from matchlens.plans.models import trained_models
from matchlens.session import new_run_dir
from matchlens.sources.collection import ReplayCollection
from matchlens.sources.growing import GrowingSplits


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Where the newest saved models and their population are, or None before the first refresh.

    The population is written last, so a version without one was never finished.
    """
    try:
        files = spark.read.parquet(f"{folder.rstrip('/')}/versions/*/population").inputFiles()
    except AnalysisException:
        return None
    numbers = [int(file.split("/versions/")[-1].split("/")[0]) for file in files]
    return f"{folder.rstrip('/')}/versions/{max(numbers)}" if numbers else None


def refresh_models(
    spark: SparkSession, data_dir: str, folder: str | None = None, split_size: int = DEFAULT_SIZE
) -> DataFrame:
    """Add newly fetched matches to the collection and train the models again on all of it.

    ``folder`` keeps what is collected from one run to the next, with the
    models and the peer population of each run under ``versions/<time>``,
    where later applications find them; without it each run starts anew.
    """
    folder = folder or new_run_dir(spark, "refresh_models")
    stored = MatchData(spark, data_dir)
    collection = ReplayCollection(spark, stored.path("replays"), folder)
    number = time.time_ns()
    collect_into(collection, stored.table("replay_feed"), number)

    grown = MatchData(spark, data_dir, split_size, collection)
    models, report = trained_models(grown)
    version = f"{folder.rstrip('/')}/versions/{number}"
    tier_model.save_models(spark, models, f"{version}/models")
    grown.population.write.parquet(f"{version}/population")

    matches = grown.collection(["playlist_id"]).groupBy("playlist_id").agg(F.count("*").alias("n_replays"))
    new = collection.appended().groupBy("playlist_id").agg(F.count("*").alias("n_new"))
    return report.join(matches, "playlist_id").join(new, "playlist_id", "left").select(
        "playlist_id", "n_replays", F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
        F.col("n_rows").alias("n_train"), "features", "mae", "accuracy",
    )


def extend_player_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population, test and train rows after newly fetched matches have joined the stored ones.

    The stored players are split first; those of the new matches are then
    merged in, without sorting the stored ones again.
    """
    columns = ["replay_id", "slot", "id", "playlist_id", "tier"]
    stored, folder = MatchData(spark, data_dir), new_run_dir(spark, "extend_player_splits")
    growing = GrowingSplits(spark, f"{folder}/splits")
    growing.add(stored.unnest_players(stats=[]).select(columns), 0)
    collection = ReplayCollection(spark, stored.path("replays"), folder)
    collect_into(collection, stored.table("replay_feed"), 0)
    growing.add(extract_players(collection.appended()).select(columns), 1)
    return growing.splits(1).select(*columns, "split")
