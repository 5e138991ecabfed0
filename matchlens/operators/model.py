"""One random-forest tier regressor per playlist: fit, predict, save and load.

Forests are fitted with MLlib, so each fit is a distributed job and scoring
stays in the JVM. A manifest table records, per playlist, the ordered
feature list and where the model lives; a model is only ever applied to
rows of its own playlist with inputs assembled in that order.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions import round_half_even

NUM_TREES = 10
MAX_DEPTH = 12
SEED = 42
#: Rows that one task of a fit holds at most, about 500 bytes each.
TASK_ROWS = 2_000_000


@dataclass
class TierModel:
    playlist_id: str
    features: list[str]
    model: RandomForestRegressionModel
    path: str | None = None


def forest(seed: int = SEED, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH):
    """The regressor: a 10-tree forest on all features at each split, seeded."""
    return RandomForestRegressor(
        featuresCol="features", labelCol="label", predictionCol="raw",
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="all", seed=seed,
    )


def as_vectors(rows: DataFrame) -> DataFrame:
    """``model_input`` (array of doubles) as an ML vector column ``features``."""
    return rows.withColumn("features", array_to_vector("model_input"))


def fit(rows: DataFrame, playlist: str, features: list[str], seed: int = SEED) -> TierModel:
    """Fit on rows carrying ``model_input`` and ``tier``."""
    data = as_vectors(rows).withColumn("label", F.col("tier").cast("double"))
    return TierModel(playlist, features, forest(seed).fit(data))


def fit_all(rows: DataFrame, features: dict[str, list[str]], seed: int = SEED) -> dict[str, TierModel]:
    """Fit the models of all playlists that have rows, side by side.

    At every level of the trees each task sends statistics of all their nodes,
    however few rows it has. So the fits share one task per core, by their rows.
    """
    counted = rows.where(F.col("playlist_id").isin(list(features))).groupBy("playlist_id").count()
    sizes = {r["playlist_id"]: r["count"] for r in counted.collect()}
    cores = rows.sparkSession.sparkContext.defaultParallelism

    def one(playlist: str) -> TierModel:
        n = sizes[playlist]
        tasks = max(math.ceil(cores * n / sum(sizes.values())), math.ceil(n / TASK_ROWS))
        own = rows.where(F.col("playlist_id") == playlist).coalesce(tasks)
        return fit(own, playlist, features[playlist], seed)

    fitted = [playlist for playlist in features if playlist in sizes]
    with ThreadPoolExecutor(max_workers=max(1, len(fitted))) as pool:
        return dict(zip(fitted, pool.map(one, fitted)))


def predict(rows: DataFrame, models: dict[str, TierModel]) -> DataFrame:
    """Apply each playlist's model to its rows: the ``raw`` prediction of every row and
    ``predict``, its half-to-even rounding, null for rows that are not scorable."""
    parts = []
    for playlist, tm in models.items():
        part = as_vectors(rows.where(F.col("playlist_id") == playlist))
        parts.append(tm.model.transform(part).drop("features"))
    if not parts:
        return rows.where(F.lit(False)).withColumn("raw", F.lit(None).cast("double")).withColumn(
            "predict", F.lit(None).cast("int"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("predict", F.when(F.col("scorable"), round_half_even("raw")))


def save_models(spark: SparkSession, models: dict[str, TierModel], path: str) -> DataFrame:
    """Save every model under ``path`` and write the manifest ``(playlist_id, features, path)``."""
    rows = []
    for playlist, tm in models.items():
        where = f"{path}/{playlist}"
        tm.model.write().overwrite().save(where)
        tm.path = where
        rows.append((playlist, tm.features, where))
    manifest = spark.createDataFrame(rows, "playlist_id string, features array<string>, path string")
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{path}/manifest")
    return manifest


def load_models(spark: SparkSession, path: str) -> dict[str, TierModel]:
    """Models and their ordered features from a manifest written by ``save_models``."""
    out = {}
    for row in spark.read.parquet(f"{path}/manifest").collect():
        model = RandomForestRegressionModel.load(row.path)
        out[row.playlist_id] = TierModel(row.playlist_id, list(row.features), model, row.path)
    return out
