"""How much a tier model relies on each of its features.

A feature's values are permuted among the rows, and the model's error is
measured again. All features use one random order of the rows: each row gets
the value of the next one. The order is cut into groups, each a cycle of its
own, so that no playlist is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.operators import model as tier_model

#: Rows among which values are permuted.
GROUP_ROWS = 10_000


def with_partner(rows: DataFrame, seed: int = tier_model.SEED, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Adds ``other``, the ``model_input`` of another random row of the same playlist; each row is used once."""
    sizes = rows.groupBy("playlist_id").agg(F.ceil(F.count("*") / group_rows).alias("groups"))
    order = F.xxhash64(F.lit(seed), "replay_id", "slot")
    group = Window.partitionBy("playlist_id", "group").orderBy("order", "replay_id", "slot")
    following = F.coalesce(F.lead("model_input").over(group), F.first("model_input").over(group))
    return (
        # One row for each playlist.
        rows.join(F.broadcast(sizes), "playlist_id")
        .withColumn("order", order)
        .withColumn("group", F.pmod("order", "groups"))
        .withColumn("other", following)
        .drop("groups", "order", "group")
    )


def _errors(rows: DataFrame, models: dict[str, tier_model.TierModel]) -> DataFrame:
    predicted = tier_model.predict(rows.withColumn("scorable", F.lit(True)), models)
    return predicted.withColumn("error", F.abs(F.col("raw") - F.col("tier"))).drop("raw", "predict", "scorable")


def feature_importance(
    rows: DataFrame, models: dict[str, tier_model.TierModel], report: DataFrame, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """playlist_id, feature, base_mae, permuted_mae and importance of every feature of every model.

    ``rows`` are held-out rows (playlist_id, replay_id, slot, tier,
    model_input) and ``report`` has their number and the model's error on
    them (playlist_id, n_holdout, mae). Without held-out rows the three
    numbers are null.
    """
    own, other = F.col("model_input"), F.col("other")
    base = _errors(with_partner(rows, group_rows=group_rows), models).withColumnRenamed("error", "base_error")
    # A row whose value stays the same keeps its error, so only the others are predicted again.
    changed = F.filter(F.sequence(F.lit(0), F.size(own) - 1), lambda i: F.get(own, i) != F.get(other, i))
    swapped = base.withColumn("position", F.explode(changed)).withColumn(
        "model_input", F.transform(own, lambda x, i: F.when(i == F.col("position"), F.get(other, i)).otherwise(x))
    )
    growth = _errors(swapped, models).groupBy("playlist_id", "position").agg(
        F.sum(F.col("error") - F.col("base_error")).alias("growth")
    )
    features = rows.sparkSession.createDataFrame(
        [(playlist, i, name) for playlist, m in models.items() for i, name in enumerate(m.features)],
        "playlist_id string, position int, feature string",
    )
    mean = F.coalesce("growth", F.lit(0.0)) / F.nullif("n_holdout", F.lit(0))
    return (
        features.join(report.select("playlist_id", "n_holdout", F.col("mae").alias("base_mae")), "playlist_id")
        .join(growth, ["playlist_id", "position"], "left")
        .withColumn("permuted_mae", F.col("base_mae") + mean)
        .select("playlist_id", "feature", "base_mae", "permuted_mae",
                (F.col("permuted_mae") - F.col("base_mae")).alias("importance"))
    )
