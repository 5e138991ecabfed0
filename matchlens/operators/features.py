"""Model inputs: missing-feature counts, the scoring gate and the filled feature array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.operators.scoring import MAX_MISSING, missing_count


def filled_input(features: list[str]) -> Column:
    """Features as doubles in order, nulls as 0 and booleans as 1 or 0 (for the model only)."""
    return F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features])


def gate_incomplete(
    players: DataFrame, features: dict[str, list[str]], max_missing: int = MAX_MISSING
) -> DataFrame:
    """Rows of playlists with features get ``n_missing`` (features null in the row, before
    any filling), ``scorable`` (at most ``max_missing``) and ``model_input``."""
    rows = players.where(F.col("playlist_id").isin(list(features)))
    model_input = None
    for playlist, cols in features.items():
        expr = filled_input(cols)
        model_input = (F.when if model_input is None else model_input.when)(
            F.col("playlist_id") == playlist, expr
        )
    if model_input is None:
        model_input = F.lit(None).cast("array<double>")
    n_missing = missing_count(features).cast("int")
    return rows.withColumn("n_missing", n_missing).withColumn(
        "scorable", F.col("n_missing") <= max_missing
    ).withColumn("model_input", model_input)
