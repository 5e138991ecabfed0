"""The model path end to end on a small input, with a split size that leaves train rows."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from matchlens.operators import model as tier_model
from matchlens.plans.context import MatchData
from matchlens.plans.models import model_analysis, model_predictions, trained_models


@pytest.fixture(scope="module")
def small(spark):
    return MatchData(spark, data_dir("odd"), split_size=400)


def test_training_report(small):
    models, report = trained_models(small)
    rows = report.collect()
    assert {r.playlist_id for r in rows} == set(models) and models
    train = small.train
    for r in rows:
        n = train.where(F.col("playlist_id") == r.playlist_id).count()
        assert r.n_rows == n
        assert abs(r.n_holdout - 0.25 * n) <= max(1, 0.01 * n)
        assert r.features == small.manifest[r.playlist_id]


def test_predictions_beat_the_mean(small):
    predicted = model_predictions(small).where(F.col("scorable"))
    assert predicted.where((F.col("predict") < 1) | (F.col("predict") > 22)).count() == 0
    test = small.test.select("replay_id", "slot", "tier")
    means = small.train.groupBy("playlist_id").agg(F.avg("tier").alias("mean_tier"))
    scored = predicted.select("replay_id", "slot", "playlist_id", "predict").join(
        test, ["replay_id", "slot"]).join(means, "playlist_id")
    for r in scored.groupBy("playlist_id").agg(
            F.avg(F.abs(F.col("predict") - F.col("tier"))).alias("mae"),
            F.avg(F.abs(F.col("mean_tier") - F.col("tier"))).alias("base")).collect():
        assert r.mae < r.base


def test_unscorable_rows_have_no_prediction_or_tags(small):
    analysed = model_analysis(small)
    bad = analysed.where(~F.col("scorable") & (F.col("predict").isNotNull()
                                               | F.col("tags").isNotNull() | F.col("is_best")))
    assert bad.count() == 0
    per = analysed.groupBy("replay_id").agg(
        F.sum(F.col("is_best").cast("int")).alias("best"),
        F.max(F.col("scorable").cast("int")).alias("scored"))
    assert per.where(F.col("best") != F.col("scored")).count() == 0


def test_fits_share_the_cores(spark, monkeypatch):
    """However many pieces the rows come in, a fit has few tasks, as each sends statistics of all nodes."""
    rows = spark.range(900, numPartitions=60).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("playlist_id"),
        (F.col("id") % 20).cast("int").alias("tier"), F.array((F.col("id") % 20).cast("double")).alias("model_input"),
    )
    tasks, fit = {}, tier_model.fit

    def counted(rows, playlist, *rest):
        tasks[playlist] = rows.rdd.getNumPartitions()
        return fit(rows, playlist, *rest)

    monkeypatch.setattr(tier_model, "fit", counted)
    models = tier_model.fit_all(rows, {"a": ["x"], "b": ["x"], "without rows": ["x"]})
    assert set(models) == set(tasks) == {"a", "b"}
    assert sum(tasks.values()) <= spark.sparkContext.defaultParallelism + 2
    error = F.abs(F.col("raw") - F.col("tier"))
    assert tier_model.predict(rows.withColumn("scorable", F.lit(True)), models).agg(F.max(error)).first()[0] < 1
