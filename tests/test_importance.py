"""Feature importance equals predicting every row again with one value taken from its partner."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from matchlens.operators.importance import feature_importance, with_partner
from matchlens.operators.model import fit
from matchlens.plans import models


def test_equals_plain_loop(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        tier, playlist = rng.randint(1, 20), "pq"[i % 3 == 0]
        rows.append((playlist, f"m{i}", 0, tier, [tier * 10.0 + rng.random(), float(rng.randint(0, 2)), 7.0]))
    data = spark.createDataFrame(
        rows, "playlist_id string, replay_id string, slot int, tier int, model_input array<double>"
    )
    names = ["speed", "noise", "constant"]
    fitted = {p: fit(data.where(F.col("playlist_id") == p), p, names) for p in "pq"}
    paired = with_partner(data, group_rows=40).collect()
    own, other = defaultdict(list), defaultdict(list)
    base, permuted = defaultdict(list), defaultdict(list)
    for r in paired:
        own[r.playlist_id].append(r.model_input)
        other[r.playlist_id].append(r.other)
        forest = fitted[r.playlist_id].model
        base[r.playlist_id].append(abs(forest.predict(Vectors.dense(r.model_input)) - r.tier))
        for i, name in enumerate(names):
            values = [*r.model_input[:i], r.other[i], *r.model_input[i + 1 :]]
            permuted[r.playlist_id, name].append(abs(forest.predict(Vectors.dense(values)) - r.tier))
    assert all(sorted(own[p]) == sorted(other[p]) for p in "pq")
    assert sum(r.model_input == r.other for r in paired) < 5
    report = spark.createDataFrame(
        [(p, len(base[p]), sum(base[p]) / len(base[p])) for p in "pq"], "playlist_id string, n_holdout long, mae double"
    )
    got = {(r.playlist_id, r.feature): r for r in feature_importance(data, fitted, report, 40).collect()}
    assert set(got) == set(permuted)
    for key, errors in permuted.items():
        assert got[key].permuted_mae == pytest.approx(sum(errors) / len(errors))
        assert got[key].importance == got[key].permuted_mae - got[key].base_mae
    assert got["p", "constant"].importance == 0 and got["p", "speed"].importance > 1

    empty = report.select("playlist_id", F.lit(0).alias("n_holdout"), F.lit(None).cast("double").alias("mae"))
    nothing = feature_importance(data.limit(0), fitted, empty).collect()
    assert len(nothing) == 6 and all(r[2:] == (None, None, None) for r in nothing)


def test_job_covers_the_manifest_and_repeats(spark):
    rows = models.feature_importance(spark, data_dir("sf0.001")).collect()
    report = {r.playlist_id: r for r in models.train_tier_models(spark, data_dir("sf0.001")).collect()}
    assert sorted((r.playlist_id, r.feature) for r in rows) == sorted((p, f) for p, r in report.items() for f in r.features)
    assert all(r.base_mae == report[r.playlist_id].mae for r in rows)
    assert sorted(rows) == sorted(models.feature_importance(spark, data_dir("sf0.001")).collect())
