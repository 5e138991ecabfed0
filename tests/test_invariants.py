"""Laws the jobs must keep: complete disjoint splits, one best player per match,
idempotent collection, restartable streaming, exact holdout shares, model round trips."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

from conftest import data_dir
from pyspark.sql import functions as F
from matchlens.operators.model import fit, load_models, predict, save_models
from matchlens.operators.sampling import fraction_cut, whole_cut
from matchlens.plans import feed, players, scoring
from matchlens.plans.context import MatchData
from matchlens.sources.collection import ReplayCollection

SMALL = "sf0.001"


def test_splits_disjoint_complete_and_sized(spark):
    m = MatchData(spark, data_dir("odd"))
    splits = m.player_splits
    rows = m.players.where(F.col("tier").isNotNull() & F.col("playlist_id").isNotNull())
    assert splits.count() == rows.count()
    assert splits.select("replay_id", "slot").distinct().count() == splits.count()
    quota = players.stratum_quota(spark, data_dir("odd")).collect()
    sizes = {(r.playlist_id, r.tier, r.split): r["count"]
             for r in splits.groupBy("playlist_id", "tier", "split").count().collect()}
    for q in quota:
        assert sizes.get((q.playlist_id, q.tier, "population"), 0) == min(q.quota, q.n)
        assert sizes.get((q.playlist_id, q.tier, "test"), 0) == min(q.quota, max(0, q.n - q.quota))


def test_splits_survive_repartition(spark):
    from matchlens.operators.sampling import player_splits

    m = MatchData(spark, data_dir("odd"))
    a = player_splits(m.players).select("replay_id", "slot", "split")
    b = player_splits(m.players.repartition(7, "name")).select("replay_id", "slot", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_best_player_per_scored_match(spark):
    analysed = scoring.standin_analysis(MatchData(spark, data_dir("odd")))
    per = analysed.groupBy("replay_id").agg(
        F.sum(F.col("is_best").cast("int")).alias("best"),
        F.max(F.col("scorable").cast("int")).alias("scored"))
    assert per.where(F.col("best") != F.col("scored")).count() == 0


def test_batch_equals_one_by_one(spark):
    m = MatchData(spark, data_dir(SMALL))
    analysed = scoring.standin_analysis(m).select("replay_id", "slot", "tags", "is_best",
                                                  "match_tier")
    some = [r.replay_id for r in analysed.select("replay_id").distinct().limit(3).collect()]
    for rid in some:
        one = m.players.where(F.col("replay_id") == rid)
        from matchlens.operators.scoring import analyse, standin_predict

        alone = analyse(standin_predict(one, m.standin_features), m.population).select(
            "replay_id", "slot", "tags", "is_best", "match_tier")
        batch = analysed.where(F.col("replay_id") == rid)
        assert alone.exceptAll(batch).count() == 0 and batch.exceptAll(alone).count() == 0


def test_collect_twice_appends_nothing(spark):
    m = MatchData(spark, data_dir("odd"))
    folder = tempfile.mkdtemp(prefix="run-collect-")
    collection = ReplayCollection(spark, m.path("replays"), folder)
    first = feed.collect_into(collection, m.table("replay_feed"), 0).count()
    again = feed.collect_into(collection, m.table("replay_feed"), 1).count()
    assert first > 0 and again == 0
    assert collection.read().select("id").distinct().count() == m.replays.select("id").distinct().count() + first


def test_fraction_cut_is_exact_and_partition_free(spark):
    rows = spark.range(0, 2003).select(
        (F.col("id") % 3).cast("string").alias("g"), F.col("id").cast("string").alias("k"))
    a = fraction_cut(rows, ["g"], ["k"], 0.25)
    shares = {r.g: (r.n, r.cut) for r in a.groupBy("g").agg(
        F.count("*").alias("n"), F.sum(F.col("cut").cast("int")).alias("cut")).collect()}
    for n, cut in shares.values():
        assert cut == round(0.25 * n)
    b = fraction_cut(rows.repartition(5), ["g"], ["k"], 0.25)
    assert a.exceptAll(b).count() == 0
    tiny = spark.createDataFrame([("x", "1"), ("x", "2")], "g string, k string")
    assert sorted(r.cut for r in fraction_cut(tiny, ["g"], ["k"], 0.25).collect()) == [False, True]


def test_model_round_trip_predicts_the_same(spark):
    rng = spark.range(0, 400).select(
        F.lit("ranked-duels").alias("playlist_id"),
        (F.col("id") % 22 + 1).cast("int").alias("tier"), F.lit(True).alias("scorable"))
    rows = rng.withColumn("model_input", F.array(F.col("tier").cast("double") * 2,
                                                 (F.col("tier") % 5).cast("double")))
    tm = fit(rows, "ranked-duels", ["a", "b"])
    path = tempfile.mkdtemp(prefix="run-models-") + "/models"
    save_models(spark, {"ranked-duels": tm}, path)
    loaded = load_models(spark, path)
    before = predict(rows, {"ranked-duels": tm}).select("tier", "raw")
    after = predict(rows, loaded).select("tier", "raw")
    assert before.exceptAll(after).count() == 0
    assert loaded["ranked-duels"].features == ["a", "b"]


def test_plans_stay_in_the_jvm(spark):
    df = players.peer_percentiles(spark, data_dir(SMALL))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_append_new_replays_is_idempotent(spark):
    from builders import replay, replays_df

    from matchlens.sources.collection import append_new_replays

    m = MatchData(spark, data_dir(SMALL))
    stored = m.replays.select("id").limit(1).collect()[0].id
    # Made-up incoming documents: one already stored, one new twice.
    incoming = replays_df(spark, [replay(stored), replay("new-1", created="2031-01-05T00:00:00Z"),
                                  replay("new-1", created="2031-01-04T00:00:00Z", title="first")])
    collection = ReplayCollection(spark, m.path("replays"), tempfile.mkdtemp(prefix="run-app-"))
    added = append_new_replays(incoming, collection, 0).collect()
    assert [(r.id, r.title) for r in added] == [("new-1", "first")]
    assert append_new_replays(incoming, collection, 1).count() == 0


def test_fraction_cut_leaves_rows_where_they_are(spark):
    """Rows may repeat and lack a group; only those near the cut are moved."""
    rows = spark.range(0, 6000, numPartitions=6).select(
        F.when(F.col("id") % 5 > 0, F.col("id") % 2).alias("g"), F.floor(F.col("id") / 4).alias("k"),
        F.spark_partition_id().alias("before"),
    )
    rows.write.mode("overwrite").parquet(path := tempfile.mkdtemp(prefix="matchlens-cut-"))
    stored = spark.read.parquet(path).withColumn("file", F.input_file_name())
    cut = fraction_cut(stored, ["g"], ["k"], 0.25).withColumn("task", F.spark_partition_id()).collect()
    assert len(cut) == 6000
    for g in (0, 1):
        assert sum(r.cut for r in cut if r.g == g) == 600
    assert {r.cut for r in cut if r.g is None} == {None}
    tasks = {}
    for r in cut:
        tasks.setdefault(r.file, Counter())[r.task] += 1
    assert all(c.most_common(1)[0][1] > 0.9 * c.total() for c in tasks.values())


def test_whole_cut_marks_rows_as_their_units(spark):
    rows = spark.range(0, 6000).select((F.col("id") % 3).alias("g"), F.floor(F.col("id") / 12).alias("k"), "id")
    single = spark.createDataFrame([(7, 1, 1), (7, 1, 2), (None, 1, 3)], "g long, k long, id long")
    rows = rows.unionByName(single)
    units = rows.select("g", "k").distinct()
    got = whole_cut(rows, units, ["g"], ["k"], 0.25)
    want = rows.join(fraction_cut(units.where("g is not null"), ["g"], ["k"], 0.25), ["g", "k"], "left")
    want = want.select("g", "k", "id", F.coalesce("cut", F.lit(False)).alias("cut"))
    assert got.count() == 6003 and got.where("cut").count() == 1500
    assert got.exceptAll(want.select(got.columns)).count() == 0
