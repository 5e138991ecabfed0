"""Retraining on a grown collection, comparing seasons and estimating players' ranks."""

from __future__ import annotations

from builders import player, replay, replays_df
from conftest import data_dir
from pyspark.sql import functions as F
from test_plans import plan_of

from matchlens.operators.model import load_models
from matchlens.operators.reports import player_rank_estimates
from matchlens.plans import models
from matchlens.plans.context import MatchData
from matchlens.plans.feed import collect_into, collect_replays
from matchlens.plans.models import backtest
from matchlens.plans.refresh import refresh_models
from matchlens.sources.tables import written


def test_refresh_keeps_collection_and_models(spark, tmp_path):
    folder = str(tmp_path)
    first = {r.playlist_id: r for r in refresh_models(spark, data_dir("odd"), folder, 400).collect()}
    new = collect_replays(spark, data_dir("odd")).groupBy("playlist_id").count().collect()
    new = {r[0]: r[1] for r in new}
    stored = MatchData(spark, data_dir("odd")).collection(["playlist_id"]).groupBy("playlist_id").count()
    stored = {r[0]: r[1] for r in stored.collect()}
    assert first and sum(r.n_new for r in first.values()) > 0
    for playlist, row in first.items():
        assert row.n_new == new.get(playlist, 0)
        assert row.n_replays == stored.get(playlist, 0) + row.n_new
    (version,) = (tmp_path / "versions").iterdir()
    models = load_models(spark, f"{version}/models")
    assert {p: m.features for p, m in models.items()} == {p: r.features for p, r in first.items()}
    assert spark.read.parquet(f"{version}/population").count() > 0
    again = {r.playlist_id: r for r in refresh_models(spark, data_dir("odd"), folder, 400).collect()}
    for playlist, row in again.items():
        assert row[:5] == first[playlist][:5]


def test_backtest_counts_seasons(spark):
    m = MatchData(spark, data_dir("odd"))
    rows = {r.playlist_id: r for r in backtest(m, 14, 15).collect()}
    assert rows
    for playlist, row in rows.items():
        own = m.players.where((F.col("playlist_id") == playlist) & F.col("tier").isNotNull())
        assert row.n_past == own.where("season = 14").count()
        assert row.n_next == own.where("season = 15").count()
        assert row.mae_past >= 0 and row.mae_next >= 0


def test_backtest_holds_out_whole_matches_in_place(spark, tmp_path, monkeypatch):
    docs = [replay(f"m{i}", tier=1 + i % 3, season=14 + i % 2, blue=[player(score=i)], orange=[player(pid="2")])
            for i in range(80)]
    replays_df(spark, docs).write.parquet(f"{tmp_path}/replays.parquet")
    kept = []
    monkeypatch.setattr(models, "written", lambda rows, *args: kept.append(rows) or written(rows, *args))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    # Plans as for more matches than can be broadcast.
    spark.conf.set(threshold, -1)
    try:
        (row,) = backtest(MatchData(spark, str(tmp_path)), 14, 15).collect()
        plan, sides = plan_of(kept[0]), kept[0].groupBy("season", "replay_id").agg(F.collect_set("tested")).collect()
    finally:
        spark.conf.set(threshold, before)
    assert (row.n_past, row.n_next) == (80, 80)
    assert sorted((season, tested) for season, _, (tested,) in sides) == (
        [(14, False)] * 30 + [(14, True)] * 10 + [(15, True)] * 40)
    moved = [block for block in plan.split("\n\n") if ") Exchange" in block]
    assert moved and not any("model_input" in block or "stats_" in block for block in moved)


def test_rank_estimates(spark):
    rows = [("a", "p", "m1", 3, 4), ("a", "p", "m1", 4, None), ("a", "q", "m2", 9, None),
            ("b", "p", "m1", None, 5), (None, "p", "m1", 5, 5)]
    predicted = spark.createDataFrame(
        rows, "player_id string, playlist_id string, replay_id string, predict int, tier int"
    )
    found = {tuple(r) for r in player_rank_estimates(predicted).collect()}
    assert found == {("a", "p", 1, 4, 4.0), ("a", "q", 1, 9, None)}
