"""Hand-computed cases for winners, rounding, percentiles, tags, gates and metrics."""

from __future__ import annotations

import time

import pytest
from builders import player, replay, replays_df
from pyspark.sql import functions as F

from matchlens.functions import iso_instant, rank_name, round_half_even
from matchlens.operators import percentiles, reports, sampling
from matchlens.operators.collection import dedupe_collection
from matchlens.operators.features import gate_incomplete
from matchlens.operators.players import extract_players, match_winner
from matchlens.operators.scoring import best_and_match_tier, kept_features, null_rates


def test_winner_draw_goes_to_orange(spark):
    docs = [replay("a", blue_goals=4, orange_goals=2), replay("b", blue_goals=2, orange_goals=2),
            replay("c", blue_goals=0, orange_goals=1), replay("d", blue_goals=None)]
    got = {r.id: r.winner for r in match_winner(replays_df(spark, docs)).collect()}
    assert got == {"a": "blue", "b": "orange", "c": "orange", "d": None}


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (0.5,), (1.4999,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [2, 4, 0, 1]


def test_rank_names(spark):
    df = spark.createDataFrame([(1,), (22,), (0,), (23,), (None,)], "t int")
    got = [r[0] for r in df.select(rank_name("t")).collect()]
    assert got == ["bronze-1", "supersonic-legend", None, None, None]


def test_iso_instants(spark):
    df = spark.createDataFrame(
        [("2031-02-01T01:28:49",), ("2031-02-01T05:53:44-03:00",), ("bad",), (None,)], "d string")
    got = [r[0] for r in df.select(F.date_format(iso_instant("d"), "HH:mm")).collect()]
    assert got == ["01:28", "08:53", None, None]


def _rank(spark, peers, probes, **kw):
    def f(v):
        return None if v is None else float(v)

    peer_df = spark.createDataFrame([("p", 1, f(v)) for v in peers],
                                    "playlist_id string, tier int, g double")
    probe_df = spark.createDataFrame(
        [(str(i), i, "p", 1, f(v)) for i, v in enumerate(probes)],
        "replay_id string, slot int, playlist_id string, tier int, g double")
    out = percentiles.peer_percentiles(probe_df, peer_df, ["g"], names=["pct"], **kw)
    return [r.pct for r in out.orderBy("slot").collect()]


@pytest.mark.parametrize("limit", [percentiles.MAX_BROADCAST_VALUES, 0])
def test_percentile_formula(spark, limit):
    got = _rank(spark, [0, 0, 1, 1, 3, None], [0, 1, 2, 3, 9, None], max_broadcast_values=limit)
    assert got[:5] == pytest.approx([2 / 6, 4 / 6, 5 / 6, 5.5 / 6, 1.0])
    assert got[5] is None


@pytest.mark.parametrize("limit", [percentiles.MAX_BROADCAST_VALUES, 0])
def test_percentile_threshold_cases(spark, limit):
    got = _rank(spark, list(range(1, 20)), [16.5, 17], max_broadcast_values=limit)
    assert got == pytest.approx([0.85, 0.875])


def test_no_peers_gives_one(spark):
    probe = spark.createDataFrame([("r", 0, "q", 3, 0.0)],
                                  "replay_id string, slot int, playlist_id string, tier int, g double")
    peers = spark.createDataFrame([("p", 1, 1.0)], "playlist_id string, tier int, g double")
    row = percentiles.peer_percentiles(probe, peers, ["g"], names=["pct"]).first()
    assert row.pct == 1.0 and row.n_peers == 0


def test_approx_percentiles_close(spark):
    import random

    rng = random.Random(7)
    peers = [float(rng.randint(0, 40)) for _ in range(3000)] + [None] * 20
    probes = [float(rng.randint(-2, 45)) for _ in range(200)] + [None]
    peer_df = spark.createDataFrame([("p", 1, v) for v in peers], "playlist_id string, tier int, g double")
    probe_df = spark.createDataFrame([(str(i), i, "p", 1, v) for i, v in enumerate(probes)],
                                     "replay_id string, slot int, playlist_id string, tier int, g double")
    exact = percentiles.peer_percentiles(probe_df, peer_df, ["g"], names=["pct"])
    approx = percentiles.approx_peer_percentiles(probe_df, peer_df, ["g"], names=["apx"])
    both = exact.join(approx.select("slot", "apx"), "slot").collect()
    for r in both:
        assert (r.pct is None) == (r.apx is None)
        if r.pct is not None:
            assert abs(r.pct - r.apx) <= 0.01


def test_best_player_ties_to_lower_slot(spark):
    rows = spark.createDataFrame(
        [("m", 0, True, 5, 100), ("m", 1, True, 5, 100), ("m", 2, True, 4, 900),
         ("n", 0, False, None, 1), ("n", 1, True, 2, None), ("n", 2, True, 2, 0)],
        "replay_id string, slot int, scorable boolean, predict int, stats_core_score int")
    got = {(r.replay_id, r.slot): (r.is_best, r.match_tier)
           for r in best_and_match_tier(rows).collect()}
    assert got[("m", 0)] == (True, 5) and not got[("m", 1)][0] and not got[("m", 2)][0]
    assert got[("n", 2)][0] and not got[("n", 1)][0] and not got[("n", 0)][0]


def test_match_tier_rounds_half_even(spark):
    rows = spark.createDataFrame(
        [("m", i, True, p, 0) for i, p in enumerate([1, 2, 3, 4])],
        "replay_id string, slot int, scorable boolean, predict int, stats_core_score int")
    assert {r.match_tier for r in best_and_match_tier(rows).collect()} == {2}


def test_gate_counts_missing_features(spark):
    rows = spark.createDataFrame(
        [("p", None, None, None, 1.0, True), ("p", None, None, None, None, False)],
        "playlist_id string, a double, b double, c double, d double, e boolean")
    out = gate_incomplete(rows, {"p": ["a", "b", "c", "d", "e"]}).collect()
    assert [(r.n_missing, r.scorable) for r in out] == [(3, True), (4, False)]
    assert out[0].model_input == [0.0, 0.0, 0.0, 1.0, 1.0]


def test_null_rate_limit_is_strict(spark):
    rows = [("ranked-duels", None if i < 2 else 1.0, None if i < 3 else 1.0) for i in range(100)]
    df = spark.createDataFrame(rows, "playlist_id string, stats_core_goals double, stats_core_saves double")
    kept = kept_features(null_rates(df, ["stats_core_goals", "stats_core_saves"]))
    assert kept["ranked-duels"][-1] == "stats_core_goals"
    assert "stats_core_saves" not in kept["ranked-duels"]


def test_short_stratum_fills_population_first(spark):
    players = spark.createDataFrame(
        [(f"r{i}", 0, f"id{i}", "p", 1) for i in range(5)],
        "replay_id string, slot int, id string, playlist_id string, tier int")
    out = sampling.player_splits(players, size=3)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"population": 3, "test": 2}


def test_regression_metrics_example(spark):
    rows = spark.createDataFrame([("p", y, float(p), p) for y, p in zip([1, 2, 3, 4], [2, 2, 5, 4])],
                                 "playlist_id string, tier int, raw double, predict int")
    r = reports.regression_metrics(rows).first()
    assert (r.mae, r.mse, r.max_error, r.accuracy) == pytest.approx((0.75, 1.25, 2.0, 0.5))
    assert r.rmse == pytest.approx(1.118034, abs=1e-6)
    assert r.r2 == pytest.approx(0.0, abs=1e-12)
    assert r.explained_variance == pytest.approx(0.45)


def test_dedupe_keeps_earliest_and_is_idempotent(spark):
    docs = [replay("a", created="2031-01-03T00:00:00Z", status="pending"),
            replay("a", created="2031-01-02T00:00:00+01:00", status="ok"),
            replay("a", created="2031-01-02T00:00:00+01:00", status="ok"),
            replay("b", created="not a date"), replay("b", created="2031-05-01T00:00:00")]
    kept = dedupe_collection(replays_df(spark, docs))
    got = {r.id: (r.created, r.n_copies) for r in kept.collect()}
    assert got == {"a": ("2031-01-02T00:00:00+01:00", 3), "b": ("2031-05-01T00:00:00", 2)}
    again = dedupe_collection(kept.drop("n_copies"))
    assert sorted(r.id for r in again.collect()) == ["a", "b"]


def test_extract_players_order_and_keys(spark):
    doc = replay("m", blue=[player("x", "1"), player("y", "2")], orange=[player("z", "3", mvp=True)],
                 blue_goals=None)
    rows = extract_players(replays_df(spark, [doc]), stats=["stats_core_goals"]).orderBy("slot").collect()
    assert [(r.slot, r.team, r.id, r.mvp, r.winner) for r in rows] == [
        (0, "blue", "m.sim.1", False, None), (1, "blue", "m.sim.2", False, None),
        (2, "orange", "m.sim.3", True, None)]


def test_empty_side_adds_no_rows(spark):
    doc = replay("m", blue=[player("x", "1")], orange=[])
    doc2 = replay("n")
    doc2["blue"] = None
    rows = extract_players(replays_df(spark, [doc, doc2]), stats=[]).collect()
    assert [(r.replay_id, r.slot) for r in rows] == [("m", 0)]


def test_profile_plans_agree(spark):
    import random

    rng = random.Random(3)
    peers = spark.createDataFrame(
        [("p", t, rng.choice([None, float(rng.randint(0, 9))]), float(rng.random()))
         for t in (1, 2) for _ in range(40)],
        "playlist_id string, tier int, a double, b double")
    probes = spark.createDataFrame(
        [(f"r{i}", i, "p", rng.choice([1, 2, 3]), rng.choice([None, float(rng.randint(0, 9))]),
          float(rng.random())) for i in range(60)],
        "replay_id string, slot int, playlist_id string, tier int, a double, b double")
    fast = percentiles.peer_profile(probes, peers, ["a", "b"])
    slow = percentiles.peer_profile(probes, peers, ["a", "b"], max_broadcast_values=0)
    cols = ["replay_id", "slot", "feature", "value", "n", "pct"]
    a = sorted(tuple(r) for r in fast.select(*cols).collect())
    b = sorted(tuple(r) for r in slow.select(*cols).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5] and x[5] == pytest.approx(y[5])


def test_profile_of_many_peers_is_quick(spark):
    """Time doesn't grow with players times peers: comparing each with each takes minutes here."""
    n = 150_000
    peers = spark.range(n).select(F.lit("p").alias("playlist_id"), F.lit(1).alias("tier"), F.col("id").alias("a"))
    probes = peers.withColumn("replay_id", F.col("a").cast("string")).withColumn("slot", F.lit(0))
    begun = time.monotonic()
    ranks = percentiles.peer_profile(probes, peers, ["a"])
    wrong = F.abs(F.col("pct") - (F.col("value") + 1.5) / (n + 1)) > 1e-12
    assert ranks.agg(F.count("*"), F.count_if(wrong)).first() == (n, 0)
    assert time.monotonic() - begun < 40
