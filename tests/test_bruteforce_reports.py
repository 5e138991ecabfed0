"""Approximate reports, stale copies and harvest progress against direct computations."""

from __future__ import annotations

import json
import math

from conftest import data_dir
from pyspark.sql import functions as F

from matchlens.plans import feed, players
from matchlens.plans.context import MatchData

FOLDER = "odd"


def test_approx_quantiles_are_observed_and_close(spark):
    m = MatchData(spark, data_dir(FOLDER))
    got = {(r.playlist_id, r.tier): r for r in
           players.approx_tier_stat_quantiles(spark, data_dir(FOLDER)).collect()}
    pdf = m.players.where(F.col("tier").isNotNull()).select(
        "playlist_id", "tier", "stats_core_score", "stats_movement_avg_speed").toPandas()
    for (pl, tier), g in pdf.groupby(["playlist_id", "tier"], dropna=False):
        row = got[(None if isinstance(pl, float) else pl, int(tier))]
        assert row.n == len(g)
        for col, names in [("stats_core_score", ("score_p50", "score_p90")),
                           ("stats_movement_avg_speed", ("speed_p50", "speed_p90"))]:
            values = sorted(v for v in g[col] if not math.isnan(v))
            for q, name in zip((0.5, 0.9), names):
                value = row[name]
                if not values:
                    assert value is None
                    continue
                exact = math.ceil(q * len(values))
                ranks = [i + 1 for i, v in enumerate(values) if v == value]
                assert ranks, (name, value)
                slack = max(1, 0.01 * len(values))
                assert min(abs(r - exact) for r in ranks) <= slack


def test_approx_distinct_within_five_percent(spark):
    m = MatchData(spark, data_dir(FOLDER))
    exact = {(r.playlist_id, r.season): (r.n, r.d) for r in m.players.groupBy(
        "playlist_id", "season").agg(F.count("*").alias("n"),
                                     F.count_distinct("player_id").alias("d")).collect()}
    for r in players.approx_distinct_players(spark, data_dir(FOLDER)).collect():
        n, d = exact[(r.playlist_id, r.season)]
        assert r.n_rows == n
        assert abs(r.distinct_players - d) <= 0.05 * d


def test_stale_copies_brute_force(spark):
    m = MatchData(spark, data_dir(FOLDER))
    kept = {r.id: r for r in m.collection(["title", "visibility", "status"]).collect()}
    want: dict = {}
    for r in m.table("replay_feed").collect():
        if r.status_code != 200 or r.body is None:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        rid = doc.get("id") if isinstance(doc, dict) else None
        if not isinstance(rid, str) or not rid.strip() or rid not in kept:
            continue
        entry = want.setdefault(rid, [0, set(), None])
        entry[0] += 1
        diff = {f for f in ("title", "visibility", "status") if doc.get(f) != kept[rid][f]}
        if diff:
            entry[1] |= diff
            entry[2] = max(entry[2], r.fetched_at) if entry[2] else r.fetched_at
    want = {k: (v[0], sorted(v[1]), v[2]) for k, v in want.items() if v[1]}
    got = {r.id: (r.n_refetches, list(r.changed), r.latest_fetch_at)
           for r in feed.stale_stored_copies(spark, data_dir(FOLDER)).collect()}
    assert got == want


def test_approx_peer_percentiles_job_within_tolerance(spark):
    keys = ["replay_id", "slot"]
    exact = players.peer_percentiles(spark, data_dir(FOLDER))
    approx = players.approx_peer_percentiles(spark, data_dir(FOLDER))
    names = ["pct_goals", "pct_saves", "pct_assists"]
    joined = exact.join(approx.select(*keys, "n_peers", *[F.col(n).alias(f"a_{n}") for n in names])
                        .withColumnRenamed("n_peers", "a_n"), keys, "full")
    rows = joined.collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert r.n_peers == r.a_n
        for n in names:
            assert (r[n] is None) == (r[f"a_{n}"] is None)
            if r[n] is not None:
                assert abs(r[n] - r[f"a_{n}"]) <= 0.01
