"""One hot key holding most rows: per-player and per-name results stay exact."""

from __future__ import annotations

import random

from builders import player, replay, replays_df

from pyspark.sql import functions as F

from matchlens.operators import reports
from matchlens.operators.collection import dedupe_collection, dedupe_in_place
from matchlens.operators.players import extract_players


def test_hot_player_and_name(spark):
    rng = random.Random(11)
    docs, truth = [], {}
    for i in range(240):
        # Made-up matches: the same star plays in most of them under one name.
        star = player("Star", "1", goals=rng.randint(0, 3), core_mvp=rng.random() < 0.3)
        other = player(f"p{i}", str(100 + i), goals=rng.randint(0, 2))
        blue_goals, orange_goals = rng.randint(0, 4), rng.randint(0, 4)
        date = f"2031-01-{1 + i % 28:02d}T{i % 24:02d}:00:00Z"
        sides = ([star], [other]) if i % 5 else ([other], [other])
        docs.append(replay(f"m{i:03d}", blue=sides[0], orange=sides[1], blue_goals=blue_goals,
                           orange_goals=orange_goals, date=date))
        if i % 5:
            t = truth.setdefault("sim.1", {"n": 0, "wins": 0, "goals": 0, "mvp": 0, "last": None})
            t["n"] += 1
            t["wins"] += int(blue_goals > orange_goals)
            t["goals"] += star["stats"]["core"]["goals"]
            t["mvp"] += int(star["stats"]["core"]["mvp"])
            key = (date, f"m{i:03d}")
            if t["last"] is None or key[0] > t["last"][0] or (key[0] == t["last"][0] and key[1] < t["last"][1]):
                t["last"] = key
    players = extract_players(dedupe_collection(replays_df(spark, docs)).repartition(7))
    row = reports.player_summary(players).where("player_id = 'sim.1'").first()
    t = truth["sim.1"]
    assert (row.n_matches, row.n_wins, row.goals, row.mvp_count) == (t["n"], t["wins"], t["goals"], t["mvp"])
    assert row.names == ["Star"] and row.last_replay_id == t["last"][1]
    latest = reports.latest_replay_per_name(players).where("name = 'Star'").first()
    assert latest.n_matches == t["n"] and latest.replay_id == t["last"][1]


def test_only_repeated_ids_are_grouped(spark):
    docs = [replay(f"m{i % 50}" if i < 60 else f"s{i}", created=f"2031-01-{1 + i % 28:02d}T00:00:00Z", title=f"t{i}")
            for i in range(200)] + [replay(None)]
    stored = replays_df(spark, docs).repartition(5)
    columns = ["id", "title", "created", "blue"]
    want = sorted(dedupe_collection(stored, columns).collect(), key=lambda r: r.id)
    for most in (10, 9):
        got = dedupe_in_place(stored, columns, max_repeated=most)
        assert sorted(got.collect(), key=lambda r: r.id) == want
    single = dedupe_in_place(stored, columns).withColumn("task", F.spark_partition_id()).where("n_copies = 1")
    assert single.select("task").distinct().count() == 5
