"""Ratings equal those of a plain loop, and recover the order of players of known strength."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from matchlens.operators.strength import player_strength

COLUMNS = "replay_id string, slot int, playlist_id string, player_id string, team string, winner boolean, rating int"


def _plain(rows):
    """The most likely ratings of each playlist, by Newton's method on a full matrix."""
    matches = defaultdict(lambda: defaultdict(list))
    for replay, _, playlist, player, _, won, _ in rows:
        if None not in (playlist, player, won):
            matches[playlist, replay][won].append(player)
    out = {}
    for playlist in {p for p, _ in matches}:
        played = [m for (p, _), m in matches.items() if p == playlist and len(m) == 2]
        names = sorted({x for m in played for side in m.values() for x in side})
        lead = np.zeros((len(played), len(names)))
        for i, m in enumerate(played):
            for won, side in m.items():
                for x in side:
                    lead[i, names.index(x)] += (1 if won else -1) / len(side)
        r = np.full(len(names), 1500.0)
        k = np.log(10) / 400
        for _ in range(50):
            miss = 1 / (1 + np.exp(k * (lead @ r)))
            slope = k * lead.T @ miss - (r - 1500) / 200**2
            r = r + np.linalg.solve(k * k * (lead.T * (miss * (1 - miss))) @ lead + np.eye(len(names)) / 200**2, slope)
        for i, x in enumerate(names):
            own = [m for m in played if x in m[True] + m[False]]
            out[x, playlist] = (len(own), sum(x in m[True] for m in own), r[i])
    return out


def _rows(rng, n):
    """Made-up matches between players whose true strength is their number; one of them plays a third of all."""
    rows = []
    for i in range(n):
        players = rng.sample(range(24), rng.choice([2, 4, 5, 6]))
        if i % 3 == 0 and 7 not in players:
            players[0] = 7
        half = len(players) // 2
        sides = players[:half], players[half:]
        gap = 60 * (sum(sides[0]) / len(sides[0]) - sum(sides[1]) / len(sides[1]))
        blue = rng.random() < 1 / (1 + 10 ** (-gap / 400))
        for team, side, won in (("blue", sides[0], blue), ("orange", sides[1], not blue)):
            rows += [(f"m{i}", s, "pq"[i % 5 == 0], f"x{p}", team, won, 0) for s, p in enumerate(side)]
    return rows


def test_equals_plain_loop(spark, tmp_path):
    rng = random.Random(3)
    rows = _rows(rng, 1500)
    rows += [  # someone listed twice, on both sides, without an id, without an opponent, and in a match without result
        ("a", 0, "p", "x1", "blue", True, 0), ("a", 1, "p", "x1", "blue", True, 0), ("a", 2, "p", "x2", "orange", False, 0),
        ("b", 0, "p", "x3", "blue", True, 0), ("b", 1, "p", "x3", "orange", False, 0), ("b", 2, "p", None, "orange", False, 0),
        ("c", 0, "p", "alone", "blue", True, 0), ("c", 1, "p", None, "orange", False, 0),
        ("d", 0, "p", "x1", "blue", None, 0), ("d", 1, "p", "x2", "orange", None, 0), ("e", 0, None, "x1", "blue", True, 0),
    ]
    got = {(r.player_id, r.playlist_id): r for r in player_strength(spark.createDataFrame(rows, COLUMNS), str(tmp_path)).collect()}
    want = _plain(rows)
    assert set(got) == set(want)
    for key, (n_matches, n_wins, rating) in want.items():
        assert (got[key].n_matches, got[key].n_wins) == (n_matches, n_wins)
        assert got[key].rating == pytest.approx(rating, abs=0.5)
    ranked = sorted((r.rating, int(r.player_id[1:])) for (_, playlist), r in got.items() if playlist == "p")
    order = [number for _, number in ranked]
    assert np.corrcoef(order, range(24))[0, 1] > 0.95


def test_empty(spark, tmp_path):
    assert player_strength(spark.createDataFrame([], COLUMNS), str(tmp_path)).count() == 0


def test_rounds_go_by_numbers(spark, tmp_path):
    """Long ids of players and matches are looked up once and not moved in every round."""
    rows = spark.createDataFrame(_rows(random.Random(5), 60), COLUMNS)
    assert player_strength(rows, str(tmp_path)).count() > 0
    texts = [c for c, kind in spark.read.parquet(f"{tmp_path}/round=1").dtypes if kind == "string"]
    assert texts == ["playlist_id"]
