"""Answers from daily summaries lie within the allowed error of the exact ones."""

from __future__ import annotations

import bisect
import datetime
import math
import random
from collections import defaultdict

from conftest import data_dir

from matchlens.operators.sampling import player_splits
from matchlens.plans.context import MatchData
from matchlens.plans.refresh import extend_player_splits
from matchlens.sources.collection import ReplayCollection
from matchlens.sources.history import RankHistory

DAY0 = datetime.date(2031, 1, 1)
COLUMNS = "playlist_id string, tier int, date string, stats_core_score int, stats_movement_avg_speed double"


def _close(value, values, q):
    values = sorted(v for v in values if v is not None and v == v)
    if not values:
        return value is None
    want, slack = math.ceil(q * len(values)), max(1, 0.01 * len(values))
    first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
    return first <= last and first - slack <= want <= last + slack


def _rows(rng, n, days):
    out = []
    for _ in range(n):
        day = DAY0 + datetime.timedelta(days=rng.choice(days))
        date = rng.choice([f"{day}T23:30:00Z", f"{day}T10:00:00", f"{day + datetime.timedelta(days=1)}T01:00:00+09:00"])
        speed = rng.choice([rng.gauss(1400, 200)] * 9 + [None, float("nan")])
        out.append((rng.choice("aab"), rng.randint(1, 2), date, rng.randint(0, 900), speed, day))
    return out


def test_any_range_of_days(spark, tmp_path):
    rng = random.Random(4)
    history = RankHistory(spark, str(tmp_path))
    rows = _rows(rng, 30_000, range(3)) + _rows(rng, 3000, range(0, 200, 3)) + [("c", 1, f"{DAY0}T00:00:00Z", None, None, DAY0)]
    late = _rows(rng, 500, range(1, 60))
    bad = [(None, 1, f"{DAY0}", 1, 1.0), ("a", None, f"{DAY0}", 1, 1.0), ("a", 1, "unknown", 1, 1.0), ("a", 1, None, 1, 1.0)]
    history.add(spark.createDataFrame([r[:5] for r in rows] + bad, COLUMNS), 0)
    history.add(spark.createDataFrame([r[:5] for r in late], COLUMNS), 1)
    history.add(spark.createDataFrame([r[:5] for r in late], COLUMNS), 1)
    groups = defaultdict(list)
    for playlist, tier, _, score, speed, day in rows + late:
        groups[playlist, tier].append((day, score, speed))

    def check(r, held):
        assert r.n == len(held)
        for name, i in (("score", 1), ("speed", 2)):
            for end, q in (("p50", 0.5), ("p90", 0.9)):
                assert _close(r[f"{name}_{end}"], [h[i] for h in held], q), r

    found = history.trailing().collect()
    assert {(r.playlist_id, r.tier, r.day) for r in found} == {(*g, h[0]) for g, held in groups.items() for h in held}
    for r in found:
        check(r, [h for h in groups[r.playlist_id, r.tier] if 0 <= (r.day - h[0]).days < 28])
    first, last = DAY0 + datetime.timedelta(days=5), DAY0 + datetime.timedelta(days=90)
    for r in history.between(first, last).collect():
        check(r, [h for h in groups[r.playlist_id, r.tier] if first <= h[0] <= last])


def test_extended_splits_equal_those_of_the_grown_collection(spark):
    got = extend_player_splits(spark, data_dir("odd"))
    (folder,) = {f.split("/splits/")[0] for f in got.inputFiles()}
    stored = MatchData(spark, data_dir("odd"))
    grown = MatchData(spark, data_dir("odd"), grown=ReplayCollection(spark, stored.path("replays"), folder))
    want = player_splits(grown.unnest_players(stats=[])).select(got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
