"""Groups of team mates and players' sittings, against plain loops. All matches are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

from builders import player, replay, replays_df
from conftest import spark_rows

from matchlens.operators.groups import winning_groups
from matchlens.schema import REPLAY
from matchlens.streaming.sessions import SessionLog

LISTED = "replay_id string, player_id string, winner boolean, members string"


def _plain_groups(rows):
    sides, own, met = defaultdict(set), defaultdict(dict), defaultdict(dict)
    for match, who, won, _ in rows:
        if None not in (who, won):
            sides[match, won].add(who)
            own[who][match] = own[who].get(match, False) or won
    for (match, won), side in sides.items():
        for group in [*combinations(sorted(side), 2), *combinations(sorted(side), 3)]:
            met[group][match] = met[group].get(match, False) or won
    for group, matches in met.items():
        if len(matches) >= 2:
            apart = [won for who in group for match, won in own[who].items() if match not in matches]
            yield (*group, *[None] * (3 - len(group)), len(matches), sum(matches.values()),
                   sum(matches.values()) / len(matches), sum(apart) / len(apart) if apart else None)


def test_groups_equal_plain_loop(spark, tmp_path):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        # Players may be listed twice, also on both sides, and one is in nearly every match.
        for won in (True, False):
            rows += [(f"m{i}", f"x{rng.randrange(12)}", won, "") for _ in range(rng.randrange(5))]
        rows.append((f"m{i}", "x3", i % 2 == 0, ""))
    rows += [("n", None, True, ""), ("n", "x1", None, ""), ("o", "only", True, ""), ("o", "two", True, ""),
             ("p", "only", False, ""), ("p", "two", False, "")]
    got = winning_groups(spark.createDataFrame(rows, LISTED), str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _plain_groups(rows)))


def test_no_groups(spark, tmp_path):
    assert winning_groups(spark.createDataFrame([], LISTED), str(tmp_path)).count() == 0


def _plain_sessions(docs):
    """Sessions of the copies that count: the first one uploaded of each match."""
    kept = {}
    for d in sorted(docs, key=lambda d: d["created"]):
        kept.setdefault(d["id"], d)
    played = defaultdict(list)
    for d in kept.values():
        for slot, p in enumerate(d["blue"]["players"] + d["orange"]["players"]):
            at = datetime.fromisoformat(d["date"]) if d["date"] != "unknown" else None
            won = (d["blue"]["stats"]["core"]["goals"] > 0) == (slot < len(d["blue"]["players"]))
            if at and p["id"]["id"]:
                played["sim." + p["id"]["id"]].append((at, d["id"], slot, won, p["stats"]["core"]["score"]))
    for who, rows in played.items():
        session = []
        for row in sorted(rows):
            if session and row[0] - session[-1][0] > timedelta(minutes=60):
                yield who, session
                session = []
            session.append(row)
        yield who, session


def test_sessions_do_not_depend_on_arrival(spark, tmp_path):
    rng = random.Random(6)
    start = datetime.fromisoformat("2031-01-01T00:00:00+00:00")
    docs = []
    for i in range(120):
        who = [player(pid=rng.choice(["a", "b", "c", "d", None]), score=rng.choice([None, i])) for _ in range(4)]
        # Whole half hours, so that pauses of exactly an hour occur.
        date = (start + timedelta(minutes=30 * rng.randrange(600))).isoformat() if i % 40 else "unknown"
        docs.append(replay(f"m{i}", blue=who[:2], orange=who[2:], blue_goals=i % 2, date=date))
    repeated = [dict(d) for d in docs[:20]]
    earlier = [replay(d["id"], blue=[player(pid="e", score=1)], created="2031-01-01T00:00:00Z") for d in docs[20:30]]
    later = [replay(d["id"], blue=[player(pid="f", score=1)], created="2031-01-03T00:00:00Z") for d in docs[30:40]]
    docs += repeated + earlier + later
    want = sorted(
        (who, s[0][0], s[-1][0], len({r[1] for r in s}), len({r[1] for r in s if r[3]}), [r[4] for r in s])
        for who, s in _plain_sessions(docs)
    )
    for order in range(2):
        rng.shuffle(docs)
        landing, log = str(tmp_path / f"in{order}"), SessionLog(spark, str(tmp_path / f"log{order}"), buckets=4)
        assert log.sessions().count() == 0
        for part in range(3):  # stopped and started again between deliveries
            replays_df(spark, docs[part::3]).coalesce(1).write.mode("append").parquet(landing)
            log.run(spark.readStream.schema(REPLAY).parquet(landing), f"{log.out}/checkpoint")
        rows = [tuple(r) for r in log.sessions().collect()]
        got = sorted((r[0], *(t.astimezone(start.tzinfo) for t in r[1:3]), *r[3:]) for r in rows)
        assert got == want
        some = spark.createDataFrame([("sim.a",), ("sim.nobody",)], "player_id string")
        assert spark_rows(log.sessions(some)) == spark_rows(log.sessions().where("player_id = 'sim.a'"))
        # A batch repeated after a stop changes nothing.
        last = spark.read.parquet(f"{log.copies.path}/part=2").drop("bucket")
        log.process(spark.createDataFrame(last.collect(), last.schema), 2)
        assert len(log.sessions().collect()) == len(want)
