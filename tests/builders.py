"""Small hand-made match documents for rule tests.

All names, ids and numbers here are made up for the tests.
"""

from __future__ import annotations

from matchlens.schema import REPLAY


def player(name="p", pid="1", platform="sim", goals=0, saves=0, assists=0, score=0,
           core_mvp=False, mvp=None, avg_speed=1300.0, start=0.0, end=300.0, **extra):
    stats = {
        "core": {"goals": goals, "saves": saves, "assists": assists, "score": score,
                 "mvp": core_mvp, "shots": 0, "shots_against": 0, "goals_against": 0,
                 "shooting_percentage": 0.0},
        "movement": {"avg_speed": avg_speed},
        "boost": {}, "positioning": {}, "demo": {"inflicted": 0, "taken": 0},
    }
    for key, value in extra.items():
        group, leaf = key.split("__")
        stats[group][leaf] = value
    return {"name": name, "id": {"platform": platform, "id": pid}, "mvp": mvp,
            "start_time": start, "end_time": end, "stats": stats}


def replay(rid, playlist="ranked-doubles", tier=5, blue=(), orange=(), blue_goals=1,
           orange_goals=0, date="2031-01-01T00:00:00Z", created="2031-01-02T00:00:00Z",
           status="ok", visibility="public", title="t", season=14, max_tier=None):
    def team(players, goals):
        return {"color": "x", "players": list(players),
                "stats": {"core": {"goals": goals}}}

    rank = None if tier is None else {"id": "r", "tier": tier, "division": 1, "name": "r"}
    top = None if tier is None else {"id": "r", "tier": max_tier or tier, "division": 1,
                                     "name": "r"}
    return {"id": rid, "playlist_id": playlist, "min_rank": rank, "max_rank": top,
            "blue": team(blue, blue_goals), "orange": team(orange, orange_goals),
            "date": date, "created": created, "status": status, "visibility": visibility,
            "title": title, "season": season, "season_type": "free2play", "duration": 300,
            "overtime": False}


def replays_df(spark, docs):
    return spark.createDataFrame(docs, REPLAY)
