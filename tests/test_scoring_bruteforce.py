"""The stand-in scoring chain against a direct pandas computation on the same rows."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from conftest import data_dir

from matchlens.plans.context import MatchData
from matchlens.plans.scoring import standin_analysis
from matchlens.schema import CONTEXT_FEATURES, RANKED_PLAYLISTS, STAT_COLUMNS


def _isnull(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA


def _pct(peers, v):
    vals = [p for p in peers if not _isnull(p)]
    lt = sum(1 for p in vals if p < v)
    eq = sum(1 for p in vals if p == v)
    return (lt + (eq + 2) / 2) / (len(vals) + 1)


def brute_force(players: pd.DataFrame, population: pd.DataFrame) -> dict:
    rows = players[players.playlist_id.isin(RANKED_PLAYLISTS)]
    features = {}
    for pl, g in rows.groupby("playlist_id"):
        kept = [c for c in STAT_COLUMNS if g[c].isna().mean() <= 0.02]
        features[pl] = CONTEXT_FEATURES + kept
    out = {}
    scored = []
    for r in rows.itertuples(index=False):
        d = r._asdict()
        n_missing = sum(1 for f in features[d["playlist_id"]] if _isnull(d[f]))
        ok = not _isnull(d["stats_movement_avg_speed"]) and n_missing <= 3
        if not ok:
            out[(d["replay_id"], d["slot"])] = (False, None, None)
            continue
        raw = min(max((d["stats_movement_avg_speed"] - 1220) / 20, 1.0), 22.0)
        predict = int(round(raw))  # Python rounds half to even
        tags = []
        if d["stats_core_mvp"] is True:
            tags.append("MVP")
        if d["winner"] is True:
            tags.append("Winner")
        tier = d["tier"]
        if not _isnull(tier) and predict - tier > 5:
            tags.append("Smurf ?")
        if not _isnull(tier):
            cohort = population[(population.playlist_id == d["playlist_id"])
                                & (population.tier == tier)]
            for name, col in [("Striker", "stats_core_goals"), ("Goalkeaper", "stats_core_saves"),
                              ("Playmaker", "stats_core_assists")]:
                if not _isnull(d[col]) and _pct(list(cohort[col]), d[col]) > 0.85:
                    tags.append(name)
        scored.append(d | {"predict": predict})
        out[(d["replay_id"], d["slot"])] = (True, predict, tags)
    by_match: dict = {}
    for d in scored:
        by_match.setdefault(d["replay_id"], []).append(d)
    result = {}
    for rid, ds in by_match.items():
        def key(d):
            score = d["stats_core_score"]
            return (-d["predict"], 0 if not _isnull(score) else 1,
                    -(score if not _isnull(score) else 0), d["slot"])

        best = sorted(ds, key=key)[0]
        mean = sum(d["predict"] for d in ds) / len(ds)
        tier = round(mean)
        for d in ds:
            ok, predict, tags = out[(rid, d["slot"])]
            is_best = d is best
            result[(rid, d["slot"])] = (True, predict, tags + (["Analyzer MVP"] if is_best else []),
                                        is_best, tier)
    for k, v in out.items():
        if not v[0]:
            result[k] = (False, None, None, False, result.get(k, (0, 0, 0, 0, None))[4])
    return result


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_standin_scoring_matches_brute_force(spark, folder):
    m = MatchData(spark, data_dir(folder))
    got = {
        (r.replay_id, r.slot): (r.scorable, r.predict, None if r.tags is None else list(r.tags),
                                r.is_best, r.match_tier)
        for r in standin_analysis(m).select(
            "replay_id", "slot", "scorable", "predict", "tags", "is_best", "match_tier").collect()
    }
    want = brute_force(m.players.toPandas(), m.population.toPandas())
    assert set(got) == set(want)
    for key, (scorable, predict, tags, is_best, match_tier) in want.items():
        g = got[key]
        assert g[:4] == (scorable, predict, tags, is_best), key
        if scorable:
            assert g[4] == match_tier, key
