"""Nested analysis: players back in slot order per side, empty sides, untouched documents."""

from __future__ import annotations

import json
import os
import tempfile

from builders import player, replay, replays_df
from conftest import data_dir
from pyspark.sql import functions as F

from matchlens.operators.nesting import analysed_documents, nest_analysis, scoreboard
from matchlens.plans.context import MatchData
from matchlens.plans.scoring import standin_analysis
from matchlens.sources.tables import write_json_documents


def test_nested_players_follow_flat_rows(spark):
    m = MatchData(spark, data_dir("sf0.001"))
    analysed = standin_analysis(m)
    matches = m.collection().where(F.col("playlist_id").isin("ranked-duels", "ranked-doubles",
                                                             "ranked-standard"))
    nested = {r.id: r for r in nest_analysis(matches, analysed).collect()}
    flat = analysed.select("replay_id", "slot", "team", "id", "predict", "is_best").collect()
    by_match: dict = {}
    for r in flat:
        by_match.setdefault(r.replay_id, []).append(r)
    assert set(by_match) <= set(nested)
    for rid, rows in by_match.items():
        rows.sort(key=lambda r: r.slot)
        doc = nested[rid]
        for side in ("blue", "orange"):
            want = [(r.id, r.predict, r.is_best) for r in rows if r.team == side]
            got = [(p.id, p.predict.tier, p.predict.mvp) for p in doc[f"{side}_players"]]
            assert got == want
        assert sum(p.predict.mvp for p in doc.blue_players + doc.orange_players) <= 1


def test_empty_side_and_document_round_trip(spark):
    # Made-up matches: one with an empty orange side.
    docs = replays_df(spark, [
        replay("m1", blue=[player("a", "1", goals=3, core_mvp=True)], orange=[]),
        replay("m2", blue=[player("b", "2")], orange=[player("c", "3")], blue_goals=0,
               orange_goals=2),
    ])
    from matchlens.operators.players import extract_players
    from matchlens.operators.scoring import analyse, standin_predict

    players = extract_players(docs)
    features = {"ranked-doubles": ["duration", "start_time", "end_time", "mvp", "winner"]}
    analysed = analyse(standin_predict(players, features), players.where(F.lit(False)))
    nested = {r.id: r for r in nest_analysis(docs, analysed).collect()}
    assert nested["m1"].orange_players == [] and len(nested["m1"].blue_players) == 1
    assert nested["m2"].winner == "orange"
    out = tempfile.mkdtemp(prefix="run-docs-") + "/docs"
    write_json_documents(analysed_documents(docs, nest_analysis(docs, analysed)), out)
    lines = [json.loads(line) for f in sorted(os.listdir(out)) if f.endswith(".json")
             for line in open(os.path.join(out, f))]
    by_id = {d["id"]: d for d in lines}
    first = by_id["m1"]["blue"]["players"][0]
    assert first["name"] == "a" and first["id"] == {"platform": "sim", "id": "1"}
    assert first["predict"]["mvp"] is True and first["key"] == "m1.sim.1"
    assert [t["name"] for t in first["predict"]["tags"]][:2] == ["MVP", "Winner"]
    assert by_id["m1"]["winner"] == "blue" and "tier" in by_id["m1"]["predict"]


def test_scoreboard_tag_text(spark):
    rows = spark.createDataFrame(
        [("m", 0, "blue", "a", True, 3, ["MVP", "Winner"], 3, 2),
         ("m", 1, "blue", "b", True, 23, [], 3, 2),
         ("m", 2, "orange", "c", False, None, None, 3, 2)],
        "replay_id string, slot int, team string, name string, scorable boolean, predict int, "
        "tags array<string>, match_tier int, tier int")
    got = [tuple(r) for r in scoreboard(rows).orderBy("slot").collect()]
    assert got == [("m", 0, "blue", "a", "bronze-3", "MVP, Winner", "bronze-3", "bronze-2"),
                   ("m", 1, "blue", "b", None, "", "bronze-3", "bronze-2"),
                   ("m", 2, "orange", "c", None, None, "bronze-3", "bronze-2")]


def test_documents_can_be_compressed(spark):
    docs = replays_df(spark, [replay(f"m{i}", blue=[player("a")]) for i in range(50)]).coalesce(1)
    folder = tempfile.mkdtemp(prefix="run-docs-")
    write_json_documents(docs, f"{folder}/plain")
    write_json_documents(docs, f"{folder}/small", "gzip")
    sizes = [sum(os.path.getsize(f"{folder}/{kind}/{f}") for f in os.listdir(f"{folder}/{kind}") if f.startswith("part"))
             for kind in ("plain", "small")]
    assert sizes[1] < sizes[0] / 5
    plain, small = (sorted(r.value for r in spark.read.text(f"{folder}/{kind}").collect()) for kind in ("plain", "small"))
    assert plain == small and len(plain) == 50
