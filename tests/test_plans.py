"""Physical plans keep their shape: pruned scans, no Python evaluation, limited windows."""

from __future__ import annotations

import contextlib
import io
import shutil
import tempfile

from conftest import data_dir

from matchlens.operators import catalog, sampling
from matchlens.plans import collection, players, requests, scoring
from matchlens.plans.context import MatchData
from matchlens.sources.tables import read_replays

FOLDER = "sf0.001"


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans(df) -> list[str]:
    return [line for line in plan_of(df).splitlines() if line.startswith("ReadSchema")]


def test_winner_reads_only_goal_leaves(spark):
    df = collection.match_winner(spark, data_dir(FOLDER))
    read = " ".join(scans(df))
    assert "goals" in read and "players" not in read and "boost" not in read


def test_player_jobs_read_only_needed_columns(spark):
    df = players.tier_stat_profile(spark, data_dir(FOLDER))
    read = " ".join(scans(df))
    assert "stats_core_goals" in read and "stats_positioning" not in read


def test_jobs_without_statistics_write_no_player_table(spark, tmp_path):
    shutil.copytree(data_dir("odd"), tmp_path / "tables")
    folder = str(tmp_path / "tables")
    for job in (players.playlist_counts, requests.latest_replay_by_account):
        read = " ".join(scans(job(spark, folder)))
        assert "blue:struct" in read and "boost" not in read


def test_no_python_evaluation(spark):
    for df in [players.peer_percentiles(spark, data_dir(FOLDER)),
               scoring.rule_tags(spark, data_dir(FOLDER)),
               players.approx_peer_percentiles(spark, data_dir(FOLDER))]:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "PythonUDF" not in plan


def test_stratified_cuts_limit_before_the_shuffle(spark):
    m = MatchData(spark, data_dir(FOLDER))
    for df in [sampling.player_splits(m.players),
               catalog.cap_per_cell(m.collection(["season", "season_type", "playlist_id",
                                                  "min_rank", "date"]))]:
        assert "WindowGroupLimit" in plan_of(df)


def test_json_documents_round_trip(spark):
    docs = read_replays(spark, f"{data_dir(FOLDER)}/replays.parquet")
    path = tempfile.mkdtemp(prefix="run-json-") + "/docs"
    docs.write.json(path)
    back = read_replays(spark, path, fmt="json")
    assert back.schema == docs.schema
    assert docs.exceptAll(back).count() == 0 and back.exceptAll(docs).count() == 0
