"""Sinks and small lookups: split tables round trip, id lookups, playlist filter, exclusion."""

from __future__ import annotations

import tempfile

from conftest import data_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.operators.catalog import for_playlist, replays_by_id
from matchlens.operators.players import with_winner
from matchlens.operators.sampling import exclude_ids
from matchlens.plans.context import MatchData
from matchlens.sources.tables import read_players, write_splits

FOLDER = "sf0.001"


def test_split_tables_round_trip_as_csv_and_parquet(spark):
    m = MatchData(spark, data_dir(FOLDER))
    cols = ["replay_id", "slot", "id", "playlist_id", "tier", "stats_core_goals",
            "stats_movement_avg_speed", "mvp", "split"]
    rows = m.player_splits.select(*cols)
    for fmt in ("csv", "parquet"):
        path = tempfile.mkdtemp(prefix="run-splits-") + "/players"
        write_splits(rows, path, fmt)
        schema = T.StructType([f for f in rows.schema.fields if f.name != "split"])
        back = read_players(spark, path, schema, fmt).select(*cols)
        assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_lookups_and_exclusion(spark):
    m = MatchData(spark, data_dir(FOLDER))
    kept = m.collection(["playlist_id"])
    ids = [r.id for r in kept.limit(3).collect()]
    assert sorted(r.id for r in replays_by_id(kept, ids).collect()) == sorted(ids)
    as_frame = spark.createDataFrame([(i,) for i in ids + ids], "id string")
    assert replays_by_id(kept, as_frame).count() == 3
    duels = for_playlist(kept, "ranked-duels")
    assert duels.where(F.col("playlist_id") != "ranked-duels").count() == 0
    assert exclude_ids(kept, as_frame).count() == kept.count() - 3


def test_with_winner_adds_one_column(spark):
    m = MatchData(spark, data_dir(FOLDER))
    docs = m.replays
    out = with_winner(docs)
    assert out.columns == docs.columns + ["winner"]
    assert out.where(~F.col("winner").isin("blue", "orange")).count() == 0
