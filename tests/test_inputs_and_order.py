"""Results follow the input as it is now, whatever its layout and the order of its files."""

import os

import pytest
from pyspark.sql import functions as F
from matchlens.operators.percentiles import peer_percentiles, peer_profile
from matchlens.plans import feed, players
from tests.conftest import data_dir

#: Bodies made up for the test, with the reason for which each is rejected.
BODIES = [
    ('{"id":"a"}', None), ('{"id":"a"}\n', None), ('{"id":"a"}\t ', None), ('{"id":"a"}{"id":"b"}', "unparseable"),
    ('{"id":"a"} x}', "unparseable"), ('{"id":"a"', "unparseable"), ('{"id":"a"},{"id":"b"}', "unparseable"),
    ("[1]", "unparseable"), ('{"id":" "}', "no_id"), ('{"id":7}', "no_id"), (" ", "no_body"), (None, "no_body"),
]


def test_both_percentile_plans_agree(spark):
    schema = "replay_id string, slot int, playlist_id string, tier int, stats_core_goals int"
    peers = spark.createDataFrame([("p", i, "duels", 3, i % 4) for i in range(9)] + [("p", 10, None, 3, 1)], schema)
    rows = [("a", 0, "duels", 3, 2), ("a", 1, None, 3, 1), ("a", 2, "absent", 3, 1), ("a", 3, "duels", None, 0), ("a", 4, "duels", 3, None)]
    probes = spark.createDataFrame(rows, schema)
    for ranked in (peer_percentiles, peer_profile):
        plans = [ranked(probes, peers, ["stats_core_goals"], max_broadcast_values=limit) for limit in (0, 1000)]
        found = [sorted(map(str, p.select(plans[0].columns).collect())) for p in plans]
        assert found[0] == found[1]


@pytest.fixture
def copied(spark, tmp_path):
    """The smallest tables, with the feed as a folder whose later fetches come first."""
    source = data_dir("sf0.001")
    for name in ("replays", "accounts", "analysis_requests"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = spark.read.parquet(os.path.join(source, "replay_feed.parquet"))
    rows.repartitionByRange(3, F.desc("fetch_id")).write.parquet(str(tmp_path / "replay_feed.parquet"))
    return str(tmp_path)


def test_replaced_table_and_odd_playlists(spark, copied):
    before = players.playlist_counts(spark, copied).count()
    path = f"{copied}/replays.parquet"
    few = spark.read.parquet(path).where("blue is not null").limit(6).toPandas()
    schema = spark.read.parquet(path).schema
    few["playlist_id"] = ["", "", "12", "12", "007", None]
    few["id"] = [f"new{i}" for i in range(6)]
    spark.createDataFrame(few.to_dict("records"), schema).write.mode("overwrite").parquet(path)
    found = {r.playlist_id for r in players.playlist_counts(spark, copied).collect()}
    assert before and found == {"", "12", "007", None}
