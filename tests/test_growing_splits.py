"""Splits that follow a growing table equal those cut from all rows, and old rows are not sorted again."""

from __future__ import annotations

import random

import pytest
from test_plans import plan_of

from matchlens.operators.sampling import player_splits
from matchlens.sources.growing import GrowingSplits


@pytest.mark.parametrize("size", [0, 7, 60])
def test_equal_splits_of_everything(spark, tmp_path, size):
    rng = random.Random(size)
    columns = "replay_id string, slot int, id string, playlist_id string, tier int, score int"
    parts, growing = [], GrowingSplits(spark, str(tmp_path), size)
    for part in range(3):
        # Later parts bring new tiers, which make the quota smaller.
        rows = [
            (f"m{part}-{i}", i % 4, rng.choice([None, f"p{i}", "same"]), rng.choice(["a", "a", "b", None]),
             rng.choice([None, *range(2 + 2 * part)]), i)
            for i in range(150)
        ]
        parts += rows
        growing.add(spark.createDataFrame(rows, columns), part)
        if part == 1:
            growing.add(spark.createDataFrame(rows, columns), part)
        want = player_splits(spark.createDataFrame(parts, columns), size)
        got = growing.splits(part)
        assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
    assert "SortMergeJoin" not in plan_of(got)


def test_labelling_moves_only_keys(spark):
    rows = spark.range(1000).selectExpr("string(id) replay_id", "0 slot", "string(id) id", "'a' playlist_id",
                                        "int(id % 5) tier", "id * 2 stats_core_score")
    plan = plan_of(player_splits(rows, 50))
    shuffled = [block for block in plan.split("\n\n") if ") Exchange" in block]
    assert shuffled and not any("stats_core_score" in block for block in shuffled)
