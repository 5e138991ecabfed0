"""Looking up a few ids, or adding a few documents, reads only the folders and files concerned."""

from __future__ import annotations

import re

from builders import replay, replays_df

from matchlens.sources.collection import append_new_replays
from matchlens.sources.keyed import IndexedCollection


def _ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_lookup_and_append(spark, tmp_path):
    stored = replays_df(spark, [replay(f"m{i}") for i in range(400)])
    stored.repartition(8).write.parquet(f"{tmp_path}/base")
    collection = IndexedCollection(spark, f"{tmp_path}/base", f"{tmp_path}/grown", 64)
    collection.build_index()
    ids = spark.createDataFrame([("m7",), ("m9",), ("none",), (None,)], "id string")
    assert _ids(collection.find(ids)) == ["m7", "m9"]
    assert len(collection.find(ids).inputFiles()) <= 2

    found = collection.index.find(ids)
    plan = found._jdf.queryExecution().executedPlan().toString()
    (filters,) = re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)
    assert "bucket" in filters

    new = replays_df(spark, [replay("m7", title="again"), replay("x1"), replay("x1", title="twice")])
    assert _ids(append_new_replays(new, collection, 0)) == ["x1"]
    assert _ids(append_new_replays(new, collection, 0)) == ["x1"]
    assert _ids(append_new_replays(new, collection, 1)) == []
    assert _ids(collection.find(spark.createDataFrame([("x1",)], "id string"))) == ["x1"]
    assert _ids(collection.ids()) == _ids(stored.select("id").union(spark.createDataFrame([("x1",)], "id string")))
