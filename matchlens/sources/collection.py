"""The replay collection as an append-only table: a base table plus appended parts.

The base is the stored collection as given (never rewritten); documents
collected later are written under the collection's own folder, one part per
batch. Writing a batch replaces that batch's part, so a batch processed
again after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from matchlens.schema import REPLAY
from matchlens.sources.tables import read_replays

BATCH = "batch"


class ReplayCollection:
    def __init__(self, spark: SparkSession, base_path: str, folder: str):
        self.spark = spark
        self.base_path = base_path
        self.folder = folder.rstrip("/")

    @property
    def appended_path(self) -> str:
        return f"{self.folder}/appended"

    def appended(self, except_batch: int | None = None) -> DataFrame | None:
        """Appended documents (with their ``batch``), or None when nothing was appended."""
        try:
            schema = T.StructType([*REPLAY.fields, T.StructField(BATCH, T.LongType())])
            df = self.spark.read.schema(schema).parquet(self.appended_path)
        except AnalysisException:
            return None
        if except_batch is not None:
            df = df.where(F.col(BATCH) != except_batch)
        return df

    def read(self, except_batch: int | None = None) -> DataFrame:
        """Every stored document: the base and all appended parts."""
        base = read_replays(self.spark, self.base_path)
        extra = self.appended(except_batch)
        if extra is None:
            return base
        return base.unionByName(extra.drop(BATCH))

    def ids(self, except_batch: int | None = None) -> DataFrame:
        return self.read(except_batch).select("id").where(F.col("id").isNotNull())

    def ids_among(self, ids: DataFrame, except_batch: int | None = None) -> DataFrame:
        """Those of ``ids`` that are stored."""
        return self.ids(except_batch).join(ids.select("id").distinct(), "id", "left_semi")

    def append(self, docs: DataFrame, batch: int) -> None:
        """Write one batch's documents as its own part, replacing an earlier attempt."""
        cols = [F.col(f.name) for f in REPLAY.fields]
        (docs.select(*cols).write.mode("overwrite")
         .parquet(f"{self.appended_path}/{BATCH}={batch}"))


def append_new_replays(incoming: DataFrame, collection: ReplayCollection, batch: int) -> DataFrame:
    """Append parsed documents whose id is not yet stored, one per id (the first by ``created``,
    then the whole document's hash); the stored copy always wins. Returns what was appended.

    Written as the collection part ``batch``: running the same batch again replaces its own
    part and, since the ids are then stored, a new batch with the same documents adds nothing.
    """
    from matchlens.operators.collection import dedupe_collection

    cols = [f.name for f in REPLAY.fields]
    fresh = incoming.where(F.col("id").isNotNull())
    seen = collection.ids_among(fresh, except_batch=batch)
    new = dedupe_collection(fresh.select(*cols).join(seen.distinct(), "id", "left_anti"), cols)
    collection.append(new, batch)
    return collection.appended().where(F.col(BATCH) == batch).drop(BATCH)
