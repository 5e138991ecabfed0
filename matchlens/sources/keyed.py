"""Rows that are found by key without reading the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from matchlens.schema import REPLAY
from matchlens.sources.collection import BATCH, ReplayCollection
from matchlens.sources.tables import read_replays

BUCKETS = 256
#: Part of the index that holds the base table; batches count from 0.
BASE = -1


class KeyedTable:
    """A table divided into folders by the hash of its key.

    A lookup reads only the folders that its keys fall into. Rows are added
    in numbered parts; writing a part again replaces it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def write(self, rows: DataFrame, part: int) -> None:
        """Rows without a key can't be looked up and are left out."""
        keyed = rows.where(F.col(self.key).isNotNull()).select("*", self._bucket())
        keyed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/part={part}")

    def read(self) -> DataFrame | None:
        """All rows with their ``part`` and ``bucket``; None if nothing was written yet."""
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def find(self, keys: DataFrame) -> DataFrame | None:
        """Rows whose key is in ``keys``, with the ``part`` each came with; None if nothing was written yet."""
        stored = self.read()
        if stored is None:
            return None
        keys = keys.select(self.key).distinct()
        # At most one number for each folder comes to the driver.
        wanted = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
        return stored.where(F.col("bucket").isin(wanted)).join(keys, self.key, "left_semi").drop("bucket")


class IndexedCollection(ReplayCollection):
    """A replay collection that knows which files hold which ids.

    The index is brought up to date by each append, so looking up or adding
    a few documents reads the folders of their ids instead of every document.
    """

    def __init__(self, spark: SparkSession, base_path: str, folder: str, buckets: int = BUCKETS):
        super().__init__(spark, base_path, folder)
        self.index = KeyedTable(spark, f"{self.folder}/index", "id", buckets)

    def build_index(self) -> None:
        """Index everything stored now; needed once for documents that came before the index."""
        self._add(read_replays(self.spark, self.base_path), BASE)
        stored = self.appended()
        if stored is not None:
            for (batch,) in stored.select(BATCH).distinct().collect():
                self._add(self.appended().where(F.col(BATCH) == batch), batch)

    def _add(self, docs: DataFrame, part: int) -> None:
        self.index.write(docs.select("id", F.col("_metadata.file_path").alias("file")).distinct(), part)

    def append(self, docs: DataFrame, batch: int) -> None:
        super().append(docs, batch)
        self._add(self.appended().where(F.col(BATCH) == batch), batch)

    def ids_among(self, ids: DataFrame, except_batch: int | None = None) -> DataFrame:
        found = self.index.find(ids)
        if found is None:
            return super().ids_among(ids, except_batch)
        return found.where(F.col("part") != except_batch).select("id") if except_batch is not None else found.select("id")

    def find(self, ids: DataFrame) -> DataFrame:
        """Every stored copy of the documents with these ids, read from the files that hold them."""
        found = self.index.find(ids)
        files = [] if found is None else [r.file for r in found.select("file").distinct().collect()]
        if not files:
            return self.spark.createDataFrame([], REPLAY)
        # A file holds many documents, so the ids are looked for again.
        return self.spark.read.schema(REPLAY).parquet(*files).join(ids.select("id").distinct(), "id", "left_semi")
