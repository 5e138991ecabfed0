"""Readers and writers for the match tables.

Every reader takes a path. Replays are read with the explicit document
schema, so a narrower or differently typed file still yields the same
columns (absent fields are null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.schema import REPLAY


def read_replays(
    spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """All stored match documents. ``fmt`` is ``parquet`` or ``json``: one document per line,
    or with ``multi_line`` one (pretty-printed) document per file."""
    reader = spark.read.schema(REPLAY)
    if fmt == "json":
        return reader.option("multiLine", multi_line).json(path)
    return reader.format(fmt).load(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def write_splits(players: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write player rows partitioned by their ``split`` column, so each split prunes on read."""
    writer = players.write.mode("overwrite").partitionBy("split")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def read_players(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """A flat player table written by ``write_splits``; CSV needs ``schema``."""
    if fmt == "csv":
        return spark.read.option("header", True).schema(schema).csv(path)
    return spark.read.format(fmt).load(path)


def write_json_documents(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write rows as JSON documents, one per line; null fields are left out. Full documents of
    many matches take about a tenth of the space with ``compression`` "gzip"."""
    df.write.mode("overwrite").option("compression", compression).json(path)


def write_analysis(analysed: DataFrame, path: str) -> None:
    """Write analysed match documents as JSON, one document per line."""
    write_json_documents(analysed, path)


def written(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage behind it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
