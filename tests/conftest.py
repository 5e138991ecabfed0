"""Shared fixtures: one local Spark session and a DuckDB view of the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["replays", "replay_feed", "analysis_requests", "accounts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="matchlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("matchlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(pdf, columns):
    """Comparable form: columns in order, floats rounded, timestamps as UTC text,
    arrays as tuples, rows sorted."""
    import math

    import pandas as pd

    def cell(v):
        if v is None or v is pd.NA or v is pd.NaT:
            return None
        if isinstance(v, bool):
            return v
        if isinstance(v, float):
            if math.isnan(v):
                return None
            return int(v) if v.is_integer() else round(v, 6)
        if isinstance(v, pd.Timestamp):
            return (v.tz_convert("UTC") if v.tzinfo else v).strftime("%Y-%m-%d %H:%M:%S.%f")
        if hasattr(v, "isoformat") and not isinstance(v, str):
            return str(v)
        if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
            return tuple(cell(x) for x in v)
        if hasattr(v, "item"):
            return cell(v.item())
        return v

    rows = [tuple(cell(v) for v in r) for r in pdf[columns].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    pdf = df.select(*columns).toPandas()
    return normalise(pdf, columns)


def duck_rows(con, sql, columns):
    pdf = con.execute(sql).df()
    return normalise(pdf, columns)
