"""Where jobs keep what they write: a workspace under the cluster's shared folder.

Jobs that write tables (splits, models, appended documents, analysed
matches) put them under a workspace folder. It is taken from the session
setting ``spark.matchlens.workspace`` or, failing that, from
``spark.checkpoint.dir``, the shared folder the cluster names for
checkpoints. Only a local-mode session without either setting gets a
fresh temporary folder of its own, which is then also set as its
checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_KEY = "spark.matchlens.workspace"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only in local mode when unset."""
    current = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    path = tempfile.mkdtemp(prefix="matchlens-checkpoint-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables jobs write."""
    explicit = _conf(spark, WORKSPACE_KEY)
    if explicit:
        return explicit.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/") + "/matchlens"
    spark.conf.set(WORKSPACE_KEY, root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, for the outputs of one job run."""
    return f"{workspace(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
