"""Session-level settings the jobs rely on: the shared storage location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for tables, checkpoints and stream state.

    The cluster names it in ``spark.checkpoint.dir``. A local session without
    that setting (a test or a laptop run) gets a fresh folder of its own, which
    is then also set as the session's checkpoint folder. A cluster session
    without the setting is an error: a machine-local folder would not survive
    the loss of the machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if context.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="starhouse-")
        context.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder on shared storage"
    )


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/starhouse/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised once in the shared checkpoint folder, with its
    lineage cut there.

    The rows are cached while the checkpoint is written, so the plan runs once
    (a plain eager checkpoint computes it twice: once to count, once to
    write). A lost executor later re-reads the checkpoint files instead of
    recomputing the plan.
    """
    shared_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
