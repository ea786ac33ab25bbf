"""Session helpers: building a local session, and finding shared folders for
stores, checkpoints and saved models.

Jobs that write (history stores, streaming checkpoints, saved models) take
their folders as arguments. When a job needs a scratch folder of its own, it
takes a fresh sub-folder of the checkpoint directory the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors. Only a local
session without that setting falls back to a new temporary folder, since
there the driver and executors share one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_local_session(cores: int = 8, app: str = "tickwise", extra: dict | None = None) -> SparkSession:
    """A local session configured the way the jobs expect: UTC, adaptive
    execution with skew handling, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). A
    local session without one gets a new temporary folder, which is then set
    as its context's checkpoint dir (the setting itself is fixed once the
    session runs); a cluster session without one is an error, because
    a machine-local folder would not be visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tickwise-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one
    job. The path is not created; writers create it."""
    return os.path.join(checkpoint_root(spark), "tickwise", f"{purpose}-{uuid.uuid4().hex[:12]}")


def checkpoint_root_set(spark: SparkSession) -> bool:
    """Whether the session already names a checkpoint folder."""
    if spark.conf.get(CHECKPOINT_CONF, None):
        return True
    return spark.sparkContext.getCheckpointDir() is not None


def checkpointed(df: DataFrame, purpose: str = "checkpoint") -> DataFrame:
    """``df`` written as Parquet to a fresh folder under the session's
    checkpoint folder and read back: a reliable copy that cuts the lineage,
    so later branches and retries read it instead of recomputing it. Unlike
    ``Dataset.checkpoint``, which computes its input once to materialise it
    and again to write it, this computes the input once.
    The shuffle files behind the copy are removed with the write, since nothing
    reads them again."""
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    kept = spark.conf.get(CLEANUP_CONF, "false")
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, kept)
    return spark.read.parquet(path)


def write_reports(spark: SparkSession, folder: str | None, **frames: DataFrame) -> str:
    """Write what a job set aside or counted, each frame as Parquet under its
    name in ``folder``, by default a fresh one in the checkpoint folder. An
    earlier run's report of that name is replaced. Returns the folder."""
    folder = folder or scratch_dir(spark, "reports")
    for name, frame in frames.items():
        frame.write.mode("overwrite").parquet(os.path.join(folder, name))
    return folder
