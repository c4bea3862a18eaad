"""Session settings and shared folders.

Every job assumes a UTC session: times in the data are UTC instants and text renderings of
them must not depend on the machine's zone.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Whether a query's shuffle files are removed when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app: str = "larkspur", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; all time arithmetic in the jobs is in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, stream state and job outputs.

    It is read from ``spark.checkpoint.dir``. Only a local session without that setting gets
    a fresh folder of its own; on a cluster the setting is required, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that keep state")
    root = tempfile.mkdtemp(prefix="larkspur-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root, unique to this run."""
    root = shared_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used between the stages of long ML and streaming chains so that a lost executor
    recomputes from the checkpoint, not from the raw input. The shuffle files behind ``df`` are
    removed once it is written, so that a long chain holds those of one step at a time.
    """
    spark = df.sparkSession
    shared_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # The setting holds for frames made under it.
        step = df.select("*")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return step.checkpoint(eager=True)
