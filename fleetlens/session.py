"""Spark session set-up and the shared storage folder for stateful jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here relies on.

    All telemetry times are UTC, so the session time zone is pinned to UTC.
    Adaptive execution stays on: it coalesces small shuffle partitions,
    splits skewed ones (one busy server can hold a large share of rows), and
    turns a join into a broadcast join only after measuring the small side.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def storage_dir(spark: SparkSession) -> str:
    """Folder for stored tables and stream checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``, which must be a path that all
    executors share.  Only a local-mode session without that setting gets a
    fresh folder under the system temp directory, kept for the session.
    """
    context = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not conf_dir:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
        conf_dir = tempfile.mkdtemp(prefix="fleetlens-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the storage folder for one run of a stateful job; its first writer creates it."""
    return f"{storage_dir(spark)}/{name}/{uuid.uuid4().hex}"
