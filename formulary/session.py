"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 200,
                  app_name: str = "formulary", driver_memory: str | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns joins into broadcasts when a side proves small at
    run time.  The web UI stays off: jobs are batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Streaming jobs remember every position seen; RocksDB keeps that on disk.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job state (completed dates, cut times, streaming
    checkpoints) live here so they survive executor loss.  The setting is
    read from the session; callers that run locally set it first.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_subdir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
