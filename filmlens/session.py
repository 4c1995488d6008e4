"""Spark session and shared working-folder helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(app: str = "filmlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or return) a session tuned for these jobs.

    AQE re-plans joins at run time: small sides become broadcasts only once
    their measured size is known, skewed shuffle partitions are split, and
    shuffle partitions coalesce to the data size.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job tables.

    It is the folder named by ``spark.checkpoint.dir`` itself (not the
    per-session subfolder Spark creates inside it), so job outputs, stream
    progress and resumable loads outlive a session and a restarted process
    finds them. Without that setting, the session's checkpoint directory is
    used; only a local-mode session with neither gets a fresh temporary
    folder. A cluster session with neither is an error, since a
    machine-local folder is invisible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmlens-"))
    return sc.getCheckpointDir()
