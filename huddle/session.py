"""Session settings and the shared work folder.

Derived tables and lineage cuts go under the folder the cluster names in
``spark.checkpoint.dir``. When a session names none, the default file system is
used if all machines share it; a folder on this machine only serves a local run.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (seen transaction ids, running counts) kept in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove checkpoint files once nothing references them (numbering checkpoints its order).
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, app: str = "huddle",
) -> SparkSession:
    """A session with the settings the league jobs assume (UTC, AQE on, no UI).

    ``master`` and ``shuffle_partitions`` are set only when given, so a job
    submitted to a cluster keeps the cluster's own values.
    """
    b = SparkSession.builder.appName(app)
    if master is not None:
        b = b.master(master)
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in DEFAULTS.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def default_checkpoint_dir(master: str, default_fs: str, home: str) -> str:
    """Where checkpoints go when the session names no folder.

    A shared default file system gets a folder in the user's home there. A
    local one is only good for a job that runs on this machine alone; any
    other master is refused, because executors would write to their own disks.
    """
    if not default_fs.startswith("file:"):
        return f"{home.rstrip('/')}/huddle-checkpoints"
    if re.fullmatch(r"local(\[[^\]]*\])?", master):
        return tempfile.mkdtemp(prefix="huddle-ckpt-")
    raise ValueError(
        f"spark.checkpoint.dir is not set and the default file system ({default_fs}) is local to each machine; "
        f"name a folder that all executors of {master} share"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from its configuration or else by :func:`default_checkpoint_dir`."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return configured or current.rsplit("/", 1)[0]
    if not configured:
        hadoop = sc._jsc.hadoopConfiguration()
        fs = sc._jvm.org.apache.hadoop.fs.FileSystem.get(hadoop)
        configured = default_checkpoint_dir(sc.master, str(fs.getUri()) + "/", str(fs.getHomeDirectory()))
    sc.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, inside the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/huddle/{job}/{uuid.uuid4().hex}"
