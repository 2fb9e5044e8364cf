"""Small file-system checks on the Spark driver, through Hadoop's FileSystem API.

They work the same on a local disk, HDFS or an object store, because they go
through the file system the session is configured for. Only metadata is
touched here; data always moves through Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed: its ``_SUCCESS`` marker exists."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder this job wrote to its final name (parents are created)."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run (never an input path)."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)
