"""Small file-system actions through the Hadoop FileSystem API.

They work on any Hadoop-compatible store (HDFS, S3A, ABFS, local) because they
go through the same API Spark's own writers use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Names of the files in ``path`` that match ``pattern`` (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    wanted = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(s.getPath().getName() for s in fs.listStatus(p, wanted) if s.isFile())


def move_in(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished file to where a reader waits for it, dated now."""
    fs, p = _path(spark, source)
    fs.setTimes(p, spark.sparkContext._jvm.System.currentTimeMillis(), -1)
    if not fs.rename(p, _path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file; creation is atomic on Hadoop file systems."""
    fs, p = _path(spark, path)
    out = fs.create(p, False)
    try:
        if text:
            out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents)."""
    fs, p = _path(spark, path)
    fs.mkdirs(p)
