"""File-system listing through the session's Hadoop configuration, so the
same code works on local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """``(name, is_directory)`` for the entries of a folder; empty if it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
