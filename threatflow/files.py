"""Folders on the cluster's file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    fs, found = _open(spark, path)
    return fs.exists(found)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, found = _open(spark, path)
    return fs.exists(found) and fs.getFileStatus(found).isFile()


def batch_folders(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[int]:
    """Ids of the folders `batch_id=N` under `root` that hold `marker`, ascending."""
    fs, found = _open(spark, root)
    if not fs.exists(found):
        return []
    folders = [s.getPath() for s in fs.listStatus(found) if s.isDirectory() and s.getPath().getName().startswith("batch_id=")]
    child = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(int(f.getName().split("=", 1)[1]) for f in folders if fs.exists(child(f, marker)))


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Give a finished folder its name, so that readers see all of it or nothing."""
    fs, found = _open(spark, old)
    fs.mkdirs(_open(spark, new)[1].getParent())
    if not fs.rename(found, _open(spark, new)[1]):
        raise OSError(f"{old} can't become {new}")
