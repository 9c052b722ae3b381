"""Path checks through Hadoop's FileSystem, so they work on any cluster store."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_edition(rows: DataFrame, path: str) -> None:
    """Write a whole result below ``path`` as its newest edition; earlier ones stay."""
    rows.write.parquet(f"{path}/{time.time_ns():020d}")


def newest_edition(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest edition that was written to its end, if there is one."""
    fs, hpath = _status(spark, path)
    if not fs.exists(hpath):
        return None
    names = sorted((status.getPath().getName() for status in fs.listStatus(hpath)), reverse=True)
    return next((f"{path}/{name}" for name in names if exists(spark, f"{path}/{name}/_SUCCESS")), None)
