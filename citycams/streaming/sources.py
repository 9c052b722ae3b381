"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citycams.fs import is_dir


def landed_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed table ``name`` under ``root`` as a file stream.

    A landing folder per table (``<root>/<name>/`` or ``<root>/<name>.parquet/``)
    is streamed as is; a single landed file (``<root>/<name>.parquet``) is streamed
    from its folder with a file-name filter.  The schema comes from the landed data,
    as a stream needs it up front.
    """
    path = f"{root.rstrip('/')}/{name}"
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    file_path = f"{path}.parquet"
    for folder in (path, file_path):
        if is_dir(spark, folder):
            schema = spark.read.parquet(folder).schema
            return reader.schema(schema).parquet(folder)
    schema = spark.read.parquet(file_path).schema
    return reader.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(root)
