"""Access to the landed report tables.

Each landed table is a Parquet dataset under one root folder, named after the
report it holds (``lane_lines``, ``review_lines``, ...).  Only the columns a
job selects are read, and its filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citycams.fs import exists

LANDED_TABLES = (
    "review_lines",
    "lane_lines",
    "workbook_rows",
    "amber_lines",
    "client_summary_lines",
    "signal_traffic_lines",
    "signal_report_lines",
    "ledger_lines",
    "portal_pages",
    "report_definitions",
    "geocode_results",
)


def landed_path(spark: SparkSession, root: str, name: str) -> str:
    """Where table ``name`` lands: ``<root>/<name>.parquet`` or ``<root>/<name>/``."""
    base = f"{root.rstrip('/')}/{name}"
    if exists(spark, f"{base}.parquet") or not exists(spark, base):
        return f"{base}.parquet"
    return base


def landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``root``."""
    return spark.read.parquet(landed_path(spark, root, name))
