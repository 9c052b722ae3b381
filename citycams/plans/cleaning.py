"""The column functions applied over whole landed tables.

Each job runs one cleaning function over every line of the table it is
written for, so its output can be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycams.functions.dates import days_active as _days_active
from citycams.functions.text import grouped_integer as _grouped_integer
from citycams.functions.text import leading_location_id as _leading_location_id
from citycams.functions.text import split_location_label as _split_location_label
from citycams.functions.text import trim_ws
from citycams.plans.ledger import EXPORT_COLUMNS
from citycams.plans.traffic import camera_activity_span
from citycams.sources.landing import landed


def trim_strings(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger export column with white space stripped at both ends."""
    lines = landed(spark, root, "ledger_lines")
    return lines.select("source_file", "line_no", *[trim_ws(c).alias(c) for c in EXPORT_COLUMNS])


def grouped_integer(spark: SparkSession, root: str) -> DataFrame:
    """Client-summary counts written with thousands separators, as integers."""
    lines = landed(spark, root, "client_summary_lines")
    return lines.select(
        "source_file", "line_no", F.col("detail_count").alias("raw"),
        _grouped_integer("detail_count").alias("value"),
    )


def leading_location_id(spark: SparkSession, root: str) -> DataFrame:
    """The location id of each client-summary label (0 for the total line)."""
    lines = landed(spark, root, "client_summary_lines")
    return lines.select(
        "source_file", "line_no", "locations", _leading_location_id("locations").alias("location_id")
    )


def split_location_label(spark: SparkSession, root: str) -> DataFrame:
    """Review-line locations split once into code and description."""
    lines = landed(spark, root, "review_lines")
    code, rest = _split_location_label(F.col("location"))
    return lines.select("source_file", "line_no", "location", code.alias("code"), rest.alias("description"))


def days_active(spark: SparkSession, root: str) -> DataFrame:
    """Days between each camera's first and last active day."""
    spans = camera_activity_span(spark, root)
    return spans.select("location_code", "first_day", "last_day", _days_active("last_day", "first_day").alias("days_active"))


def calendar_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every day from the first to the last landed review day, with its month.

    The span is a one-row aggregate; the days are generated from it, so no
    list of days passes through the driver.
    """
    span = landed(spark, root, "review_lines").agg(F.min("report_date").alias("s"), F.max("report_date").alias("e"))
    days = span.select(
        F.explode(
            F.when(F.col("s") <= F.col("e"), F.sequence("s", "e")).otherwise(F.array().cast("array<date>"))
        ).alias("day")
    )
    return days.select(
        "day",
        F.trunc("day", "MM").alias("month"),
        F.date_format("day", "MMMM yyyy").alias("month_label"),
    )


__all__ = [
    "calendar_spine",
    "days_active",
    "grouped_integer",
    "leading_location_id",
    "split_location_label",
    "trim_strings",
]
