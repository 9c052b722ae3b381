"""Grouped aggregates over lane rows, reviews and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycams.sources.lane_report import COUNT_COLUMNS


def lane_rollup(lanes: DataFrame) -> DataFrame:
    """Lanes to one row per (file, day, location) with 14 summed counts.

    Null location codes are dropped, an all-null count sums to 0 and the
    description is the first non-null one by line number.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    first_desc = F.min_by(
        "location_description",
        F.when(F.col("location_description").isNotNull(), F.col("line_no")),
    ).alias("location_description")
    return (
        lanes.where(F.col("location_code").isNotNull())
        .groupBy("source_file", F.col("report_date").alias("date"), "location_code")
        .agg(first_desc, *sums)
    )


def approval_rollup(reviews: DataFrame, by_type: bool = False) -> DataFrame:
    """Approved and disapproved sums per violation day and review status.

    ``reviews`` carries ``vio_day`` and ``review_status`` already cleaned;
    lines lacking either are dropped and null counts add nothing.
    """
    keys = (["cam_type"] if by_type else []) + ["vio_day", "review_status"]
    return (
        reviews.where(F.col("vio_day").isNotNull() & F.col("review_status").isNotNull())
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("disapproved"), F.lit(0)).cast("bigint").alias("disapproved"),
            F.coalesce(F.sum("approved"), F.lit(0)).cast("bigint").alias("approved"),
        )
    )


def activity_span(traffic: DataFrame, violations: DataFrame) -> DataFrame:
    """First and last active day per camera.

    Traffic counts decide when a camera has any; violations are the fallback
    only for cameras without traffic rows.  Each fact is aggregated once and
    the two small results are joined.
    """
    t = traffic.groupBy("location_code").agg(
        F.min("date").alias("t_first"), F.max("date").alias("t_last")
    )
    v = violations.groupBy("location_code").agg(
        F.min("date").alias("v_first"), F.max("date").alias("v_last")
    )
    has_traffic = F.col("t_first").isNotNull()
    return t.join(v, "location_code", "full").select(
        "location_code",
        F.when(has_traffic, F.col("t_first")).otherwise(F.col("v_first")).alias("first_day"),
        F.when(has_traffic, F.col("t_last")).otherwise(F.col("v_last")).alias("last_day"),
    )
