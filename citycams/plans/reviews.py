"""Signal-feed review lines: approval roll-ups, status mix and landing checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citycams.functions.dates import SLASH_DATE, parse_date, parse_report_timestamp
from citycams.functions.text import leading_location_id, trim_ws
from citycams.operators.checks import missing_days
from citycams.operators.rollups import approval_rollup as _approval_rollup
from citycams.plans.common import in_range
from citycams.sources.landing import landed


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return landed(spark, root, "review_lines").select(
        "cam_type", "report_date", "source_file", "line_no", "landed_at",
        "location", "vio_date", "review_status", "disapproved", "approved",
    )


def clean_reviews(lines: DataFrame) -> DataFrame:
    """Adds ``vio_day`` (date of the violation) and the trimmed status."""
    return lines.withColumns(
        {
            "vio_day": F.to_date(parse_report_timestamp("vio_date")),
            "review_status": trim_ws("review_status"),
        }
    )


def approval_rollup(
    spark: SparkSession,
    root: str,
    cam_type: str = "RL",
    s: str | None = None,
    e: str | None = None,
    location: int | None = None,
) -> DataFrame:
    """Approvals per violation day and status for a review-day range.

    Lines are chosen by the day the review report covers, so a violation day
    may fall before ``s``.
    """
    lines = _reviews(spark, root).where((F.col("cam_type") == cam_type) & in_range(F.col("report_date"), s, e))
    if location is not None:
        lines = lines.where(leading_location_id("location") == int(location))
    return _approval_rollup(clean_reviews(lines))


def parse_report_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each review line's violation date text and its parsed timestamp."""
    return _reviews(spark, root).select(
        "source_file", "line_no", "vio_date", parse_report_timestamp("vio_date").alias("vio_ts")
    )


def review_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each trimmed review status per camera type and review month.

    Counting happens per (type, month, status) first; the window then runs
    over those few rows per type and month.
    """
    counted = (
        _reviews(spark, root)
        .groupBy("cam_type", F.trunc("report_date", "MM").alias("month"), trim_ws("review_status").alias("status"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    total = F.sum("lines").over(Window.partitionBy("cam_type", "month"))
    return counted.select("cam_type", "month", "status", "lines", (F.col("lines") / total).cast("double").alias("share"))


def review_delays(spark: SparkSession, root: str) -> DataFrame:
    """How many days violations wait for their review, per camera and month.

    Lines are counted per number of days first; the exact median and 95th percentile are
    read off these few counts, each being a value that occurs.
    """
    group = ["cam_type", "location_code", "month"]
    lines = clean_reviews(_reviews(spark, root)).select(
        "cam_type",
        leading_location_id("location").cast("string").alias("location_code"),
        F.trunc("report_date", "MM").alias("month"),
        F.datediff("report_date", "vio_day").alias("days"),
    )
    counted = lines.where("days is not null").groupBy(*group, "days").agg(F.count(F.lit(1)).alias("lines"))
    up_to = F.sum("lines").over(Window.partitionBy(*group).orderBy("days"))
    ranked = counted.withColumns({"up_to": up_to, "all": F.sum("lines").over(Window.partitionBy(*group))})

    def reached(percent: int) -> Column:
        return F.min(F.when(100 * F.col("up_to") >= percent * F.col("all"), F.col("days")))

    return ranked.groupBy(*group).agg(
        F.sum("lines").alias("reviews"),
        reached(50).alias("median_days"),
        reached(95).alias("p95_days"),
        F.max("days").alias("longest_days"),
    )


def missing_dates(
    spark: SparkSession,
    root: str,
    s: str = "2023-03-01",
    e: str = "2023-06-28",
    force: bool = False,
    loaded_before: str = "2023-05-15",
) -> DataFrame:
    """Days of ``s``..``e`` with no review report landed before ``loaded_before``."""
    target = _reviews(spark, root).where(F.col("landed_at") < F.lit(loaded_before).cast("timestamp_ntz"))
    return missing_days(spark, target, "report_date", s, e, force)


def late_landings(spark: SparkSession, root: str, late_after_days: int = 2) -> DataFrame:
    """Files per feed and report day, flagging days that landed late.

    A day is late when its last landing is more than ``late_after_days`` days
    after the report day.
    """
    feeds = []
    for name in ("review_lines", "lane_lines", "amber_lines", "client_summary_lines", "signal_traffic_lines"):
        feeds.append(
            landed(spark, root, name).select(
                F.lit(name).alias("feed"), F.col("report_date").alias("report_day"), "source_file", "landed_at"
            )
        )
    ledger = landed(spark, root, "ledger_lines").select(
        F.lit("ledger_lines").alias("feed"),
        parse_date(trim_ws("ledger_posting_date"), SLASH_DATE).alias("report_day"),
        "source_file",
        "landed_at",
    )
    allfeeds = feeds[0]
    for df in feeds[1:] + [ledger]:
        allfeeds = allfeeds.unionByName(df)
    out = allfeeds.groupBy("feed", "report_day").agg(
        F.countDistinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    deadline = F.col("report_day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(late_after_days))
    return out.withColumn("late", F.col("last_landed") > deadline)
