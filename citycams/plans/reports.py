"""Named signal-feed reports, each a declarative spec over the report lines.

The portal computes these reports; here each is read by its header names,
typed, and filtered by date range, camera type and location the same way for
every camera type.  A missing bound means no filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citycams.functions.dates import REPORT_DATE, SLASH_TIMESTAMP, parse_date, parse_timestamp
from citycams.functions.text import leading_location_id, trim_ws, whole_number
from citycams.plans.common import TableLoad, in_range, location_code, quarantine_rows, version
from citycams.schemas import SIGNAL_REPORTS
from citycams.sources.landing import landed
from citycams.sources.signal_reports import body_lines, by_header, long_format, report_lines

PENDING_DATE = "MM/dd/yyyy"


def _report_lines(spark: SparkSession, root: str) -> DataFrame:
    return landed(spark, root, "signal_report_lines").select(
        "report", "cam_type", "report_date", "source_file", "landed_at", "line_no", "cells"
    )


def _body(spark: SparkSession, root: str, report: str, cam_type: str | None = None) -> DataFrame:
    lines = report_lines(_report_lines(spark, root), report)
    if cam_type not in (None, "all"):
        lines = lines.where(F.col("cam_type") == cam_type)
    return body_lines(lines)


def _location_filter(df: DataFrame, location: int | str | None, col: str = "location") -> DataFrame:
    code = location_code(location)
    return df if code is None else df.where(leading_location_id(col) == int(code))


def _date_filter(df: DataFrame, c: Column, s: str | None, e: str | None) -> DataFrame:
    return df.where(c.isNotNull() & in_range(c, s, e))


def report_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every report line as (column, value) pairs named by its file's header."""
    return long_format(_report_lines(spark, root)).select(
        "report", "cam_type", "report_date", "source_file", "line_no", "column", "value"
    )


#: Reports whose values are stored, and the columns that say what a value belongs to.
STORED_REPORTS = (
    "approval_by_queue", "expired_by_location", "in_vs_out_of_city", "daily_self_test", "pending_client_approval",
)
LOCATION_COLUMN, ITEM_COLUMNS, DAY_COLUMNS = "Location", ("Queue", "TestDate"), ("Date", "Review Date")


def signal_report_values(spark: SparkSession, root: str) -> TableLoad:
    """The stored reports' values, one per row: what was measured where, as text.

    Columns are named by each file's header; of two with one name the first counts, and
    unnamed ones and empty cells are left out.
    """
    lines = _report_lines(spark, root).where(F.col("report").isin(*STORED_REPORTS))
    body = body_lines(lines).withColumn("header", F.transform("header", lambda name: trim_ws(name)))

    def named(*names: str) -> Column:
        return F.coalesce(*[F.nullif(trim_ws(by_header(name)), F.lit("")) for name in names])

    pairs = F.transform(
        "header",
        lambda name, n: F.struct(
            name.alias("measure"),
            F.nullif(trim_ws(F.get("cells", n)), F.lit("")).alias("value"),
            (F.array_position("header", name) == n + 1).alias("first"),
        ),
    )
    values = body.select(
        "report",
        "cam_type",
        "report_date",
        named(LOCATION_COLUMN).alias("location"),
        named(*ITEM_COLUMNS).alias("item"),
        "landed_at",
        "source_file",
        "line_no",
        F.inline(pairs),
    ).where(
        F.col("first") & F.col("value").isNotNull() & (F.col("measure") != "")
        & ~F.col("measure").isin(LOCATION_COLUMN, *ITEM_COLUMNS, *DAY_COLUMNS)
    )
    nothing = quarantine_rows(values, "signal_report_lines", F.lit(None).cast("string"), day=F.col("report_date"))
    return TableLoad(SIGNAL_REPORTS, values.select(*SIGNAL_REPORTS.column_names, version()), nothing)


def report_approval_queue(
    spark: SparkSession,
    root: str,
    cam_type: str | None = "all",
    s: str | None = None,
    e: str | None = None,
    location: int | str | None = None,
) -> DataFrame:
    """Approvals by review queue for a review-date range and optional location."""
    out = _body(spark, root, "approval_by_queue", cam_type).select(
        "source_file",
        "line_no",
        "cam_type",
        parse_date(by_header("Review Date"), REPORT_DATE).alias("review_date"),
        by_header("Location").alias("location"),
        by_header("Queue").alias("queue"),
        whole_number(by_header("Approved")).alias("approved"),
        whole_number(by_header("Rejected")).alias("rejected"),
    )
    return _location_filter(_date_filter(out, F.col("review_date"), s, e), location)


def report_expired(
    spark: SparkSession, root: str, s: str | None = None, e: str | None = None, location: int | str | None = None
) -> DataFrame:
    """Red-light expired events per location summed over report days ``s``..``e``."""
    body = _body(spark, root, "expired_by_location", "RL").where(in_range(F.col("report_date"), s, e))
    typed = body.select(
        by_header("Location").alias("location"),
        F.coalesce(whole_number(by_header("Expired"), "bigint"), F.lit(0)).alias("expired"),
        F.coalesce(whole_number(by_header("Expired Unreviewed"), "bigint"), F.lit(0)).alias("expired_unreviewed"),
    )
    typed = _location_filter(typed, location)
    return typed.groupBy("location").agg(
        F.sum("expired").cast("bigint").alias("expired"),
        F.sum("expired_unreviewed").cast("bigint").alias("expired_unreviewed"),
    )


def report_in_vs_out(spark: SparkSession, root: str, s: str | None = None, e: str | None = None) -> DataFrame:
    """Red-light totals of all, in-state and out-of-state vehicles."""
    body = _body(spark, root, "in_vs_out_of_city", "RL")
    typed = body.select(
        parse_date(by_header("Date"), REPORT_DATE).alias("date"),
        whole_number(by_header("TCount"), "bigint").alias("t_count"),
        whole_number(by_header("INState"), "bigint").alias("in_state"),
        whole_number(by_header("OutState"), "bigint").alias("out_state"),
    )
    typed = _date_filter(typed, F.col("date"), s, e)
    return typed.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("t_count", "in_state", "out_state")]
    )


def report_issued_by_location(spark: SparkSession, root: str, s: str | None = None, e: str | None = None) -> DataFrame:
    """Red-light violations issued and paid per location over report days."""
    body = _body(spark, root, "issued_by_location", "RL").where(in_range(F.col("report_date"), s, e))
    return (
        body.select(
            by_header("Location").alias("location"),
            F.coalesce(whole_number(by_header("Issued"), "bigint"), F.lit(0)).alias("issued"),
            F.coalesce(whole_number(by_header("Paid"), "bigint"), F.lit(0)).alias("paid"),
        )
        .groupBy("location")
        .agg(F.sum("issued").cast("bigint").alias("issued"), F.sum("paid").cast("bigint").alias("paid"))
    )


def report_self_test(spark: SparkSession, root: str, s: str | None = None, e: str | None = None) -> DataFrame:
    """Over-height daily self-test log for a test-date range."""
    out = _body(spark, root, "daily_self_test", "OH").select(
        "source_file",
        "line_no",
        parse_timestamp(by_header("TestDate"), SLASH_TIMESTAMP).alias("test_time"),
        by_header("Location").alias("location"),
        by_header("Result").alias("result"),
        by_header("Notes").alias("notes"),
    )
    return _date_filter(out, F.to_date("test_time"), s, e)


def report_turn_type(
    spark: SparkSession, root: str, s: str | None = None, e: str | None = None, location: int | str | None = None
) -> DataFrame:
    """Red-light straight-through versus right-turn violations per line."""
    out = _body(spark, root, "straight_vs_right_turn", "RL").select(
        "source_file",
        "line_no",
        parse_date(by_header("Violation Date"), REPORT_DATE).alias("violation_date"),
        by_header("Location").alias("location"),
        whole_number(by_header("Straight Thru")).alias("straight_thru"),
        whole_number(by_header("Right Turn")).alias("right_turn"),
    )
    return _location_filter(_date_filter(out, F.col("violation_date"), s, e), location)


def report_pending_approval(spark: SparkSession, root: str, cam_type: str = "RL") -> DataFrame:
    """Backlog awaiting client approval from the type's latest snapshot.

    ``all`` takes each camera type's own latest snapshot.  The latest report
    day per type is an aggregate joined back (one row per type), so the
    snapshot's lines are never gathered in one task.
    """
    lines = report_lines(_report_lines(spark, root), "pending_client_approval")
    if cam_type != "all":
        lines = lines.where(F.col("cam_type") == cam_type)
    latest = lines.groupBy("cam_type").agg(F.max("report_date").alias("report_date"))
    current = lines.join(F.broadcast(latest), ["cam_type", "report_date"], "left_semi")
    return body_lines(current).select(
        "source_file",
        "line_no",
        by_header("Location").alias("location"),
        whole_number(by_header("Pending")).alias("pending"),
        parse_date(by_header("Oldest Event"), PENDING_DATE, "M/d/yyyy").alias("oldest_event"),
    )


def _client_summary(spark: SparkSession, root: str) -> DataFrame:
    return landed(spark, root, "client_summary_lines").select(
        "cam_type", "report_date", "source_file", "line_no",
        "locations", "detail_count", "i_order_by", "vc_description",
    )


def union_camera_types(spark: SparkSession, root: str) -> DataFrame:
    """All-camera client summary: red-light rows, then over-height rows.

    Frames are aligned by column name; repeated lines are kept.
    """
    lines = _client_summary(spark, root)
    red = lines.where(F.col("cam_type") == "RL")
    over = lines.where(F.col("cam_type") == "OH")
    return red.unionByName(over)


def report_client_summary(
    spark: SparkSession,
    root: str,
    s: str | None = None,
    e: str | None = None,
    cam_type: str = "all",
    location: int | str | None = None,
) -> DataFrame:
    """Client-summary lines stamped with their snapshot day.

    ``all`` is red light plus over height; the location filter applies to
    every type alike.
    """
    lines = union_camera_types(spark, root) if cam_type == "all" else _client_summary(spark, root).where(
        F.col("cam_type") == cam_type
    )
    out = lines.where(in_range(F.col("report_date"), s, e)).select(
        "source_file", "line_no", "cam_type", F.col("report_date").alias("date"),
        "locations", "detail_count", "i_order_by", "vc_description",
    )
    return _location_filter(out, location, "locations")
