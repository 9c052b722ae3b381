"""Daily vehicle counts per camera: the traffic fact and its reports.

The speed feed lands weekly workbooks with one count cell per day; the signal
feed lands a daily CSV of passes per location.  Both load ``traffic_counts``,
keyed by (location_code, date); the signal feed wins a conflict, then the
later landing, file and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citycams.functions.dates import REPORT_DATE, SLASH_DATE, parse_date
from citycams.functions.text import trim_ws, whole_number
from citycams.operators.dedup import distinct_lines
from citycams.operators.level_shifts import level_shifts
from citycams.operators.reshape import day_cells
from citycams.operators.rollups import activity_span
from citycams.plans.common import LoadResult, TableLoad, in_range, location_code, quarantine_rows, version
from citycams.plans.violations import (
    issued_by_day,
    landed_client_summary,
    landed_lane_lines,
    load_violations,
    violation_load,
)
from citycams.schemas import TRAFFIC_COUNTS
from citycams.sources.landing import landed
from citycams.sources.lane_report import FIELDS_PER_LINE, lane_fields
from citycams.sources.workbooks import TRAFFIC_FIRST_ROW, TRAFFIC_REPORT, cell, sheet_rows

SPEED_PRIORITY = 1
SIGNAL_PRIORITY = 2
RANK = ("priority", "landed_at", "source_file", "line_no")
TRAFFIC_KEY = list(TRAFFIC_COUNTS.key)


def _workbooks(spark: SparkSession, root: str) -> DataFrame:
    return landed(spark, root, "workbook_rows").select(
        "report", "source_file", "sheet", "row_no", "range_start", "range_end", "landed_at", "cells"
    )


def _signal_traffic(spark: SparkSession, root: str) -> DataFrame:
    return landed(spark, root, "signal_traffic_lines").select(
        "cam_type", "report_date", "source_file", "landed_at", "line_no", "location_code", "ddate", "veh_pass"
    )


# --------------------------------------------------------------- speed feed
def matrix_cells(workbooks: DataFrame) -> DataFrame:
    """Traffic workbook rows from row 4 as one row per camera row and day."""
    rows = sheet_rows(workbooks, TRAFFIC_REPORT).where(F.col("row_no") >= TRAFFIC_FIRST_ROW)
    return day_cells(rows)


def traffic_matrix_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per (file, row, day) the raw count text; day labels are ignored."""
    return matrix_cells(_workbooks(spark, root)).select(
        "source_file",
        "row_no",
        "day",
        cell(1).alias("location_code"),
        cell(2).alias("description"),
        cell(3).alias("first_traf_evt"),
        cell(4).alias("last_traf_evt"),
        "raw_count",
    )


def filled_cells(workbooks: DataFrame) -> DataFrame:
    """Speed-feed cells that hold something: trimmed code, count truncated to int.

    The count is null where the cell is no number.
    """
    filled = matrix_cells(workbooks).where(trim_ws("raw_count") != "")
    return filled.select(
        "source_file",
        "row_no",
        "landed_at",
        trim_ws(cell(1)).alias("location_code"),
        F.col("day").alias("date"),
        whole_number(F.col("raw_count"), "int").alias("count"),
    )


def speed_traffic(workbooks: DataFrame) -> DataFrame:
    """Speed-feed counts, without cells that are empty or no number."""
    return filled_cells(workbooks).where(F.col("count").isNotNull())


def traffic_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Wide workbook rows as one count per camera and day."""
    return speed_traffic(_workbooks(spark, root)).select("source_file", "row_no", "location_code", "date", "count")


# --------------------------------------------------------------- signal feed
def conform_signal_traffic(lines: DataFrame) -> LoadResult:
    """Signal traffic lines to (location, date, count); bad lines quarantined."""
    typed = lines.select(
        "source_file",
        "line_no",
        "landed_at",
        "report_date",
        trim_ws("location_code").alias("location_code"),
        parse_date("ddate", REPORT_DATE, SLASH_DATE).alias("date"),
        whole_number("veh_pass", "int").alias("count"),
    )
    reason = F.when(F.col("date").isNull(), F.lit("bad_date")).when(F.col("count").isNull(), F.lit("bad_count"))
    return LoadResult(
        typed.where(reason.isNull()).drop("report_date"),
        quarantine_rows(typed, "signal_traffic_lines", reason, day=F.col("report_date")),
        [typed],
    )


def traffic_conform(spark: SparkSession, root: str) -> DataFrame:
    """Signal traffic lines with a readable date and count, one per line."""
    lines = distinct_lines(_signal_traffic(spark, root))
    typed = lines.select(
        "source_file",
        "line_no",
        trim_ws("location_code").alias("location_code"),
        parse_date("ddate", REPORT_DATE, SLASH_DATE).alias("date"),
        whole_number("veh_pass", "int").alias("count"),
    )
    return typed.where(F.col("date").isNotNull() & F.col("count").isNotNull())


# ----------------------------------------------------------------- combined
def ranked_traffic(workbooks: DataFrame, signal_lines: DataFrame) -> tuple[DataFrame, LoadResult]:
    """Both feeds' rows with their rank columns, and the signal quarantine."""
    speed = speed_traffic(workbooks).select(
        F.lit("speed").alias("feed"),
        F.lit(SPEED_PRIORITY).alias("priority"),
        "source_file",
        "landed_at",
        "location_code",
        "date",
        "count",
        F.col("row_no").alias("line_no"),
    )
    signal = conform_signal_traffic(signal_lines)
    sig = signal.rows.select(
        F.lit("signal").alias("feed"),
        F.lit(SIGNAL_PRIORITY).alias("priority"),
        "source_file",
        "landed_at",
        "location_code",
        "date",
        "count",
        "line_no",
    )
    return speed.unionByName(sig), signal


def traffic_rows(workbooks: DataFrame, signal_lines: DataFrame, s: str | None = None, e: str | None = None) -> TableLoad:
    """Both feeds' counts for days ``s``..``e``; the signal feed wins a conflict.

    Cells that are no number and lines without a code go to quarantine, besides the
    signal lines without a readable date or count.
    """
    cells = filled_cells(workbooks).withColumnRenamed("row_no", "line_no")
    signal = conform_signal_traffic(signal_lines)
    no_code = F.when(F.col("location_code").isNull(), F.lit("no_location_code"))
    bad_cell = F.when(F.col("count").isNull(), F.lit("bad_count")).otherwise(no_code)
    quarantine = (
        signal.quarantine.unionByName(quarantine_rows(signal.rows, "signal_traffic_lines", no_code, day=F.col("date")))
        .unionByName(quarantine_rows(cells, "workbook_rows", bad_cell, day=F.col("date")))
    )
    columns = TRAFFIC_COUNTS.column_names
    lines = cells.where("count is not null").select(*columns, version(SPEED_PRIORITY)).unionByName(
        signal.rows.select(*columns, version(SIGNAL_PRIORITY))
    )
    lines = lines.where(in_range(F.col("date"), s, e) & F.col("location_code").isNotNull())
    return TableLoad(TRAFFIC_COUNTS, lines, quarantine, signal.shared)


def traffic_load(spark: SparkSession, root: str, s: str | None = None, e: str | None = None) -> TableLoad:
    """The traffic fact for days ``s``..``e`` (default all) and its quarantine.

    Workbooks are pruned by their date range before any cell is exploded.  A signal
    line's day is only known from its text, so all signal lines are read.
    """
    books = _workbooks(spark, root)
    lines = _signal_traffic(spark, root)
    if s is not None:
        books = books.where(F.col("range_end") >= F.lit(s).cast("date"))
    if e is not None:
        books = books.where(F.col("range_start") <= F.lit(e).cast("date"))
    return traffic_rows(books, lines, s, e)


def load_traffic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily vehicle counts per camera from both feeds, one row per key."""
    return traffic_load(spark, root).rows


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds' traffic rows tagged with feed and priority, all kept."""
    ranked, _ = ranked_traffic(_workbooks(spark, root), distinct_lines(_signal_traffic(spark, root)))
    return ranked.select("feed", "priority", "source_file", "landed_at", "location_code", "date", "count")


def traffic_feed_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Location-days with at least two different counts, and the winner."""
    ranked, _ = ranked_traffic(_workbooks(spark, root), distinct_lines(_signal_traffic(spark, root)))
    rank = F.struct(*[F.col(c) for c in RANK])
    return (
        ranked.groupBy("location_code", "date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("count").alias("distinct_counts"),
            F.min("count").alias("min_count"),
            F.max("count").alias("max_count"),
            F.max_by("count", rank).alias("winning_count"),
        )
        .where(F.col("distinct_counts") >= 2)
    )


def union_daily_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every signal traffic line stamped with its file's request day."""
    return _signal_traffic(spark, root).select(
        F.col("report_date").alias("request_day"), "source_file", "line_no", "location_code", "ddate", "veh_pass"
    )


def report_traffic_by_location(
    spark: SparkSession, root: str, s: str | None = None, e: str | None = None, location: int | str | None = None
) -> DataFrame:
    """Red-light vehicle passes per line for a day range and optional location."""
    lines = distinct_lines(_signal_traffic(spark, root).where(F.col("cam_type") == "RL"))
    out = lines.select(
        "source_file",
        "line_no",
        F.col("location_code").alias("i_location_code"),
        parse_date("ddate", REPORT_DATE, SLASH_DATE).alias("ddate"),
        whole_number("veh_pass", "int").alias("veh_pass"),
    ).where(F.col("ddate").isNotNull() & in_range(F.col("ddate"), s, e))
    code = location_code(location)
    if code is not None:
        out = out.where(trim_ws("i_location_code") == code)
    return out


# ---------------------------------------------------------------- addresses
def reported_addresses(lanes: DataFrame, clients: DataFrame) -> DataFrame:
    """The address that was reported for each location code and day, by either feed.

    Of several on one day, the one that landed last counts, then the greater file name,
    then the first line.
    """
    separated = F.regexp_extract("locations", r"(?s)^([0-9]+) - (.*)$", 1)
    signal = clients.where(separated != "").select(
        F.regexp_replace(separated, "^0+(?=.)", "").alias("location_code"),
        trim_ws(F.regexp_extract("locations", r"(?s)^([0-9]+) - (.*)$", 2)).alias("address"),
        "report_date", "landed_at", "source_file", "line_no",
    )
    fields = F.col("fields")
    speed = lane_fields(lanes).where(F.col("n_fields") >= FIELDS_PER_LINE).select(
        trim_ws(F.get(fields, 0)).alias("location_code"),
        trim_ws(F.get(fields, 1)).alias("address"),
        "report_date", "landed_at", "source_file", "line_no",
    )
    order = F.struct("landed_at", "source_file", -F.col("line_no"))
    return (
        speed.unionByName(signal)
        .where((F.col("location_code") != "") & (F.col("address") != ""))
        .groupBy("location_code", F.col("report_date").alias("date"))
        .agg(F.max_by("address", order).alias("address"))
    )


def with_address_as_of(counts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each count with the address last reported on or before its day, and that day.

    Both inputs have one row per ``location_code`` and ``date``, so a camera's window holds
    two rows per day at most, however many lines were reported.
    """
    reported = addresses.select(
        "location_code", "date", F.struct("address", F.col("date").alias("reported_on")).alias("report")
    )
    both = counts.withColumn("counted", F.lit(True)).join(reported, ["location_code", "date"], "full")
    until = Window.partitionBy("location_code").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    dated = both.withColumn("report", F.last("report", ignorenulls=True).over(until)).where("counted")
    return dated.select(*counts.columns, "report.address", "report.reported_on")


def address_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each daily traffic count with the address that its camera had on that day."""
    addresses = reported_addresses(landed_lane_lines(spark, root), landed_client_summary(spark, root))
    return with_address_as_of(load_traffic_counts(spark, root), addresses)


# ---------------------------------------------------------------- analytics
def traffic_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a camera's daily traffic moved to a lasting new level."""
    return level_shifts(load_traffic_counts(spark, root), "location_code")


def camera_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last active day per camera (traffic first, else violations).

    A line that another of its key replaces has the same day, so no current row has to be
    chosen first.
    """
    return activity_span(traffic_load(spark, root).lines, violation_load(spark, root).lines)


def camera_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days without traffic inside each camera's active span.

    The window runs over one row per camera and day, so a camera's partition
    is bounded by the calendar, not by the data volume.
    """
    days = load_traffic_counts(spark, root).select("location_code", "date")
    w = Window.partitionBy("location_code").orderBy("date")
    prev = days.withColumn("prev", F.lag("date").over(w))
    gaps = prev.where(F.datediff("date", "prev") > 1)
    return gaps.select(
        "location_code",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "prev") - 1).cast("int").alias("days"),
    )


def issued_per_thousand_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Violations issued per thousand vehicles per camera and month."""
    month = F.trunc("date", "MM")
    vehicles = (
        load_traffic_counts(spark, root)
        .groupBy("location_code", month.alias("month"))
        .agg(F.sum("count").cast("bigint").alias("vehicles"))
    )
    issued = (
        issued_by_day(load_violations(spark, root))
        .groupBy("location_code", month.alias("month"))
        .agg(F.sum("issued").cast("bigint").alias("issued"))
    )
    joined = vehicles.join(issued, ["location_code", "month"], "left")
    issued_col = F.coalesce(F.col("issued"), F.lit(0)).cast("bigint")
    return joined.select(
        "location_code",
        "month",
        "vehicles",
        issued_col.alias("issued"),
        F.when(F.col("vehicles") != 0, issued_col * 1000.0 / F.col("vehicles")).alias("rate"),
    )
