"""Red-light events rejected on amber time: the amber fact and its reports.

An event number identifies an event across landings; a late landing that
repeats an event with a new amber time replaces the earlier row, whatever
day it falls on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citycams.functions.dates import SLASH_TIMESTAMP, parse_timestamp
from citycams.functions.text import integer_text
from citycams.plans.common import TableLoad, in_range, location_code, quarantine_rows, version
from citycams.schemas import AMBER_TIME_REJECTS
from citycams.sources.landing import landed

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def landed_amber_lines(spark: SparkSession, root: str) -> DataFrame:
    """Amber lines with the columns the jobs use."""
    return landed(spark, root, "amber_lines").select(
        "cam_type", "report_date", "source_file", "landed_at", "line_no", "location_code",
        "deployment_number", "vio_date", "amber_time", "amber_reject_code", "event_number",
    )


def conform_amber(lines: DataFrame) -> DataFrame:
    """Amber lines renamed and typed into warehouse columns, one per line."""
    return lines.select(
        "source_file",
        "line_no",
        "landed_at",
        "report_date",
        integer_text("location_code").alias("location_code"),
        F.col("deployment_number").try_cast("int").alias("deployment_no"),
        parse_timestamp("vio_date", SLASH_TIMESTAMP).alias("violation_date"),
        F.col("amber_time").try_cast("decimal(5,3)").alias("amber_time"),
        F.col("amber_reject_code"),
        F.col("event_number").try_cast("bigint").alias("event_number"),
    )


def amber_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every amber line with warehouse names and types (repeats kept)."""
    return conform_amber(landed_amber_lines(spark, root)).drop("landed_at", "report_date")


def amber_rows(lines: DataFrame) -> TableLoad:
    """One row per event number, the latest landing winning.

    Lines with a missing or unreadable deployment, date, amber time or event
    number are quarantined and take no part in the choice.
    """
    typed = conform_amber(lines)
    reason = (
        F.when(F.col("event_number").isNull(), F.lit("bad_event_number"))
        .when(F.col("deployment_no").isNull(), F.lit("bad_deployment_no"))
        .when(F.col("violation_date").isNull(), F.lit("bad_violation_date"))
        .when(F.col("amber_time").isNull(), F.lit("bad_amber_time"))
    )
    return TableLoad(
        AMBER_TIME_REJECTS,
        typed.where(reason.isNull()).select(*AMBER_TIME_REJECTS.column_names, version()),
        quarantine_rows(typed, "amber_lines", reason, day=F.col("report_date")),
        [typed],
    )


def amber_load(spark: SparkSession, root: str, files: list[str] | None = None) -> TableLoad:
    """Amber rejects of all landed files, or of ``files``; others are not scanned."""
    lines = landed_amber_lines(spark, root)
    return amber_rows(lines if files is None else lines.where(F.col("source_file").isin(files)))


def load_amber_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The amber-time reject fact: one row per event number."""
    return amber_load(spark, root).rows


# ----------------------------------------------------------- schema checks
def conformance_rules() -> list[tuple[str, Column]]:
    """Warehouse rules for amber rows, in order, as (name, failed-condition)."""
    lengths = AMBER_TIME_REJECTS.lengths
    return [
        ("deployment_no", F.col("deployment_no").isNull()),
        ("violation_date", F.col("violation_date").isNull()),
        ("amber_time", F.col("amber_time").isNull()),
        ("event_number", F.col("event_number").isNull() | ~F.col("event_number").between(INT_MIN, INT_MAX)),
        ("location_code", F.coalesce(F.length("location_code") > lengths["location_code"], F.lit(False))),
        (
            "amber_reject_code",
            F.coalesce(F.length("amber_reject_code") > lengths["amber_reject_code"], F.lit(False)),
        ),
    ]


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules a row fails, in rule order (empty when valid)."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(names, lambda x: x.isNotNull())


# ------------------------------------------------------------------ reports
def report_amber_rejects(
    spark: SparkSession, root: str, s: str | None = None, e: str | None = None, location: int | str | None = None
) -> DataFrame:
    """Amber-time reject lines for a violation-day range and optional location."""
    lines = landed_amber_lines(spark, root)
    out = lines.select(
        "source_file",
        "line_no",
        "location_code",
        "deployment_number",
        parse_timestamp("vio_date", SLASH_TIMESTAMP).alias("vio_date"),
        F.col("amber_time").try_cast("decimal(5,3)").alias("amber_time"),
        "amber_reject_code",
        "event_number",
    )
    out = out.where(F.col("vio_date").isNotNull() & in_range(F.to_date("vio_date"), s, e))
    code = location_code(location)
    if code is not None:
        out = out.where(integer_text("location_code") == str(int(code)))
    return out


def amber_time_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Amber-reject statistics per location and reject code."""
    return (
        load_amber_rejects(spark, root)
        .groupBy("location_code", "amber_reject_code")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("amber_time").alias("min_amber"),
            F.max("amber_time").alias("max_amber"),
            # Exact decimal sum, divided once, so the mean does not depend on row order.
            (F.sum("amber_time").cast("double") / F.count(F.lit(1))).alias("avg_amber"),
            F.min("violation_date").alias("first_event"),
            F.max("violation_date").alias("last_event"),
        )
    )


def approx_amber_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of amber time per location.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a busy location never needs its values in one place.
    """
    amber = F.col("amber_time").cast("double")
    return (
        load_amber_rejects(spark, root)
        .groupBy("location_code")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.percentile_approx(amber, 0.5, accuracy).alias("p50"),
            F.percentile_approx(amber, 0.95, accuracy).alias("p95"),
        )
    )


def approx_distinct_events(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct event numbers per month, re-landings counted once."""
    lines = landed_amber_lines(spark, root).select(
        F.trunc(F.to_date(parse_timestamp("vio_date", SLASH_TIMESTAMP)), "MM").alias("month"), "event_number"
    )
    return (
        lines.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.approx_count_distinct("event_number", rsd).alias("distinct_events"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
