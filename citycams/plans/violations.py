"""Daily outcome counts per camera: the violations fact and its reports.

The speed feed reports lanes (summed per file and location, then unpivoted to
ten outcome rows); the signal feed reports one line per location, outcome and
detail in its client summary.  Both land in ``violations``, keyed by
(date, location_code, violation_cat, details); the signal feed wins a
conflict, then the later landing, file and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycams.functions.text import grouped_integer, leading_location_id, trim_ws
from citycams.operators.dedup import distinct_lines
from citycams.operators.reshape import SPEED_OUTCOMES, violation_unpivot
from citycams.operators.rollups import lane_rollup as _lane_rollup
from citycams.plans.common import LoadResult, TableLoad, in_range, quarantine_rows, version
from citycams.schemas import VIOLATIONS, category_seed
from citycams.sources.landing import landed
from citycams.sources.lane_report import COUNT_COLUMNS, FIELDS_PER_LINE, lane_fields, parse_lane_lines

# Client-summary outcome labels (``i_order_by``) and their categories.
SIGNAL_OUTCOME_LABELS: tuple[tuple[str, int], ...] = (
    ("1- In Process", 1),
    ("2- Vendor/City Non Violations", 2),
    ("3- Vendor/City Rejects(Controllable)", 3),
    ("4- Vendor/City Rejects(Uncontrollable)", 4),
    ("5- Violations Mailed", 5),
)

SPEED_PRIORITY = 1
SIGNAL_PRIORITY = 2
VIOLATION_KEY = list(VIOLATIONS.key)


def landed_lane_lines(spark: SparkSession, root: str) -> DataFrame:
    """Speed-feed lane report lines with the columns the jobs use."""
    return landed(spark, root, "lane_lines").select(
        "source_file", "line_no", "report_date", "landed_at", "line"
    )


def lane_summary_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed lane rows, one per landed line (copies of a line collapse)."""
    return parse_lane_lines(distinct_lines(landed_lane_lines(spark, root)))


def lane_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Lane rows summed per report file, day and location code (as written)."""
    return _lane_rollup(lane_summary_scan(spark, root))


def violation_unpivot_job(spark: SparkSession, root: str) -> DataFrame:
    """Rolled-up lane rows as ten category rows each."""
    return violation_unpivot(lane_rollup(spark, root))


# ---------------------------------------------------------------- speed feed
def speed_violations(lane_lines: DataFrame) -> LoadResult:
    """Speed-feed violation rows per file: ten outcome sums per trimmed code.

    Empty counts are 0.  Lines with fewer than 18 fields, no code or a count that is
    no number go to quarantine.
    """
    f = F.col("fields")
    parsed = lane_fields(lane_lines).select(
        "source_file",
        "line_no",
        "report_date",
        "landed_at",
        "n_fields",
        F.when(F.col("n_fields") >= FIELDS_PER_LINE, trim_ws(F.get(f, 0))).alias("code"),
        *[
            F.when(F.coalesce(trim_ws(F.get(f, 3 + i)), F.lit("")) == "", 0)
            .otherwise(F.get(f, 3 + i).try_cast("bigint"))
            .alias(name)
            for i, name in enumerate(COUNT_COLUMNS)
        ],
    )
    # Parsed before the shuffle.  One partitioning by file serves both the removal of
    # copies and the sums per file.
    parsed = distinct_lines(parsed.repartition("source_file"))
    outcome_cols = sorted({c for _, _, c in SPEED_OUTCOMES})
    unreadable = F.greatest(*[F.col(c).isNull() for c in outcome_cols])
    reason = (
        F.when(F.col("n_fields") < FIELDS_PER_LINE, F.lit("short_line"))
        .when(F.col("code").isNull() | (F.col("code") == ""), F.lit("no_location_code"))
        .when(unreadable, F.lit("bad_count"))
    )
    quarantine = quarantine_rows(parsed, "lane_lines", reason, day=F.col("report_date"))
    good = parsed.where(reason.isNull())
    per_file = good.groupBy("source_file", "report_date", "code").agg(
        F.max("landed_at").alias("landed_at"),
        F.min("line_no").alias("line_no"),
        *[F.sum(c).alias(c) for c in outcome_cols],
    )
    rows = violation_unpivot(
        per_file.withColumnRenamed("report_date", "date").withColumnRenamed("code", "location_code"),
        keep=("source_file", "date", "location_code", "landed_at", "line_no"),
    ).select(
        *VIOLATION_KEY,
        F.col("count").try_cast("int").alias("count"),
        "landed_at",
        "source_file",
        "line_no",
    )
    return LoadResult(rows, quarantine, [parsed])


# --------------------------------------------------------------- signal feed
def _label_map():
    return F.create_map(*[x for label, cat in SIGNAL_OUTCOME_LABELS for x in (F.lit(label), F.lit(cat))])


def conform_client_summary(lines: DataFrame) -> LoadResult:
    """Client-summary lines to violation rows, one per line (repeats kept).

    The code is the label's leading number written without leading zeros; the
    ``All Locations`` total (code 0) is skipped.  Lines without a code, with an
    unknown outcome label, without details or with an unreadable count go to
    quarantine.
    """
    code = leading_location_id("locations")
    cat = F.try_element_at(_label_map(), F.col("i_order_by"))
    count = grouped_integer("detail_count", "int")
    typed = lines.select(
        "source_file",
        "line_no",
        "landed_at",
        "cam_type",
        F.col("report_date").alias("date"),
        code.alias("code"),
        cat.alias("violation_cat"),
        F.col("vc_description").alias("details"),
        count.alias("count"),
    )
    reason = (
        F.when(F.col("code").isNull(), F.lit("no_location_code"))
        .when(F.col("code") == 0, F.lit(None))
        .when(F.col("violation_cat").isNull(), F.lit("unknown_category"))
        .when(F.col("details").isNull(), F.lit("null_details"))
        .when(F.col("count").isNull(), F.lit("bad_count"))
    )
    quarantine = quarantine_rows(typed, "client_summary_lines", reason, day=F.col("date"))
    rows = typed.where(reason.isNull() & (F.col("code") != 0)).select(
        "source_file",
        "line_no",
        "landed_at",
        "cam_type",
        "date",
        F.col("code").cast("string").alias("location_code"),
        "count",
        "violation_cat",
        "details",
    )
    return LoadResult(rows, quarantine, [typed])


def landed_client_summary(spark: SparkSession, root: str) -> DataFrame:
    """Signal-feed client-summary lines with the columns the jobs use."""
    return landed(spark, root, "client_summary_lines").select(
        "cam_type", "report_date", "source_file", "landed_at", "line_no",
        "locations", "detail_count", "i_order_by", "vc_description",
    )


# ---------------------------------------------------------------------- load
def violation_rows(lane_lines: DataFrame, client_lines: DataFrame) -> TableLoad:
    """Both feeds' violation rows; the signal feed wins a conflict."""
    speed = speed_violations(lane_lines)
    signal = conform_client_summary(client_lines)
    columns = VIOLATIONS.column_names
    lines = speed.rows.select(*columns, version(SPEED_PRIORITY)).unionByName(
        signal.rows.select(*columns, version(SIGNAL_PRIORITY))
    )
    quarantine = speed.quarantine.unionByName(signal.quarantine)
    return TableLoad(VIOLATIONS, lines, quarantine, speed.shared + signal.shared)


def violation_load(spark: SparkSession, root: str, s: str | None = None, e: str | None = None) -> TableLoad:
    """The violations fact for days ``s``..``e`` (default all) and its quarantine."""
    lanes = landed_lane_lines(spark, root).where(in_range(F.col("report_date"), s, e))
    clients = landed_client_summary(spark, root).where(in_range(F.col("report_date"), s, e))
    return violation_rows(lanes, clients)


def load_violations(spark: SparkSession, root: str) -> DataFrame:
    """Daily outcome counts per camera from both feeds, one row per key."""
    return violation_load(spark, root).rows


def daily_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events per day, camera and outcome category, with the category name."""
    cats = F.broadcast(category_seed(spark))
    return (
        load_violations(spark, root)
        .groupBy("date", "location_code", "violation_cat")
        .agg(F.sum("count").cast("bigint").alias("events"))
        .join(cats, "violation_cat")
        .select("date", "location_code", "violation_cat", "description", "events")
    )


def issued_by_day(violations: DataFrame) -> DataFrame:
    """Category-5 (issued) counts per camera and day."""
    return (
        violations.where(F.col("violation_cat") == 5)
        .groupBy("location_code", "date")
        .agg(F.sum("count").cast("bigint").alias("issued"))
    )
