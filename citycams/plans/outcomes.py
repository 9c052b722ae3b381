"""Violation outcomes per month: how each landing changed them, and all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citycams.operators.dedup import latest_per_key
from citycams.plans.common import version
from citycams.plans.violations import (
    SIGNAL_PRIORITY,
    SPEED_PRIORITY,
    conform_client_summary,
    landed_client_summary,
    landed_lane_lines,
    speed_violations,
    violation_load,
)
from citycams.schemas import MONTHLY_OUTCOMES, VIOLATIONS
from citycams.session import run_path
from citycams.sinks.warehouse import Warehouse

GROUP = ("location_code", "month", "violation_cat")


def landing_changes(lines: DataFrame) -> DataFrame:
    """What each landing day changed in the monthly totals, and the totals after it.

    ``lines`` has the columns of the violations and ``version``.  A later line replaces an
    earlier one of its key, so a landing adds the new count and takes off the old one.  Lines
    are first reduced to one per key and landing day; windows hold one row per landing day.
    """
    landed_day = F.to_date("version.landed_at").alias("landed_day")
    state = F.struct("version", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    daily = lines.groupBy(*VIOLATIONS.key, landed_day).agg(F.max(state).alias("state"))
    so_far = Window.partitionBy(*VIOLATIONS.key).orderBy("landed_day")
    current = daily.withColumn("state", F.max("state").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    change = F.col("state.count") - F.coalesce(F.lag("state.count").over(so_far), F.lit(0))
    changes = (
        current.select("landed_day", "location_code", F.trunc("date", "MM").alias("month"), "violation_cat", change.alias("delta"))
        .groupBy("landed_day", *GROUP)
        .agg(F.sum("delta").alias("delta"))
        .where("delta <> 0")
    )
    until = Window.partitionBy(*GROUP).orderBy("landed_day").rowsBetween(Window.unboundedPreceding, 0)
    return changes.withColumn("total", F.sum("delta").over(until))


def outcome_deltas(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Changes of the monthly outcome totals per landing day; stores the current totals.

    The totals go to ``monthly_outcomes`` of ``warehouse``, by default a new one.  Landing the
    same lines again changes none of them.
    """
    path = run_path(spark, "outcome-deltas")
    landing_changes(violation_load(spark, root).lines).write.parquet(path)
    changes = spark.read.parquet(path)
    last = changes.groupBy(*GROUP).agg(F.max_by("total", "landed_day").alias("events"))
    (warehouse or Warehouse(spark, run_path(spark, "warehouse"))).upsert(MONTHLY_OUTCOMES, last)
    return changes.select("landed_day", *GROUP, "delta", "total")


def outcome_totals(spark: SparkSession, root: str) -> DataFrame:
    """Events and cameras for every choice of camera type, camera, month and category.

    A column that is not chosen is null.  Rows are summed for all four columns first, so the
    16 choices multiply only these sums.
    """
    columns = [*VIOLATIONS.column_names, "cam_type"]
    speed = speed_violations(landed_lane_lines(spark, root)).rows.withColumn("cam_type", F.lit("SC"))
    signal = conform_client_summary(landed_client_summary(spark, root)).rows
    both = speed.select(*columns, version(SPEED_PRIORITY)).unionByName(signal.select(*columns, version(SIGNAL_PRIORITY)))
    month = F.trunc("date", "MM").alias("month")
    sums = (
        latest_per_key(both, VIOLATIONS.key, ["version"])
        .groupBy("cam_type", "location_code", month, "violation_cat", F.col("location_code").alias("camera"))
        .agg(F.sum("count").alias("events"))
    )
    return sums.cube("cam_type", *GROUP).agg(
        F.sum("events").alias("events"), F.count_distinct("camera").alias("cameras")
    )
