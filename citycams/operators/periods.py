"""Join neighbouring records or events into periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_periods(records: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Join records of one key that follow each other without a gap and have equal values.

    ``records`` has ``valid_from`` (included) and ``valid_to`` (excluded, null if it still
    holds) beside the key and the values; nulls are equal.
    """
    ordered = Window.partitionBy(*key).orderBy("valid_from")
    before = F.lag(F.struct("valid_to", F.struct(*values).alias("values"))).over(ordered)
    goes_on = (before["valid_to"] == F.col("valid_from")) & before["values"].eqNullSafe(F.struct(*values))
    started = records.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    numbered = started.withColumn("number", F.sum("starts").over(ordered))
    return (
        numbered.groupBy(*key, "number", *values)
        .agg(F.max_by("valid_to", "valid_from").alias("valid_to"), F.min("valid_from").alias("valid_from"))
        .select(*key, "valid_from", "valid_to", *values)
    )


def bursts(events: DataFrame, key: str, time: str, gap_minutes: int) -> DataFrame:
    """Longest runs of events of one key that are at most ``gap_minutes`` apart.

    Returns ``first_event``, ``last_event`` and ``events`` per run.  Events are counted per
    instant and joined within each day first, so that a busy key is spread over many tasks;
    the runs of its days are then joined.  Rows with a null key or time are left out.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    runs = (
        events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(key, F.col(time).alias("first_event"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(key, "first_event", F.col("first_event").alias("last_event"), "events")
    )
    for group in ([key, F.to_date("first_event")], [key]):
        ordered = Window.partitionBy(*group).orderBy("first_event")
        near = F.col("first_event") <= F.lag("last_event").over(ordered) + gap
        started = runs.withColumn("starts", F.when(near, 0).otherwise(1))
        runs = (
            started.withColumn("number", F.sum("starts").over(ordered))
            .groupBy(*group, "number")
            .agg(
                F.min("first_event").alias("first_event"),
                F.max("last_event").alias("last_event"),
                F.sum("events").alias("events"),
            )
            .select(key, "first_event", "last_event", "events")
        )
    return runs
