"""Streaming loads of the violations and amber facts and a running roll-up.

Each micro-batch appends its rows with their versions to a warehouse table, of which a
read takes the highest version per key.  The table therefore does not depend on arrival
order or batch sizes, replaying a batch after a failure changes nothing, and no stored
file is rewritten.  Quarantined lines go to one folder per batch; a batch that was
written to its end is not written again.  Progress lives in each query's checkpoint folder, so a restarted query
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycams.fs import exists, newest_edition, write_edition
from citycams.operators.periods import bursts
from citycams.operators.rollups import approval_rollup
from citycams.plans.amber import amber_rows
from citycams.plans.common import version
from citycams.plans.reviews import clean_reviews
from citycams.plans.violations import SIGNAL_PRIORITY, SPEED_PRIORITY, conform_client_summary, speed_violations
from citycams.schemas import AMBER_TIME_REJECTS, VIOLATIONS
from citycams.session import run_path
from citycams.sinks.warehouse import Warehouse
from citycams.streaming.sources import landed_stream


def _write_quarantine(rows: DataFrame, out: str, feed: str, batch_id: int) -> None:
    folder = f"{out}/quarantine/feed_name={feed}/batch_id={batch_id}"
    if not exists(rows.sparkSession, f"{folder}/_SUCCESS"):
        rows.write.mode("append").parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_amber_rejects_into(
    spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert amber events from the landed stream into the warehouse folder ``out``.

    Lines with a missing or unreadable event number, deployment, date or amber time are
    written to ``out``/quarantine.
    """
    warehouse = Warehouse(spark, out)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        result = amber_rows(batch)
        warehouse.append(AMBER_TIME_REJECTS, result.lines)
        _write_quarantine(result.quarantine, out, "amber_lines", batch_id)

    query = (
        landed_stream(spark, root, "amber_lines", max_files_per_trigger)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return warehouse.read(AMBER_TIME_REJECTS)


def stream_amber_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Amber fact kept current from a stream of landed amber lines."""
    return stream_amber_rejects_into(spark, root, run_path(spark, "stream-amber"))


def stream_amber_sessions_into(
    spark: SparkSession, root: str, out: str, gap_minutes: int = 60, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bursts of amber rejects at one location, from the events that a stream keeps current.

    Events that land late or again may join, part or move bursts, so these are read off the
    stored events of ``out`` after each run and not kept as state of the stream.
    """
    events = stream_amber_rejects_into(spark, root, out, max_files_per_trigger)
    return bursts(events, "location_code", "violation_date", gap_minutes)


def stream_amber_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of amber rejects at one location, a sign of a faulty signal."""
    return stream_amber_sessions_into(spark, root, run_path(spark, "stream-amber-sessions"))


def stream_violation_load_into(
    spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep ``out``/violations current from the lane and client-summary streams.

    A lane file is summed over all of its landed lines: each batch's lane
    lines are added to a line store, and the files they belong to are
    summed again from it.
    """
    columns = VIOLATIONS.column_names
    warehouse = Warehouse(spark, out)
    lane_store = f"{out}/lane_line_store"

    def on_lanes(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("source_file", "line_no", "report_date", "landed_at", "line")
        lines.write.mode("append").partitionBy("report_date").parquet(lane_store)
        files = lines.select("report_date", "source_file").distinct()
        # A file's lines share its report day: only the touched days are read.
        stored = spark.read.parquet(lane_store).join(files.select("report_date").distinct(), "report_date", "left_semi")
        touched = stored.join(files, ["report_date", "source_file"], "left_semi")
        result = speed_violations(touched)
        # All lines of a file share one rank; a sum computed again replaces its earlier
        # version through the batch id.
        rows = result.rows.withColumn("line_no", F.lit(0))
        warehouse.append(VIOLATIONS, rows.select(*columns, version(SPEED_PRIORITY, batch_id)))
        own = result.quarantine.join(lines.select("source_file", "line_no"), ["source_file", "line_no"], "left_semi")
        _write_quarantine(own, out, "lane_lines", batch_id)

    def on_clients(batch: DataFrame, batch_id: int) -> None:
        result = conform_client_summary(batch)
        warehouse.append(VIOLATIONS, result.rows.select(*columns, version(SIGNAL_PRIORITY)))
        _write_quarantine(result.quarantine, out, "client_summary_lines", batch_id)

    for name, handler in (("lane_lines", on_lanes), ("client_summary_lines", on_clients)):
        query = (
            landed_stream(spark, root, name, max_files_per_trigger)
            .writeStream.foreachBatch(handler)
            .option("checkpointLocation", f"{out}/_checkpoint_{name}")
            .trigger(availableNow=True)
            .start()
        )
        _run(query)
    return warehouse.read(VIOLATIONS)


def stream_violation_load(spark: SparkSession, root: str) -> DataFrame:
    """Violations fact kept current from streams of lane and client-summary lines."""
    return stream_violation_load_into(spark, root, run_path(spark, "stream-violations"))


def stream_review_rollup_into(
    spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running approval totals per type, violation day and status.

    The aggregation state lives in the checkpoint; no watermark is set, so a
    line landing weeks after its day still counts.  Each trigger writes the
    complete, small result table.
    """
    path = f"{out}/review_rollup"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_edition(batch, path)

    reviews = clean_reviews(landed_stream(spark, root, "review_lines", max_files_per_trigger))
    totals = approval_rollup(reviews, by_type=True)
    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(newest_edition(spark, path))


def stream_review_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Approval roll-up kept current from a stream of review lines."""
    return stream_review_rollup_into(spark, root, run_path(spark, "stream-reviews"))
