"""Streaming loads converge to the batch loads whatever the arrival order."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from citycams.plans.amber import load_amber_rejects
from citycams.plans.reviews import approval_rollup
from citycams.plans.violations import load_violations
from citycams.streaming.loads import (
    stream_amber_rejects_into,
    stream_review_rollup_into,
    stream_violation_load_into,
)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def land_in_parts(spark, src_root, dst_root, name, parts, reverse=False):
    """Write ``name`` into ``dst_root/name/`` as separate files, one per part.

    Parts are written one after another, so a file stream picks them up in
    that order.
    """
    df = spark.read.parquet(os.path.join(src_root, f"{name}.parquet"))
    for i in (reversed(range(len(parts))) if reverse else range(len(parts))):
        df.where(parts[i]).coalesce(1).write.mode("append").parquet(os.path.join(dst_root, name))


def test_amber_stream_in_reverse_landing_order_equals_batch(spark, sf001):
    land = tempfile.mkdtemp(prefix="landing-")
    cut = F.lit("2023-05-01").cast("timestamp_ntz")
    land_in_parts(spark, sf001, land, "amber_lines", [F.col("landed_at") < cut, F.col("landed_at") >= cut], reverse=True)
    out = tempfile.mkdtemp(prefix="stream-")
    got = stream_amber_rejects_into(spark, land, out, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(load_amber_rejects(spark, sf001))


def test_violation_stream_sums_a_file_split_across_batches(spark, sf001):
    land = tempfile.mkdtemp(prefix="landing-")
    odd = (F.col("line_no") % 2) == 1
    land_in_parts(spark, sf001, land, "lane_lines", [odd, ~odd])
    land_in_parts(spark, sf001, land, "client_summary_lines", [F.col("cam_type") == "OH", F.col("cam_type") != "OH"])
    out = tempfile.mkdtemp(prefix="stream-")
    got = stream_violation_load_into(spark, land, out, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(load_violations(spark, sf001))


@pytest.mark.parametrize("folder", ["review_lines", "review_lines.parquet"])
def test_review_rollup_reads_all_files_of_a_landing_folder(spark, folder):
    land = tempfile.mkdtemp(prefix="landing-")
    lines = [("RL", "Mar  1 2023 12:11AM", " Approved ", 0, 1), ("RL", "Mar  1 2023 1:43AM", "Approved", 0, 2)]
    columns = "cam_type string, vio_date string, review_status string, disapproved int, approved int"
    for line in lines:
        spark.createDataFrame([line], columns).write.mode("append").parquet(os.path.join(land, folder))
    got = stream_review_rollup_into(spark, land, tempfile.mkdtemp(prefix="stream-"))
    assert rows_of(got) == [("RL", dt.date(2023, 3, 1), "Approved", 0, 3)]


def test_review_rollup_restart_resumes_from_saved_progress(spark, sf001):
    land = tempfile.mkdtemp(prefix="landing-")
    src = spark.read.parquet(os.path.join(sf001, "review_lines.parquet"))
    cut = F.lit("2023-05-01").cast("timestamp_ntz")
    src.where(F.col("landed_at") < cut).coalesce(1).write.parquet(os.path.join(land, "review_lines"))
    out = tempfile.mkdtemp(prefix="stream-")
    stream_review_rollup_into(spark, land, out)
    src.where(F.col("landed_at") >= cut).coalesce(1).write.mode("append").parquet(os.path.join(land, "review_lines"))
    got = stream_review_rollup_into(spark, land, out)
    expected = approval_rollup(spark, sf001, "RL").withColumn("cam_type", F.lit("RL")).unionByName(
        approval_rollup(spark, sf001, "OH").withColumn("cam_type", F.lit("OH"))
    )
    cols = ["cam_type", "vio_day", "review_status", "disapproved", "approved"]
    assert rows_of(got.select(*cols)) == rows_of(expected.select(*cols))
