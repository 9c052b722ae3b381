"""Plan shape: no Python on executors, pruned scans, pushed filters."""

import pytest

from citycams.plans import amber, cameras, reviews, violations
from tests.jobs import JOBS_WITH_SQL

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
STREAMS = {"stream_amber_rejects", "stream_violation_load", "stream_review_rollup"}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS_WITH_SQL) - STREAMS))
def test_jobs_run_without_python_evaluation(spark, sf0001, name):
    plan = physical(JOBS_WITH_SQL[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_date_range_reaches_the_scan(spark, sf0001):
    plan = formatted(spark, reviews.approval_rollup(spark, sf0001, "OH", "2023-04-01", "2023-04-30"))
    pushed = next(line for line in plan.split("\n") if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(report_date,2023-04-01)" in pushed
    assert "LessThanOrEqual(report_date,2023-04-30)" in pushed
    assert "EqualTo(cam_type,OH)" in pushed
    schema = next(line for line in plan.split("\n") if line.startswith("ReadSchema"))
    assert "location" not in schema


def test_lane_scan_reads_only_needed_columns(spark, sf0001):
    plan = formatted(spark, violations.load_violations(spark, sf0001))
    schemas = [line.split("ReadSchema:")[1] for line in plan.split("\n") if line.startswith("ReadSchema")]
    lane = next(s for s in schemas if "line:string" in s)
    assert lane.strip() == "struct<report_date:date,source_file:string,line_no:int,landed_at:timestamp_ntz,line:string>"
    client = next(s for s in schemas if "locations" in s)
    assert "cam_type" not in client


def test_lane_lines_are_shuffled_once_before_the_current_rows_are_chosen(spark, sf0001):
    lanes = violations.landed_lane_lines(spark, sf0001)
    plan = physical(violations.speed_violations(lanes).rows)
    assert plan.count("Exchange hashpartitioning") == 1


def test_amber_load_scans_only_new_files(spark, sf0001):
    plan = formatted(spark, amber.amber_load(spark, sf0001, ["a.csv", "b.csv"]).lines)
    pushed = next(line for line in plan.split("\n") if line.startswith("PushedFilters"))
    assert "In(source_file, [a.csv,b.csv])" in pushed


def test_key_check_needs_few_shuffles(spark, sf0001):
    plan = physical(cameras.foreign_key_check(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") < 27
