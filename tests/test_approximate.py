"""Approximate and non-SQL jobs against exact brute-force answers."""

import datetime as dt
import math
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from citycams.plans.amber import approx_amber_quantiles, approx_distinct_events, load_amber_rejects
from citycams.plans.analytics import traffic_count_forecast
from citycams.plans.cameras import deployment_coverage, deployment_extract


def test_amber_quantiles_are_within_one_percent_of_rank(spark, sf001):
    exact = load_amber_rejects(spark, sf001).select("location_code", F.col("amber_time").cast("double").alias("a")).toPandas()
    approx = {r.location_code: r for r in approx_amber_quantiles(spark, sf001).collect()}
    for code, grp in exact.groupby("location_code", dropna=False):
        values = sorted(grp["a"])
        n = len(values)
        r = approx[None if (isinstance(code, float) and math.isnan(code)) else code]
        assert r.events == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_events_within_five_percent(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/amber_lines.parquet").toPandas()
    ts = pd.to_datetime(lines["vio_date"], format="%m/%d/%Y %I:%M:%S %p", errors="coerce")
    lines = lines.assign(month=ts.dt.to_period("M").dt.start_time.dt.date).dropna(subset=["month"])
    exact = lines.groupby("month").agg(distinct=("event_number", "nunique"), lines=("event_number", "size"))
    got = {r.month: r for r in approx_distinct_events(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for month, row in exact.iterrows():
        assert got[month].lines == row["lines"]
        assert abs(got[month].distinct_events - row["distinct"]) <= 0.05 * row["distinct"]


def merge_intervals(intervals):
    out = []
    for s, e in sorted(intervals):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
            out[-1][2] += 1
        else:
            out.append([s, e, 1])
    return out


def test_deployment_coverage_matches_a_plain_interval_merge(spark, sf001):
    rows = deployment_extract(spark, sf001).collect()
    by_loc = {}
    for r in rows:
        if r.start_time and r.end_time and r.end_time >= r.start_time:
            by_loc.setdefault(r.location, []).append((r.start_time, r.end_time))
    expected = sorted((loc, s, e, n) for loc, iv in by_loc.items() for s, e, n in merge_intervals(iv))
    got = sorted(tuple(r) for r in deployment_coverage(spark, sf001).collect())
    assert got == expected


def test_forecast_is_the_mean_of_recent_same_weekdays(spark):
    # Made-up traffic rows for one camera: four weeks of history.
    start = dt.date(2023, 3, 1)
    rows = [("SC1", start + dt.timedelta(days=i), 100 + i) for i in range(28)]
    root = tempfile.mkdtemp(prefix="landing-")
    books = [
        ("traffic_events", "f.xlsx", "Sheet1", 4, start, start + dt.timedelta(days=27), dt.datetime(2023, 3, 29),
         ["SC1", "desc", "", ""] + [str(c) for _, _, c in rows]),
    ]
    spark.createDataFrame(
        books,
        "report string, source_file string, sheet string, row_no int, range_start date, range_end date, "
        "landed_at timestamp_ntz, cells array<string>",
    ).write.parquet(f"{root}/workbook_rows.parquet")
    spark.createDataFrame(
        [], "cam_type string, report_date date, source_file string, landed_at timestamp_ntz, line_no int, "
        "location_code string, ddate string, veh_pass string",
    ).write.parquet(f"{root}/signal_traffic_lines.parquet")
    got = {r.date: r.forecast for r in traffic_count_forecast(spark, root).collect()}
    assert len(got) == 7
    for day, value in got.items():
        same = [c for _, d, c in rows if d.weekday() == day.weekday()]
        assert value == sum(same) / len(same)
