"""Periods, bursts, level shifts and review delays against plain loops and worked examples.

The rows built here are made up for the tests.
"""

import datetime as dt
import json
import math
import os
import random
import tempfile
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from citycams.operators.level_shifts import level_shifts
from citycams.operators.periods import bursts, merged_periods
from citycams.plans.amber import load_amber_rejects
from citycams.plans.cameras import camera_history, signal_camera_records, speed_camera_records
from citycams.plans.reviews import review_delays
from citycams.streaming.loads import stream_amber_sessions_into

DAY = dt.date(2023, 3, 1)


def at(hour, minute=0, day=1):
    return dt.datetime(2023, 3, day, hour, minute)


def best_split(counts, least=7):
    """The starts of the best segments, by trying every split."""
    n = len(counts)
    noise = Fraction(sum((a - b) ** 2 for a, b in zip(counts, counts[1:])), n - 1) / 2
    found = []
    for size in range(n // least):
        for cuts in combinations(range(least, n - least + 1), size):
            edges = (0, *cuts, n)
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
                spread = sum(sum(c * c for c in p) - Fraction(sum(p) ** 2, len(p)) for p in parts)
                found.append((round(float(spread) + 2 * len(parts) * float(noise) * math.log(n), 6), len(parts), cuts))
    return min(found)[2]


def test_level_shifts_equal_the_best_of_all_splits(spark):
    draw = random.Random(5)
    series = {
        "steady": [50] * 20,
        "one step": [10, 12] * 5 + [90, 93] * 5,
        "even": [0] * 7 + [9] * 7 + [0] * 7 + [9] * 7,
        "two equal splits": [0] * 7 + [5] + [10] * 7,
        "short": [1] * 6 + [99] * 7,
    }
    for number in range(12):
        levels = [draw.randrange(0, 2_000_000_000, 1_000) for _ in range(3)] if number % 2 else [5, 9, 7]
        series[f"random {number}"] = [draw.choice(levels[i // 9 % 3 :]) + draw.randrange(4) for i in range(draw.randrange(14, 30))]
    rows = [(name, DAY + dt.timedelta(2 * i), c) for name, counts in series.items() for i, c in enumerate(counts)]
    days = spark.createDataFrame([*rows, ("steady", DAY + dt.timedelta(1), None)], "name string, date date, count int")
    got = sorted(tuple(r) for r in level_shifts(days, "name").collect())
    expected = []
    for name, counts in series.items():
        cuts = best_split(counts) if len(counts) >= 14 else ()
        edges = (0, *cuts, len(counts))
        means = [sum(counts[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
        expected += [(name, DAY + dt.timedelta(2 * c), *means[i : i + 2]) for i, c in enumerate(cuts)]
    assert got == sorted(expected)
    assert ("one step", DAY + dt.timedelta(20), 11.0, 91.5) in got
    assert level_shifts(days.limit(0), "name").count() == 0


def runs_of(events, gap):
    """Bursts by a plain loop over sorted events."""
    runs = []
    for key, time in sorted(events):
        if runs and runs[-1][0] == key and time - runs[-1][2] <= gap:
            runs[-1][2:] = [time, runs[-1][3] + 1]
        else:
            runs.append([key, time, time, 1])
    return [tuple(run) for run in runs]


def test_bursts_join_across_midnight_and_at_the_exact_gap(spark):
    events = [("a", at(8)), ("a", at(9)), ("a", at(10, 1)), ("a", at(23, 30)), ("a", at(0, 30, 2)), ("b", at(8)), ("b", at(8))]
    rows = spark.createDataFrame([*events, (None, at(8)), ("b", None)], "site string, time timestamp_ntz")
    got = sorted(tuple(r) for r in bursts(rows, "site", "time", 60).collect())
    assert got == runs_of(events, dt.timedelta(hours=1))
    assert got[0] == ("a", at(8), at(9), 2) and got[2] == ("a", at(23, 30), at(0, 30, 2), 2)


def test_streamed_bursts_are_the_same_after_a_restart(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/amber_lines.parquet")
    land, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    late = F.pmod(F.xxhash64("event_number"), F.lit(2)) == 0
    for part in (~late, late):
        lines.where(part).coalesce(1).write.mode("append").parquet(os.path.join(land, "amber_lines"))
        got = stream_amber_sessions_into(spark, land, out, gap_minutes=600)
    stored = load_amber_rejects(spark, sf0001).where("location_code is not null")
    events = [(r.location_code, r.violation_date) for r in stored.collect()]
    assert sorted(tuple(r) for r in got.collect()) == runs_of(events, dt.timedelta(minutes=600))


def listing(*cameras):
    entries = [{"Value": str(i), "Description": text} for i, text in enumerate(cameras)]
    return json.dumps({"Parameters": [{"ParmTitle": "Violation Locations", "ParmList": entries}]})


def test_speed_cameras_end_with_the_first_list_that_lacks_them(spark):
    name = "LOCATION PERFORMANCE DETAIL"
    rows = [
        (1, name, at(1), listing("A1 - 5 OAK ST", "B2 - 9 ELM ST")),
        (2, name, at(2), listing("A1 - 5 OAK ST")),
        (3, name, at(3), json.dumps({"Message": "An error has occurred"})),
        (4, name, at(4), listing("A1 - 6 OAK ST", "B2 - 9 ELM ST")),
        (5, name, at(4), listing("A1 - 7 OAK ST", "B2 - 9 ELM ST")),
        (6, "ANOTHER REPORT", at(5), listing("C3 - 1 ASH ST")),
    ]
    definitions = spark.createDataFrame(rows, "def_id long, report_name string, fetched_at timestamp_ntz, body string")
    records = speed_camera_records(definitions)
    periods = merged_periods(records, ["feed", "location_code"], ["cam_type", "address", "speed_limit", "status"])
    got = sorted(tuple(r) for r in periods.select("location_code", "valid_from", "valid_to", "address").collect())
    assert got == [
        ("A1", at(1), at(4), "5 OAK ST"),
        ("A1", at(4), None, "7 OAK ST"),
        ("B2", at(1), at(2), "9 ELM ST"),
        ("B2", at(4), None, "9 ELM ST"),
    ]


def test_signal_cameras_keep_a_state_until_a_page_differs(spark):
    def page(status, code="1001"):
        fields = [f"Site Code: {code}", "5 OAK ST", "Jurisdiction: B", "Date Created: 1", "Created By: x", "Effective Date: 2"]
        return f"<p>{'  '.join([*fields, 'Speed Limit: 30', f'Status: {status}'])}</p>CityRL"

    rows = [(1, at(1), page("Active")), (2, at(2), page("Active")), (3, at(3), page("Closed")), (4, at(3), page("Active")), (5, at(4), page("Closed"))]
    pages = spark.createDataFrame([*rows, (6, at(5), "<p>nothing</p>")], "page_id long, fetched_at timestamp_ntz, html string")
    periods = merged_periods(signal_camera_records(pages), ["location_code"], ["status"])
    assert sorted(tuple(r) for r in periods.collect()) == [("1001", at(1), at(4), "Active"), ("1001", at(4), None, "Closed")]


def test_camera_periods_do_not_overlap(spark, sf001):
    periods = defaultdict(list)
    for row in camera_history(spark, sf001).collect():
        periods[row.feed, row.location_code].append((row.valid_from, row.valid_to or dt.datetime.max))
    assert {feed for feed, _ in periods} == {"signal", "speed"}
    for held in periods.values():
        held.sort()
        assert all(start < end for start, end in held)
        assert all(end <= start for (_, end), (start, _) in zip(held, held[1:]))


def test_review_delays_are_values_that_occur(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    delays = [*range(1, 20), -3]
    rows = [("RL", "07 - OAK ST", DAY + dt.timedelta(20), d) for d in delays] + [("RL", "no code", DAY, 4), ("OH", "7 - X", DAY, None)]
    lines = spark.createDataFrame(rows, "cam_type string, location string, report_date date, days int")
    text = F.date_format(F.expr("date_sub(report_date, days)"), "MM/dd/yyyy")
    empty = {c: F.lit(None).cast(t) for c, t in (("line_no", "int"), ("landed_at", "timestamp_ntz"), ("disapproved", "int"), ("approved", "int"))}
    named = {"source_file": F.lit("f"), "review_status": F.lit(None).cast("string"), "vio_date": text}
    lines.withColumns(empty | named).write.parquet(f"{root}/review_lines.parquet")
    got = sorted((tuple(r) for r in review_delays(spark, root).collect()), key=str)
    assert got == [("RL", "7", DAY, 20, 9, 18, 19), ("RL", None, DAY, 1, 4, 4, 4)]
