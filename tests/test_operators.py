"""Literal cases for the transforms, on small made-up rows built here."""

import datetime as dt

from citycams.operators.dedup import latest_per_key
from citycams.operators.geocode import geocode
from citycams.operators.reshape import violation_unpivot
from citycams.operators.rollups import activity_span, lane_rollup
from citycams.sources.lane_report import COUNT_COLUMNS

D = dt.date


def lanes(spark, rows):
    cols = ["source_file", "line_no", "report_date", "location_code", "location_description", "lane"]
    data = []
    for r in rows:
        counts = list(r[6:]) + [None] * (len(COUNT_COLUMNS) - len(r[6:]))
        data.append(tuple(r[:6]) + tuple(counts))
    ddl = ", ".join(
        ["source_file string", "line_no int", "report_date date", "location_code string",
         "location_description string", "lane int"] + [f"{c} bigint" for c in COUNT_COLUMNS]
    )
    return spark.createDataFrame(data, ddl)


def test_lane_rollup_sums_nulls_to_zero_and_takes_first_description(spark):
    df = lanes(
        spark,
        [
            ("f", 3, D(2023, 3, 1), "SC1", None, 1, 3, None),
            ("f", 4, D(2023, 3, 1), "SC1", "Main St", 2, None, None),
            ("f", 5, D(2023, 3, 1), "SC1", "Other", 3, None, None),
            ("f", 6, D(2023, 3, 1), None, "dropped", 1, 100, 100),
        ],
    )
    out = lane_rollup(df).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.location_code, row.location_description, row.vehicle_count, row.event_count) == ("SC1", "Main St", 3, 0)


def test_violation_unpivot_gives_ten_rows_and_keeps_zeros(spark):
    df = lane_rollup(lanes(spark, [("f", 3, D(2023, 3, 1), "SC1", "x", 1, 5, 0, 0, 0, 0, 0)]))
    out = violation_unpivot(df).collect()
    assert len(out) == 10
    assert sorted({r.violation_cat for r in out}) == [1, 2, 3, 4, 5]
    assert all(r["count"] == 0 for r in out)


def test_latest_per_key_uses_the_whole_order(spark):
    df = spark.createDataFrame(
        [
            ("k", 1, "a", 1, 10),
            ("k", 2, "a", 1, 20),
            ("k", 2, "b", 1, 30),
            ("k", 2, "b", 2, 40),
            ("j", 1, "z", 9, 50),
        ],
        "key string, priority int, source_file string, line_no int, value int",
    )
    got = {r.key: r.value for r in latest_per_key(df, ["key"], ["priority", "source_file", "line_no"]).collect()}
    assert got == {"k": 40, "j": 50}


def test_activity_span_falls_back_to_violations_only_without_traffic(spark):
    traffic = spark.createDataFrame(
        [("A", D(2020, 2, 1), 5), ("C", D(2020, 2, 1), 1)], "location_code string, date date, count int"
    )
    violations = spark.createDataFrame(
        [("A", D(2020, 1, 1)), ("A", D(2020, 3, 1)), ("B", D(2020, 1, 1)), ("B", D(2020, 1, 3)), ("B", D(2020, 1, 2))],
        "location_code string, date date",
    )
    got = {r.location_code: (r.first_day, r.last_day) for r in activity_span(traffic, violations).collect()}
    assert got == {
        "A": (D(2020, 2, 1), D(2020, 2, 1)),
        "B": (D(2020, 1, 1), D(2020, 1, 3)),
        "C": (D(2020, 2, 1), D(2020, 2, 1)),
    }


def test_geocode_takes_first_candidate_above_threshold(spark):
    addresses = spark.createDataFrame([("1 A St",), ("2 B St",), ("3 C St",), (None,)], "address string")
    answers = spark.createDataFrame(
        [
            ("1 A ST, Harbor City, MD", 1, 80.0, -76.6, 39.3),
            ("1 A ST, Harbor City, MD", 2, 95.0, -76.5, 39.2),
            ("2 B ST, Harbor City, MD", 1, 80.01, -76.61, 39.31),
        ],
        "query string, rank int, score double, x double, y double",
    )
    got = {r.address: (r.lat, r.long) for r in geocode(addresses, answers).collect()}
    assert got == {"1 A St": (None, None), "2 B St": (39.31, -76.61), "3 C St": (None, None)}
