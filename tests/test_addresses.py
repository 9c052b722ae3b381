"""Similar addresses, addresses as of a day, and officers at two places, against plain loops.

Addresses, officers and periods built here are made up.
"""

import datetime as dt
import itertools
import random

import pytest

from citycams.operators.similar_text import most_similar
from citycams.plans import cameras, traffic

D = dt.date


def similarity(one, other):
    a, b = ({text[n : n + 3] for n in range(len(text) - 2)} for text in (one, other))
    return len(a & b) / len(a | b) if a and b else 0


def plain_best(texts, candidates, least):
    best = {}
    for text in texts:
        found = min(((-similarity(text, c), c) for c in candidates), default=(0, None))
        if -found[0] >= least:
            best[text] = (found[1], -found[0])
    return best


@pytest.mark.parametrize("least", [0.2, 0.5, 0.8, 1.0])
def test_most_similar_equals_comparing_all_pairs(spark, least):
    choose = random.Random(7)
    made = ["".join(choose.choices("ABC", k=choose.randint(0, 12))) for _ in range(250)] + ["ÄÖÜß 漢字🙂", "ÄÖÜß 漢字"]
    texts, candidates = set(made[:130] + made[-1:]), set(made[100:])
    frames = [spark.createDataFrame([(t, 0) for t in [*side, None, *list(side)[:3]]], "text string, piece int") for side in (texts, candidates)]
    found = {r.text: (r.matched, r.similarity) for r in most_similar(*frames, least).collect()}
    assert found == plain_best(texts, candidates, least)


def test_most_similar_needs_a_limit_and_takes_empty_tables(spark):
    none = spark.createDataFrame([], "text string")
    assert most_similar(none, none, 0.5).collect() == []
    with pytest.raises(ValueError, match="least similarity"):
        most_similar(none, none, 0)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lost_addresses_get_the_most_similar_placed_one(spark, request, which):
    root = request.getfixturevalue(which)
    city = ", Harbor City, MD"
    first = {}
    for r in spark.read.parquet(f"{root}/geocode_results.parquet").collect():
        first[r.query] = min(first.get(r.query, (r.rank, -r.score, r.x, r.y)), (r.rank, -r.score, r.x, r.y))
    placed = {q.removesuffix(city): (a[3], a[2]) for q, a in first.items() if -a[1] > 80 and q.endswith(city)}
    joined = cameras.geocode_join(spark, root).collect()
    lost = {r.address: r.query.removesuffix(city) for r in joined if r.lat is None}
    best = plain_best(set(lost.values()), set(placed), 0.5)
    expected = {}
    for address, text in lost.items():
        match, value = best.get(text, (None, None))
        expected[address] = (match and match + city, value, *placed.get(match, (None, None)))
    frame = cameras.address_match(spark, root)
    assert {r.address: tuple(r)[1:] for r in frame.collect()} == expected and any(v[0] for v in expected.values())
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_counts_take_the_address_of_their_day(spark):
    counts = spark.createDataFrame(
        [("1", D(2023, 3, d), d) for d in (1, 2, 3, 9)] + [("01", D(2023, 3, 2), 5), (None, D(2023, 3, 2), 6)],
        "location_code string, date date, count int",
    )
    reports = spark.createDataFrame(
        [("1", D(2023, 3, 2), "old"), ("1", D(2023, 3, 5), "new"), ("1", D(2023, 3, 10), "later"), ("2", D(2023, 3, 1), "x")],
        "location_code string, date date, address string",
    )
    found = traffic.with_address_as_of(counts, reports).collect()
    assert sorted((str(r.location_code), r.date.day, r["count"], r.address, r.reported_on and r.reported_on.day) for r in found) == [
        ("01", 2, 5, None, None),
        ("1", 1, 1, None, None),
        ("1", 2, 2, "old", 2),
        ("1", 3, 3, "old", 2),
        ("1", 9, 9, "new", 5),
        ("None", 2, 6, None, None),
    ]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_addresses_as_of_equal_a_plain_loop(spark, request, which):
    root = request.getfixturevalue(which)
    reports = {}

    def add(code, address, row):
        if code and address:
            version = (row.landed_at, row.source_file, -row.line_no, address)
            days = reports.setdefault(code, {})
            days[row.report_date] = max(days.get(row.report_date, version), version)

    for row in spark.read.parquet(f"{root}/lane_lines.parquet").collect():
        fields = row.line.replace(",", "").split("\t")
        if row.line_no > 2 and len(fields) >= 18:
            add(fields[0].strip(), fields[1].strip(), row)
    for row in spark.read.parquet(f"{root}/client_summary_lines.parquet").collect():
        code, separator, address = (row.locations or "").partition(" - ")
        if separator and code.isascii() and code.isdigit():
            add(code.lstrip("0") or "0", address.strip(), row)
    expected = []
    for row in traffic.load_traffic_counts(spark, root).collect():
        days = [day for day in reports.get(row.location_code, {}) if day <= row.date]
        last = max(days, default=None)
        expected.append((*row, last and reports[row.location_code][last][3], last))
    assert sorted(map(str, map(tuple, traffic.address_as_of(spark, root).collect()))) == sorted(map(str, expected))
    assert any(row[3] for row in expected)


def plain_clashes(rows):
    periods = {r for r in rows if (r[0] or "").strip() and (r[1] or "").strip() and r[2] and r[3] and r[3] > r[2]}
    found = []
    for one, other in itertools.combinations(periods, 2):
        a, b = sorted((one, other), key=lambda r: (r[2], r[3], r[1]))
        if a[0] == b[0] and a[1] != b[1] and b[2] < a[3]:
            found.append((a[0], *a[1:], *b[1:], b[2], min(a[3], b[3])))
    return sorted(found)


def test_clashes_are_found_once_each(spark):
    choose = random.Random(1)
    start = dt.datetime(2023, 3, 31)
    rows = []
    for _ in range(300):
        begin = start + dt.timedelta(hours=choose.randint(0, 200))
        end = begin + dt.timedelta(hours=choose.choice([-3, 0, 1, 5, 24, 70]))
        rows.append((choose.choice(["Ann", "Bo", "bo", " ", None]), choose.choice(["1 - A", "2 - B", "", None]), begin, end))
    frame = spark.createDataFrame([*rows, *rows[:20]], "officer string, location string, start_time timestamp_ntz, end_time timestamp_ntz")
    found = sorted(map(tuple, cameras.clashing_deployments(frame).collect()))
    assert found == plain_clashes(rows) and found


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clashes_of_the_deployment_pages(spark, request, which):
    root = request.getfixturevalue(which)
    rows = [(r.officer, r.location, r.start_time, r.end_time) for r in cameras.deployment_extract(spark, root).collect()]
    assert sorted(map(tuple, cameras.deployment_clashes(spark, root).collect())) == plain_clashes(rows)
