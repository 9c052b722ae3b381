"""Monthly outcomes by landing day, their subtotals, and near cameras, against plain loops."""

import collections
import datetime as dt
import itertools
import math
import random

import pytest

from citycams.plans import cameras, outcomes
from citycams.plans.violations import load_violations, violation_load
from citycams.schemas import MONTHLY_OUTCOMES, VIOLATIONS
from citycams.session import run_path
from citycams.sinks.warehouse import VERSION_DDL, Warehouse


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_each_landing_changes_the_totals_as_a_new_load_would(spark, request, which):
    root = request.getfixturevalue(which)
    landings = collections.defaultdict(list)
    for row in violation_load(spark, root).lines.collect():
        landings[row.version.landed_at.date()].append(row)
    current, before, expected = {}, collections.Counter(), set()
    for day in sorted(landings):
        for row in landings[day]:
            key = (row.date, row.location_code, row.violation_cat, row.details)
            rank = (row.version.priority, row.version.landed_at, row.version.source_file, row.version.line_no)
            current[key] = max(current.get(key, (rank, row["count"])), (rank, row["count"]))
        totals = collections.Counter()
        for (date, code, category, _), (_, count) in current.items():
            totals[code, date.replace(day=1), category] += count
        for group in totals:
            if totals[group] != before[group]:
                expected.add((day, *group, totals[group] - before[group], totals[group]))
        before = totals
    warehouse = Warehouse(spark, run_path(spark, "warehouse"))
    found = outcomes.outcome_deltas(spark, root, warehouse)
    assert set(map(tuple, found.collect())) == expected and expected
    stored = sorted(map(tuple, warehouse.read(MONTHLY_OUTCOMES).collect()))
    assert stored == sorted((*group, total) for group, total in before.items() if total)
    outcomes.outcome_deltas(spark, root, warehouse)
    assert sorted(map(tuple, warehouse.read(MONTHLY_OUTCOMES).collect())) == stored


def test_a_later_report_can_lower_a_total(spark):
    """Made-up lines: a re-run lowers one count, an older file and an equal one change nothing."""
    march, day = dt.date(2023, 3, 1), dt.date(2023, 3, 5)

    def line(landed, file, count, details="a", priority=1):
        version = (0, priority, dt.datetime(2023, 3, landed, 7), file, 3, 0)
        return (day, "7", 5, details, count, version)

    rows = [line(6, "f1", 10), line(6, "f2", 4, "b"), line(8, "f3", 3), line(9, "f4", 3), line(10, "f5", 99, priority=0)]
    frame = spark.createDataFrame(rows, f"{VIOLATIONS.ddl}, version {VERSION_DDL}")
    found = sorted(map(tuple, outcomes.landing_changes(frame).collect()))
    assert found == [(dt.date(2023, 3, 6), "7", march, 5, 14, 14), (dt.date(2023, 3, 8), "7", march, 5, -7, 7)]


def test_every_subtotal_equals_its_own_grouping(spark, sf0001):
    rows = outcomes.outcome_totals(spark, sf0001).collect()
    types = {}
    for row in rows:
        if row.cam_type and row.location_code:
            types.setdefault(row.location_code, set()).add(row.cam_type)
    assert all(len(found) == 1 for found in types.values())  # so the camera gives the type of each stored row
    events, codes = collections.Counter(), collections.defaultdict(set)
    for row in load_violations(spark, sf0001).collect():
        values = (*types[row.location_code], row.location_code, row.date.replace(day=1), row.violation_cat)
        for chosen in itertools.product([True, False], repeat=4):
            group = tuple(v if keep else None for v, keep in zip(values, chosen, strict=True))
            events[group] += row["count"]
            codes[group].add(row.location_code)
    assert {tuple(r)[:4]: (r.events, r.cameras) for r in rows} == {g: (events[g], len(codes[g])) for g in codes}
    assert len(rows) == len(codes)


def metres_between(a, b):
    (lat, long), (lat2, long2) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((long - long2) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(half))


def near(places, metres):
    pairs = {}
    for a, b in itertools.combinations(sorted(places), 2):
        if (distance := metres_between(places[a], places[b])) <= metres:
            pairs[a, b] = pytest.approx(distance, abs=0.01)
    return pairs


@pytest.mark.parametrize("centre", [(39.3, -76.6), (0.0, 180.0), (89.999, 20.0)])
def test_neighbours_equal_all_pairs(spark, centre):
    """Made-up places, also across the date line and near a pole."""
    choose = random.Random(2)
    places = {}
    for n in range(200):
        long = centre[1] + choose.uniform(-0.03, 0.03) * (1000 if centre[0] > 80 else 1)
        places[f"c{n}"] = (min(centre[0] + choose.uniform(-0.02, 0.02), 90.0), (long + 180) % 360 - 180)
    places["same"] = places["c1"]
    frame = spark.createDataFrame([(code, *place) for code, place in places.items()], "code string, lat double, long double")
    found = {(r.code_a, r.code_b): r.distance for r in cameras.neighbours(frame, 500).collect()}
    expected = near(places, 500)
    assert found == expected and ("c1", "same") in found and len(found) > 20


def test_neighbours_of_the_cameras(spark, sf001):
    places = {}
    for row in cameras.load_cam_locations(spark, sf001).collect():
        if row.lat is not None and row.long is not None:
            places[row.location_code] = (float(row.lat), float(row.long))
    found = cameras.camera_neighbours(spark, sf001)
    assert {(r.code_a, r.code_b): r.distance for r in found.collect()} == near(places, 500)
