"""Warehouse writes: keyed upserts, partition scoping, idempotency and resume.

Rows built inside these tests are made up; the others come from the test tables.
"""

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from citycams.plans import violations as V
from citycams.plans import warehouse_jobs as J
from citycams.plans.amber import load_amber_rejects
from citycams.plans.ledger import financial_load, load_financials
from citycams.plans.traffic import load_traffic_counts
from citycams.plans.warehouse_jobs import WarehouseLoader, keyed_upsert
from citycams.schemas import AMBER_TIME_REJECTS, FINANCIAL, TRAFFIC_COUNTS, VIOLATIONS
from citycams.sinks.warehouse import Warehouse, split_conforming

D = dt.date


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def vio(spark, rows):
    return spark.createDataFrame(rows, VIOLATIONS.struct)


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first = vio(spark, [(D(2023, 3, 1), "1", 1, "a", 5), (D(2023, 3, 2), "1", 1, "a", 6)])
    wh.upsert(VIOLATIONS, first)
    batch = vio(spark, [(D(2023, 3, 2), "1", 1, "a", 60), (D(2023, 3, 2), "2", 5, "b", 1)])
    wh.upsert(VIOLATIONS, batch)
    once = rows_of(wh.read(VIOLATIONS))
    wh.upsert(VIOLATIONS, batch)
    assert rows_of(wh.read(VIOLATIONS)) == once
    assert once == [(D(2023, 3, 1), "1", 1, "a", 5), (D(2023, 3, 2), "1", 1, "a", 60), (D(2023, 3, 2), "2", 5, "b", 1)]


def test_upsert_leaves_stored_files_alone(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root)
    wh.upsert(VIOLATIONS, vio(spark, [(D(2023, 3, 1), "1", 1, "a", 5), (D(2023, 3, 2), "1", 1, "a", 6)]))
    untouched = sorted(glob.glob(os.path.join(root, "violations", "date=2023-03-01", "*.parquet")))
    stamps = [os.path.getmtime(p) for p in untouched]
    wh.upsert(VIOLATIONS, vio(spark, [(D(2023, 3, 2), "1", 1, "a", 7)]))
    assert sorted(glob.glob(os.path.join(root, "violations", "date=2023-03-01", "*.parquet"))) == untouched
    assert [os.path.getmtime(p) for p in untouched] == stamps


def test_folding_keeps_rows_and_makes_a_reloaded_table_as_small_as_new(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for count in range(4):
        wh.upsert(VIOLATIONS, vio(spark, [(D(2023, 3, 1), "1", 1, "a", count), (None, "1", 1, "a", count)]))
    wh.upsert(VIOLATIONS, vio(spark, [(D(2023, 3, 2), "1", 1, "a", 6)]))
    before, loaded = set(wh.read(VIOLATIONS).collect()), set(wh.read(VIOLATIONS).inputFiles())
    wh.fold(VIOLATIONS)
    assert set(wh.read(VIOLATIONS).collect()) == before
    files = wh.read(VIOLATIONS).inputFiles()
    assert len(files) == 3  # one for each day, and one for rows without a day
    assert len(set(files) & loaded) == 1  # the day that was loaded once
    wh.fold(VIOLATIONS)  # nothing is left to fold
    assert wh.read(VIOLATIONS).inputFiles() == files
    assert all(os.path.exists(f"{wh.root}/{row.file}") for row in wh.folded_files(VIOLATIONS).collect())


def test_loads_after_a_fold_count_and_can_be_folded_again(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse with blanks "))
    spec = AMBER_TIME_REJECTS
    for amber in ("3.100", "3.200", "3.300", "3.400"):
        row = (7, "1", 1, dt.datetime(2023, 3, 1, 1), Decimal(amber), "A")
        wh.upsert(spec, spark.createDataFrame([row], spec.struct))
        assert rows_of(wh.read(spec)) == [row]
        wh.fold(spec)
        assert rows_of(wh.read(spec)) == [row]
    assert len(wh.read(spec).inputFiles()) == 1


def test_an_unfinished_fold_changes_nothing(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for count in (1, 2):
        wh.upsert(VIOLATIONS, vio(spark, [(D(2023, 3, 1), "1", 1, "a", count)]))
    with monkeypatch.context() as patched:
        patched.setattr(spark, "createDataFrame", lambda rows, ddl: 1 / 0 if rows else type(spark).createDataFrame(spark, rows, ddl))
        with pytest.raises(ZeroDivisionError):
            wh.fold(VIOLATIONS)
    wh.upsert(VIOLATIONS, vio(spark, [(D(2023, 3, 1), "1", 1, "a", 3)]))
    wh.fold(VIOLATIONS)
    assert rows_of(wh.read(VIOLATIONS)) == [(D(2023, 3, 1), "1", 1, "a", 3)]


def test_relanded_key_on_another_day_leaves_no_duplicate(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    spec = AMBER_TIME_REJECTS
    old = spark.createDataFrame([(7, "1", 1, dt.datetime(2023, 3, 1, 1), Decimal("3.100"), "A")], spec.struct)
    new = spark.createDataFrame([(7, "1", 1, dt.datetime(2023, 4, 9, 1), Decimal("3.200"), "A")], spec.struct)
    wh.upsert(spec, old)
    wh.upsert(spec, new)
    got = rows_of(wh.read(spec))
    assert got == [(7, "1", 1, dt.datetime(2023, 4, 9, 1), Decimal("3.200"), "A")]


def landed_parts(spark, source, table, halves):
    """Two landing folders: the first lacks the later half of one table's lines."""
    lines = spark.read.parquet(f"{source}/{table}.parquet")
    roots = []
    for half in halves:
        root = tempfile.mkdtemp(prefix="landing-")
        for path in glob.glob(f"{source}/*.parquet"):
            if os.path.basename(path) != f"{table}.parquet":
                os.symlink(path, os.path.join(root, os.path.basename(path)))
        lines.where(half).write.parquet(f"{root}/{table}.parquet")
        roots.append(root)
    return roots


@pytest.mark.parametrize("late_first", [False, True])
def test_amber_events_that_land_later_are_all_loaded(spark, sf001, late_first):
    late = F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0
    parts = landed_parts(spark, sf001, "amber_lines", [late, ~late] if late_first else [~late, late])
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for root in parts:
        WarehouseLoader(spark, root, warehouse).load_amber_rejects()
    expected = rows_of(load_amber_rejects(spark, sf001))
    assert rows_of(warehouse.read(AMBER_TIME_REJECTS)) == expected
    files = glob.glob(f"{warehouse.path(AMBER_TIME_REJECTS.name)}/*.parquet")
    for root in parts:  # all files are known: nothing is written again
        WarehouseLoader(spark, root, warehouse).load_amber_rejects()
    assert glob.glob(f"{warehouse.path(AMBER_TIME_REJECTS.name)}/*.parquet") == files


def test_days_without_rows_are_picked_up_when_they_land(spark, sf0001):
    early = F.col("report_date") <= F.lit("2023-04-15").cast("date")
    first, _ = landed_parts(spark, sf0001, "lane_lines", [early, ~early])
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    only_lanes = spark.read.parquet(f"{sf0001}/client_summary_lines.parquet").limit(0)
    roots = []
    for lanes in (f"{first}/lane_lines.parquet", f"{sf0001}/lane_lines.parquet"):
        root = tempfile.mkdtemp(prefix="landing-")
        os.symlink(lanes, f"{root}/lane_lines.parquet")
        only_lanes.write.parquet(f"{root}/client_summary_lines.parquet")
        roots.append(root)
    for root in roots:
        WarehouseLoader(spark, root, warehouse).load_violations("2023-03-01", "2023-06-28")
    assert rows_of(warehouse.read(VIOLATIONS)) == rows_of(V.load_violations(spark, roots[1]))


def test_loaded_days_are_skipped_unless_forced(spark, sf0001):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    loader = WarehouseLoader(spark, sf0001, warehouse)
    loader.load_traffic_counts("2023-03-01", "2023-03-31")
    stored = warehouse.versions(TRAFFIC_COUNTS).count()
    loader.load_traffic_counts("2023-03-01", "2023-03-31")
    assert warehouse.versions(TRAFFIC_COUNTS).count() == stored
    once = rows_of(warehouse.read(TRAFFIC_COUNTS))
    loader.load_traffic_counts("2023-03-01", "2023-03-31", force=True)
    assert warehouse.versions(TRAFFIC_COUNTS).count() == 2 * stored
    assert rows_of(warehouse.read(TRAFFIC_COUNTS)) == once


def test_one_programme_or_all_give_the_same_financial_table(spark, sf0001):
    together, apart = (Warehouse(spark, tempfile.mkdtemp(prefix="wh-")) for _ in range(2))
    WarehouseLoader(spark, sf0001, together).load_financials()
    for program in ("SC", "OH", "RL"):
        WarehouseLoader(spark, sf0001, apart).load_financials(program=program)
    assert rows_of(apart.read(FINANCIAL)) == rows_of(together.read(FINANCIAL))
    with pytest.raises(ValueError, match="unknown camera programme"):
        WarehouseLoader(spark, sf0001, apart).load_financials(program="XX")


@pytest.mark.parametrize("order", [("OH", None), ("SC", "RL", None), (None, "SC"), ("RL", "SC", "OH")])
def test_programmes_load_in_any_order_without_force(spark, sf001, order):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    loader = WarehouseLoader(spark, sf001, warehouse)
    for program in order:
        loader.load_financials(program=program)
    expected = rows_of(financial_load(spark, sf001, complete=True).rows)
    assert rows_of(warehouse.read(FINANCIAL)) == expected
    stored, left_out = warehouse.versions(FINANCIAL).count(), warehouse.quarantine().count()
    loader.load_financials(program=order[0])
    loader.load_financials()
    assert (warehouse.versions(FINANCIAL).count(), warehouse.quarantine().count()) == (stored, left_out)


def test_a_load_without_a_range_reads_only_its_own_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="landing-")
    for table in ("workbook_rows", "signal_traffic_lines"):
        os.symlink(f"{sf0001}/{table}.parquet", f"{root}/{table}.parquet")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    WarehouseLoader(spark, root, warehouse, check=False).load_traffic_counts()
    assert rows_of(warehouse.read(TRAFFIC_COUNTS)) == rows_of(load_traffic_counts(spark, sf0001))


def test_a_second_refresh_changes_no_number(spark, odd):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first = {r.table_name: (r.rows, r.quarantined) for r in WarehouseLoader(spark, odd, warehouse).refresh().collect()}
    second = {r.table_name: (r.rows, r.quarantined) for r in WarehouseLoader(spark, odd, warehouse).refresh().collect()}
    assert first == second and len(first) == 7
    assert first["violation_categories"] == (6, 0)
    forced = WarehouseLoader(spark, odd, warehouse).refresh(force=True)
    assert {r.table_name: (r.rows, r.quarantined) for r in forced.collect()} == first
    # Every landed ledger line of the programmes is stored as a version or quarantined.
    ledger = financial_load(spark, odd).lines.distinct()
    left_out = warehouse.quarantine().where("table_name = 'financial'").count()
    assert warehouse.versions(FINANCIAL).distinct().count() + left_out == ledger.count()


def test_missing_cameras_can_fail_the_build(spark, sf0001):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    day = dt.date(2023, 3, 1)
    warehouse.upsert(VIOLATIONS, vio(spark, [(day, "no such camera", 5, "a", 1)]))
    loader = WarehouseLoader(spark, sf0001, warehouse)
    missing = {(r.fact_table, r.key_column, r.key_value) for r in loader.load_cam_locations().collect()}
    assert ("violations", "location_code", "no such camera") in missing
    with pytest.raises(ValueError, match="no such camera"):
        loader.load_cam_locations(strict=True)


def test_registered_loads_return_what_they_stored(spark, sf0001):
    assert rows_of(J.store_violations(spark, sf0001)) == rows_of(V.load_violations(spark, sf0001))
    assert rows_of(J.store_financials(spark, sf0001)) == rows_of(load_financials(spark, sf0001))
    assert rows_of(J.store_amber_rejects(spark, sf0001)) == rows_of(load_amber_rejects(spark, sf0001))


def test_rows_of_a_wrong_type_are_quarantined(spark):
    rows = spark.createDataFrame([("7", "ok"), ("x", "bad type"), (None, "no key")], "violation_cat string, description string")
    good, bad = split_conforming(rows, wh_spec("violation_categories"))
    assert rows_of(good) == [(7, "ok")]
    assert sorted(r.reasons for r in bad.collect()) == [["violation_cat_bad_type"], ["violation_cat_not_null"]]


def test_unreadable_lane_counts_are_left_out(spark):
    """Made-up lane lines: empty counts are 0, others must be numbers."""
    line = "SC1\tplace\t1\t" + "\t".join(["5"] * 14) + "\t"
    cases = [line, line.replace("\t5", "\t", 14), line.replace("\t5", "\tn/a", 14)]
    rows = [(f"f{n}", 3, dt.date(2023, 3, 1), dt.datetime(2023, 3, 2), text) for n, text in enumerate(cases)]
    lanes = spark.createDataFrame(
        rows, "source_file string, line_no int, report_date date, landed_at timestamp_ntz, line string"
    )
    result = V.speed_violations(lanes)
    assert {r["count"] for r in result.rows.where("source_file = 'f0'").collect()} == {5}
    assert {r["count"] for r in result.rows.where("source_file = 'f1'").collect()} == {0}
    assert [(r.source_file, r.reason) for r in result.quarantine.collect()] == [("f2", "bad_count")]


def wh_spec(name):
    from citycams.schemas import WAREHOUSE_TABLES

    return next(t for t in WAREHOUSE_TABLES if t.name == name)


def test_keyed_upsert_batch_replaces_target_rows(spark, sf001):
    lanes, clients = V.landed_lane_lines(spark, sf001), V.landed_client_summary(spark, sf001)
    in_target = (
        F.col("report_date").between(F.lit("2023-03-01").cast("date"), F.lit("2023-04-30").cast("date"))
        & (F.col("landed_at") < F.lit("2023-05-01").cast("timestamp_ntz"))
    )
    target = V.violation_rows(lanes.where(in_target), clients.where(in_target)).rows
    batch = V.violation_rows(lanes.where(~in_target), clients.where(~in_target)).rows
    key = list(VIOLATIONS.key)
    expected = batch.unionByName(target.join(batch.select(*key), key, "left_anti"))
    assert rows_of(keyed_upsert(spark, sf001)) == rows_of(expected)


def test_financial_keys_that_lines_share_are_reported(spark, sf001):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    WarehouseLoader(spark, sf001, warehouse).load_financials()
    lines = financial_load(spark, sf001).lines
    shared = lines.groupBy(*FINANCIAL.key).agg(F.count_distinct("version").alias("n")).where("n > 1")
    assert rows_of(warehouse.collapsed_keys(FINANCIAL)) == rows_of(shared)


def test_export_to_sql_database_reads_back_every_row(spark, sf0001):
    from citycams.plans.warehouse_jobs import warehouse_export_sql

    got = {r.table_name: (r.warehouse_rows, r.db_rows) for r in warehouse_export_sql(spark, sf0001).collect()}
    assert len(got) == 7
    assert all(w == d for w, d in got.values())
    assert got["violation_categories"] == (6, 6)
