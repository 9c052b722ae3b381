"""Jobs that combine facts, against totals and plain Python over the same tables."""

import collections

import pytest
from pyspark.sql import functions as F

from citycams.plans import analytics, cameras, traffic, violations, warehouse_jobs
from citycams.plans.amber import load_amber_rejects


@pytest.fixture(scope="module")
def issued(spark, sf0001):
    """Issued violations per camera and day, as plain Python."""
    days = collections.Counter()
    for row in violations.load_violations(spark, sf0001).collect():
        days[row.location_code, row.date] += row["count"] if row.violation_cat == 5 else 0
    return days


def test_scorecard_totals_equal_those_of_the_loads(spark, sf0001, issued):
    rows = analytics.camera_scorecard(spark, sf0001).collect()
    assert len({(r.location_code, r.month) for r in rows}) == len(rows)
    assert sum(r.issued for r in rows) == sum(issued.values())
    counts = traffic.load_traffic_counts(spark, sf0001).agg(F.sum("count")).first()[0]
    assert sum(r.vehicles for r in rows) == counts
    events = load_amber_rejects(spark, sf0001).where("location_code is not null").count()
    assert sum(r.amber_rejects for r in rows) == events
    one = rows[0].location_code
    chosen = analytics.camera_scorecard(spark, sf0001, location=f"{one},some label").collect()
    assert sorted(chosen) == sorted(r for r in rows if r.location_code == one)
    april = analytics.camera_scorecard(spark, sf0001, "2023-04-01", "2023-04-30").collect()
    assert sorted(april) == sorted(r for r in rows if r.month.month == 4)


def test_every_camera_day_is_inside_or_outside_deployments(spark, sf0001, issued):
    periods = collections.defaultdict(list)
    for d in cameras.deployment_extract(spark, sf0001).collect():
        code = d.location.strip().split(" ")[0]
        if (d.equip_type or "").strip().lower() == "mobile" and d.end_time >= d.start_time and code.isdigit():
            periods[str(int(code))].append((d.start_time.date(), d.end_time.date()))
    rows = {r.location_code: r for r in analytics.deployment_violation_overlap(spark, sf0001).collect()}
    assert set(rows) == set(periods)
    for code, spans in periods.items():
        days = {day: n for (c, day), n in issued.items() if c == code}
        inside = [n for day, n in days.items() if any(a <= day <= b for a, b in spans)]
        assert (rows[code].days_inside, rows[code].issued_inside) == (len(inside), sum(inside))
        assert rows[code].days_outside == len(days) - len(inside)
        assert rows[code].issued_outside == sum(days.values()) - sum(inside)


def test_reconciliation_adds_up(spark, sf0001, issued):
    rows = analytics.ledger_reconciliation(spark, sf0001).collect()
    assert sum(r.issued for r in rows) == sum(issued.values())
    financial = warehouse_jobs.load_program_financials(spark, sf0001).collect()
    assert sum(r.net_amount for r in rows) == sum(r.amount for r in financial)
    assert all(r.unposted == (r.issued > 0 and r.receipt_entries == 0) for r in rows)


def test_a_shared_account_appears_under_both_programmes(spark, sf001):
    rows = warehouse_jobs.load_program_financials(spark, sf001).collect()
    programs = collections.defaultdict(dict)
    for r in rows:
        programs[r.program][r.journal_entry_no, r.account_no] = tuple(r)[3:]
    shared = programs["RL"].keys() & programs["SC"].keys()
    assert shared and all(programs["RL"][key] == programs["SC"][key] for key in shared)
    only = warehouse_jobs.load_program_financials(spark, sf001, "SC").collect()
    assert {tuple(r) for r in only} == {tuple(r) for r in rows if r.program == "SC"}


def test_build_gate_names_every_missing_code(spark, sf001):
    row = warehouse_jobs.camera_build_gate(spark, sf001).first()
    missing = {r.location_code for r in cameras.orphan_locations(spark, sf001).collect()}
    assert set(row.not_located + row.not_listed) == missing and row.passed == (not missing)
    assert row.not_listed == sorted(row.not_listed)
    with pytest.raises(ValueError, match=row.not_listed[0]):
        warehouse_jobs.camera_build_gate(spark, sf001, strict=True)


def test_signal_report_values_equal_a_plain_reading(spark, sf0001):
    stored = {
        "approval_by_queue", "expired_by_location", "in_vs_out_of_city", "daily_self_test", "pending_client_approval",
    }
    lines = {(r.source_file, r.line_no): r for r in spark.read.parquet(f"{sf0001}/signal_report_lines.parquet").collect()}
    values = {}
    for (file, number), r in lines.items():
        if r.report not in stored or number == 1 or (file, 1) not in lines:
            continue
        cells = {}
        for name, cell in zip(lines[file, 1].cells, r.cells, strict=False):
            cells.setdefault((name or "").strip(), (cell or "").strip() or None)
        item = cells.get("Queue") or cells.get("TestDate")
        for name, value in cells.items():
            if value and name not in ("", "Location", "Queue", "TestDate", "Date", "Review Date"):
                key = (r.report, r.cam_type, r.report_date, cells.get("Location"), item, name)
                version = (r.landed_at, file, number, value)
                values[key] = max(values.get(key, version), version)
    found = warehouse_jobs.load_signal_reports(spark, sf0001).collect()
    assert {tuple(r)[:6]: r.value for r in found} == {key: version[3] for key, version in values.items()}
    assert len(found) == len(values)


def test_scheduled_runs_load_each_day_once(spark, sf0001):
    rows = warehouse_jobs.scheduled_loads(spark, sf0001).collect()
    assert {r.table_name for r in rows} == {"traffic_counts", "violations", "rejections"}
    for r in rows:
        assert (r.run_day is None) == (r.rows == 0)
        assert r.run_day is None or (r.run_day > r.day and r.run_day.day == 1)
    assert any(r.outdated for r in rows) and sum(r.outdated == 0 for r in rows) > len(rows) / 2
