"""Date range, camera type and location parameters against plain filtering."""

import datetime as dt
import re

import pytest

from citycams.plans import amber, reports, reviews, traffic

S, E = "2023-04-01", "2023-04-30"
D0, D1 = dt.date(2023, 4, 1), dt.date(2023, 4, 30)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def lead(text):
    if text is None:
        return None
    m = re.match(r"^([0-9]+)", text)
    return int(m.group(1)) if m else None


def test_report_client_summary_filters(spark, sf001):
    everything = reports.report_client_summary(spark, sf001).collect()
    got = rows_of(reports.report_client_summary(spark, sf001, S, E, "OH", 90000))
    expected = sorted(
        tuple(r) for r in everything if D0 <= r.date <= D1 and r.cam_type == "OH" and lead(r.locations) == 90000
    )
    assert got == expected and expected


def test_report_turn_type_filters(spark, sf001):
    everything = reports.report_turn_type(spark, sf001).collect()
    got = rows_of(reports.report_turn_type(spark, sf001, S, E, 1207))
    expected = sorted(
        tuple(r) for r in everything
        if r.violation_date is not None and D0 <= r.violation_date <= D1 and lead(r.location) == 1207
    )
    assert got == expected and expected


def test_report_traffic_by_location_filters(spark, sf001):
    everything = traffic.report_traffic_by_location(spark, sf001).collect()
    got = rows_of(traffic.report_traffic_by_location(spark, sf001, S, E, "1207"))
    expected = sorted(
        tuple(r) for r in everything
        if r.ddate is not None and D0 <= r.ddate <= D1 and (r.i_location_code or "").strip() == "1207"
    )
    assert got == expected and expected


def test_report_amber_rejects_filters(spark, sf001):
    everything = amber.report_amber_rejects(spark, sf001).collect()
    got = rows_of(amber.report_amber_rejects(spark, sf001, S, E, 1207))
    expected = sorted(
        tuple(r) for r in everything
        if r.vio_date is not None and D0 <= r.vio_date.date() <= D1
        and r.location_code is not None and lead(r.location_code.split(".")[0]) == 1207
    )
    assert got == expected and expected


@pytest.mark.parametrize(
    "report",
    [
        amber.report_amber_rejects,
        reports.report_approval_queue,
        reports.report_client_summary,
        reports.report_expired,
        reports.report_turn_type,
        traffic.report_traffic_by_location,
    ],
)
def test_locations_may_carry_their_label(spark, sf001, report):
    def found(location=None):
        return sorted(map(str, report(spark, sf001, location=location).collect()))

    everything, one = found(), found(1207)
    assert found("999,All Locations") == everything
    assert found("1207,Some Street, north side") == one
    assert 0 < len(one) < len(everything)


def test_approval_rollup_range_selects_review_days(spark, sf001):
    got = reviews.approval_rollup(spark, sf001, "OH", S, E).collect()
    lines = spark.read.parquet(f"{sf001}/review_lines.parquet").collect()
    from collections import defaultdict

    sums = defaultdict(lambda: [0, 0])
    for r in lines:
        if r.cam_type != "OH" or not (D0 <= r.report_date <= D1) or r.vio_date is None or r.review_status is None:
            continue
        try:
            day = dt.datetime.strptime(" ".join(r.vio_date.split()), "%b %d %Y %I:%M%p").date()
        except ValueError:
            continue
        status = r.review_status.strip()
        sums[(day, status)][0] += r.disapproved or 0
        sums[(day, status)][1] += r.approved or 0
    assert sorted(tuple(r) for r in got) == sorted((k[0], k[1], v[0], v[1]) for k, v in sums.items())
    assert any(r.vio_day < D0 for r in got)


def test_pending_approval_all_types_is_each_types_latest(spark, sf001):
    both = rows_of(reports.report_pending_approval(spark, sf001, "all"))
    separate = rows_of(reports.report_pending_approval(spark, sf001, "RL").unionByName(
        reports.report_pending_approval(spark, sf001, "OH")))
    assert both == separate and both


def test_missing_dates_force_and_reversed_range(spark, sf0001):
    assert reviews.missing_dates(spark, sf0001, force=True).count() == 120
    assert reviews.missing_dates(spark, sf0001, "2023-06-28", "2023-03-01").count() == 0
    assert reviews.missing_dates(spark, sf0001, "2023-06-28", "2023-03-01", force=True).count() == 0
    missing = {r.day for r in reviews.missing_dates(spark, sf0001).collect()}
    landed = {
        r.report_date
        for r in spark.read.parquet(f"{sf0001}/review_lines.parquet").collect()
        if r.landed_at < dt.datetime(2023, 5, 15)
    }
    every_day = {dt.date(2023, 3, 1) + dt.timedelta(days=i) for i in range(120)}
    assert missing == every_day - landed
