"""Which landed row wins a key, on made-up lines with results worked out by hand."""

import datetime as dt

from citycams.plans.traffic import traffic_rows
from citycams.plans.violations import violation_rows

DAY = dt.date(2023, 3, 1)
MORNING, LATER = dt.datetime(2023, 3, 2), dt.datetime(2023, 3, 9)
NAMES = ("vehicles", "events", "rejects", "non", "con", "unc", "pd_non", "pd_con", "pd_unc", "wf", "docs", "citations", "nov", "warnings")


def lane(code, **counts):
    cells = [code, "a place", "1", *[str(counts.get(name, 0)) for name in NAMES], "03/01/2023"]
    return "\t".join(cells)


def test_signal_feed_beats_speed_feed_then_the_later_landing_wins(spark):
    lanes = spark.createDataFrame(
        [
            ("a.tsv", 1, DAY, MORNING, "title"),
            ("a.tsv", 3, DAY, MORNING, lane(" SC1 ", citations=5, wf=2)),
            ("a.tsv", 4, DAY, MORNING, lane("SC1", citations="1,007")),
            ("a.tsv", 4, DAY, MORNING, lane("SC1", citations="1,007")),  # delivered twice
            ("b.tsv", 3, DAY, LATER, lane("SC2", citations=9)),
            ("c.tsv", 3, DAY, MORNING, lane("SC2", citations=8)),
            ("a.tsv", 5, DAY, MORNING, lane("77", citations=1)),
        ],
        "source_file string, line_no int, report_date date, landed_at timestamp_ntz, line string",
    )
    clients = spark.createDataFrame(
        [
            ("RL", DAY, "x.csv", MORNING, 2, "0077 - Main St", "1,200", "5- Violations Mailed", "Citations Issued"),
            ("RL", DAY, "y.csv", LATER, 2, "88 - Side St", "3", "1- In Process", "Waiting"),
            ("RL", DAY, "z.csv", MORNING, 2, "88 - Side St", "4", "1- In Process", "Waiting"),
            ("RL", DAY, "z.csv", MORNING, 3, "All Locations", "999", "1- In Process", "Waiting"),
        ],
        "cam_type string, report_date date, source_file string, landed_at timestamp_ntz, line_no int, "
        "locations string, detail_count string, i_order_by string, vc_description string",
    )
    rows = violation_rows(lanes, clients).rows.collect()
    found = {(r.location_code, r.violation_cat, r.details): r["count"] for r in rows if r["count"]}
    assert found == {
        ("SC1", 5, "Citations Issued"): 1012,
        ("SC1", 1, "Events still in WF"): 2,
        ("SC2", 5, "Citations Issued"): 9,
        ("77", 5, "Citations Issued"): 1200,
        ("88", 1, "Waiting"): 3,
    }


def test_traffic_counts_by_feed_and_landing(spark):
    header = [None] * 4
    books = spark.createDataFrame(
        [
            ("traffic_events", "w.xlsx", "Sheet1", 3, DAY, DAY + dt.timedelta(days=1), MORNING, header),
            ("traffic_events", "w.xlsx", "Sheet1", 4, DAY, DAY + dt.timedelta(days=1), MORNING,
             [" SC1 ", "a", None, None, "12.0", ""]),
            ("traffic_events", "w.xlsx", "Sheet1", 5, DAY, DAY + dt.timedelta(days=1), MORNING,
             ["1207", "b", None, None, "5", "many"]),
        ],
        "report string, source_file string, sheet string, row_no int, range_start date, range_end date, "
        "landed_at timestamp_ntz, cells array<string>",
    )
    lines = spark.createDataFrame(
        [
            ("RL", DAY, "s.csv", MORNING, 2, "1207", "Mar 1, 2023", "700"),
            ("RL", DAY, "t.csv", LATER, 2, " 1207", "3/1/2023", "701"),
            ("RL", DAY, "t.csv", LATER, 3, None, "3/1/2023", "5"),
            ("RL", DAY, "t.csv", LATER, 4, "1300", "someday", "5"),
        ],
        "cam_type string, report_date date, source_file string, landed_at timestamp_ntz, line_no int, "
        "location_code string, ddate string, veh_pass string",
    )
    load = traffic_rows(books, lines)
    assert sorted(tuple(r) for r in load.rows.collect()) == [("1207", DAY, 701), ("SC1", DAY, 12)]
    left_out = sorted((r.source_file, r.line_no, r.reason) for r in load.quarantine.collect())
    assert left_out == [("t.csv", 3, "no_location_code"), ("t.csv", 4, "bad_date"), ("w.xlsx", 5, "bad_count")]
