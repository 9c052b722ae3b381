"""Camera rows from a small landing built here (made-up pages and reports)."""

import datetime as dt
import json
import tempfile

from citycams.plans.cameras import load_cam_locations, orphan_locations

D = dt.date
TS = dt.datetime(2023, 7, 1)


def site_page(code, address, effective, status="Active", speed="30", client="CityRL"):
    # A made-up portal page in the site-detail layout.
    return (
        "<html><body><p>Client: " + client + "</p><p>Site Code: " + code + "&nbsp; " + address
        + "  Jurisdiction: B&nbsp;&nbsp;Date Created: Jan 01, 2017  Created By: admin1  Effective Date: "
        + effective + "  Speed Limit: " + speed + "  Status: " + status + "</p></body></html>"
    )


def write(spark, root, name, rows, ddl):
    spark.createDataFrame(rows, ddl).write.parquet(f"{root}/{name}.parquet")


def landing(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    pages = [
        (1, "site", "RL", 1002, None, TS, site_page("1002", "100 N Main St NB", "Jul 31, 2017")),
        (2, "site", "RL", 1014, None, TS, site_page("1014", "200 Elm St", "Jul 31, 2017", status="Inactive", speed="")),
        (3, "site", "RL", 1022, None, TS, site_page("1022", "300 Oak Ave", "Jul 31, 2017")),
        (4, "site", "RL", 1030, None, TS, site_page("1030", "400 Pine Rd", "")),
        (5, "site", "RL", 9, None, TS, "<html><p>No location exists with the selected ID!</p></html>"),
    ]
    write(spark, root, "portal_pages", pages,
          "page_id bigint, kind string, cam_type string, requested_id bigint, period_start date, "
          "fetched_at timestamp_ntz, html string")
    body = {
        "Message": None,
        "Definition": {"ReportName": "LOCATION PERFORMANCE DETAIL"},
        "Parameters": [{"ParmTitle": "Violation Locations", "ParmDataType": "String", "ParmValue": "ALL",
                        "ParmList": [{"Value": "BAL100", "Description": "BAL100 - 500 Good St"},
                                     {"Value": "BAL101", "Description": "BAL101 - 600 Bad St"},
                                     {"Value": "BAL102", "Description": "BAL102 - "}]}],
    }
    write(spark, root, "report_definitions", [(1, "LOCATION PERFORMANCE DETAIL", TS, json.dumps(body))],
          "def_id bigint, report_name string, fetched_at timestamp_ntz, body string")
    answers = [
        ("100 NORTH MAIN ST, Harbor City, MD", 1, 90.0, -76.6, 39.3),
        ("300 OAK AVE, Harbor City, MD", 1, 85.0, -76.61, 39.31),
        ("500 GOOD ST, Harbor City, MD", 1, 99.0, -76.62, 39.32),
        ("600 BAD ST, Harbor City, MD", 1, 70.0, -76.63, 39.33),
    ]
    write(spark, root, "geocode_results", answers, "query string, rank int, score double, x double, y double")
    clients = [
        ("RL", d, f"cs/{d}.csv", TS, 2, "1002 - 100 N Main St NB", "3", "5- Violations Mailed", "Mailed")
        for d in (D(2017, 7, 30), D(2017, 7, 31), D(2017, 8, 1))
    ] + [("RL", D(2020, 1, 1), "cs/x.csv", TS, 3, "1022 - 300 Oak Ave", "1", "1- In Process", "Pending"),
         ("RL", D(2020, 1, 5), "cs/y.csv", TS, 2, "1099 - 9 Nowhere", "1", "1- In Process", "Pending")]
    write(spark, root, "client_summary_lines", clients,
          "cam_type string, report_date date, source_file string, landed_at timestamp_ntz, line_no int, "
          "locations string, detail_count string, i_order_by string, vc_description string")
    traffic = [("RL", D(2020, 2, 1), "t/1.csv", TS, 2, "1022", "Feb 1, 2020", "50"),
               ("RL", D(2020, 2, 1), "t/1.csv", TS, 3, "1030", "Feb 1, 2020", "60")]
    write(spark, root, "signal_traffic_lines", traffic,
          "cam_type string, report_date date, source_file string, landed_at timestamp_ntz, line_no int, "
          "location_code string, ddate string, veh_pass string")
    write(spark, root, "lane_lines", [], "report_date date, source_file string, line_no int, landed_at timestamp_ntz, line string")
    write(spark, root, "workbook_rows", [],
          "report string, source_file string, sheet string, row_no int, range_start date, range_end date, "
          "landed_at timestamp_ntz, cells array<string>")
    return root


def test_camera_rows_take_page_dates_and_activity_spans(spark):
    root = landing(spark)
    cams = {r.location_code: r for r in load_cam_locations(spark, root).collect()}
    assert set(cams) == {"1002", "1014", "1022", "1030", "BAL100", "BAL102"}
    assert (cams["1002"].effective_date, cams["1002"].last_record, cams["1002"].days_active) == (
        D(2017, 7, 31), D(2017, 8, 1), 1)
    assert (cams["1014"].effective_date, cams["1014"].last_record, cams["1014"].days_active) == (D(2017, 7, 31), None, None)
    assert (cams["1022"].effective_date, cams["1022"].last_record) == (D(2017, 7, 31), D(2020, 2, 1))
    assert (cams["1030"].effective_date, cams["1030"].last_record) == (D(2020, 2, 1), D(2020, 2, 1))
    assert (cams["1014"].status, cams["1014"].speed_limit, cams["1002"].speed_limit) == (False, 0, 30)
    assert str(cams["1002"].lat) == "39.3000" and cams["1014"].lat is None
    assert cams["BAL100"].cam_type == "SC" and cams["BAL100"].speed_limit is None
    assert cams["BAL102"].locationdescription is None and cams["BAL102"].lat is None
    orphans = {r.location_code: (r.in_violations, r.in_traffic) for r in orphan_locations(spark, root).collect()}
    assert orphans == {"1099": (True, False)}
