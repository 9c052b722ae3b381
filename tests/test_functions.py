"""Literal cases for the column functions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from citycams.functions import (
    accounting_amount,
    calendar_spine,
    grouped_integer,
    integer_text,
    leading_location_id,
    parse_date,
    parse_report_timestamp,
    parse_timestamp,
    split_location_label,
    standardize_address,
    trim_ws,
    whole_number,
)
from citycams.functions.dates import REPORT_DATE, SLASH_DATE, SLASH_TIMESTAMP


def one_col(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_standardize_address_keeps_the_fixed_rules(spark):
    cases = {
        "2800 BLK REISTERSTOWN RD EB": "2800 REISTERSTOWN RD",
        "2800 BLKLOCH RAVEN NB": "2800 LOCH RAVEN",
        "100 N. Main St": "100 NORTH MAIN ST",
        "4000 blk Pulaski Hwy WB": "4000 PULASKI HWYY",
        "Jones Falls Expwy NB": "I-83 EXPWY",
        "E North Ave WB @ N Howard St": "E NORTH AVE @ N HOWARD ST",
        "100 EBONY RD": "100ONY RD",
        "2900 S. Pellham AVE SB": "2900 SOUTH PELLHAM AVE",
        "2000 W Tamsin BLVD SB": "2000 WEST TAMSIN BLVD",
        "1000 Oakhollow LN NB - Lane 2": "1000 OAKHOLLOW LN - LANE 2",
        "4900 block fenwick mill expwy sb": "4900 FENWICK MILL EXPWY",
    }
    got = one_col(spark, list(cases), standardize_address)
    assert got == list(cases.values())


def test_accounting_amount(spark):
    got = one_col(spark, ["($1,234.50)", "$7.00", None, " $12.5 ", "n/a", "-$3.10"], accounting_amount)
    assert got == [Decimal("-1234.50"), Decimal("7.00"), Decimal("0.00"), Decimal("12.50"), None, Decimal("-3.10")]


def test_trim_ws_removes_tabs_and_unicode_spaces(spark):
    got = one_col(spark, ["\tApproved ", " x ", "a b", None], trim_ws)
    assert got == ["Approved", "x", "a b", None]


def test_leading_location_id(spark):
    got = one_col(spark, ["1014 - E North Ave", "007 X", "All Locations", "North Ave", None], leading_location_id)
    assert got == [1014, 7, 0, None, None]


def test_split_location_label_splits_once(spark):
    df = spark.createDataFrame([("SC1 - 100 Main - Ramp B",), (" - Unassigned",), ("NoDash",)], "v string")
    code, rest = split_location_label(F.col("v"))
    got = [tuple(r) for r in df.select(code, rest).collect()]
    assert got == [("SC1", "100 Main - Ramp B"), ("", "Unassigned"), ("NoDash", None)]


def test_numbers(spark):
    assert one_col(spark, ["1,234", "", None, "12"], lambda c: grouped_integer(c)) == [1234, None, None, 12]
    assert one_col(spark, ["1234.0", "0", "", "7.9", "x"], whole_number) == [1234, 0, None, 7, None]
    assert one_col(spark, ["0123.0", "1234", "abc"], integer_text) == ["123", "1234", None]


def test_report_dates(spark):
    got = one_col(
        spark,
        ["Mar  4 2023 4:05PM", "mar 4 2023 4:05pm", "Mar 4, 2023", "3/4/2023", "Mar 4, 2023 16:05:00", "junk"],
        parse_report_timestamp,
    )
    assert got == [
        dt.datetime(2023, 3, 4, 16, 5),
        dt.datetime(2023, 3, 4, 16, 5),
        dt.datetime(2023, 3, 4),
        dt.datetime(2023, 3, 4),
        dt.datetime(2023, 3, 4, 16, 5),
        None,
    ]
    assert one_col(spark, ["3/29/2023 4:08:51 AM", "13/40/2023 1:00:00 PM"], lambda c: parse_timestamp(c, SLASH_TIMESTAMP)) == [
        dt.datetime(2023, 3, 29, 4, 8, 51),
        None,
    ]
    assert one_col(spark, ["Mar 4, 2023", "3/4/2023", "x"], lambda c: parse_date(c, REPORT_DATE, SLASH_DATE)) == [
        dt.date(2023, 3, 4),
        dt.date(2023, 3, 4),
        None,
    ]


def test_timestamps_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2:30 AM does not exist on this day in New York; a wall-clock parse keeps it.
        got = one_col(spark, ["3/12/2023 2:30:00 AM"], lambda c: parse_timestamp(c, SLASH_TIMESTAMP))
        assert got == [dt.datetime(2023, 3, 12, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_spine(spark):
    days = [r[0] for r in calendar_spine(spark, "2023-03-30", "2023-04-02").collect()]
    assert days == [dt.date(2023, 3, 30), dt.date(2023, 3, 31), dt.date(2023, 4, 1), dt.date(2023, 4, 2)]
    assert calendar_spine(spark, "2023-04-02", "2023-03-30").count() == 0
    months = [r[0] for r in calendar_spine(spark, "2020-11-30", "2021-01-02", unit="month").collect()]
    assert months == [dt.date(2020, 11, 1), dt.date(2020, 12, 1), dt.date(2021, 1, 1)]


def test_workbook_cells_that_are_not_numbers_give_no_count(spark):
    assert one_col(spark, ["5", "NaN", "0", None, "1234.0"], whole_number) == [5, None, 0, None, 1234]
