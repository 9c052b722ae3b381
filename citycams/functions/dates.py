"""Date and timestamp parsing for the feeds' report formats.

All parsing yields dates or ``timestamp_ntz`` (wall-clock time without a zone),
so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citycams.functions.text import collapse_spaces

# Date and timestamp layouts the feeds write, as Spark datetime patterns.
REVIEW_TIMESTAMP = "MMM d yyyy h:mma"          # Mar  4 2023 4:05PM (spaces collapsed first)
REPORT_DATE = "MMM d, yyyy"                     # Mar 4, 2023
SLASH_DATE = "M/d/yyyy"                         # 3/4/2023, 03/04/2023
SLASH_TIMESTAMP = "M/d/yyyy h:mm:ss a"          # 3/29/2023 4:08:51 AM
REPORT_TIMESTAMP_24H = "MMM d, yyyy HH:mm:ss"   # Mar 4, 2023 16:05:00

# Formats tried, in order, for a free-form report date text.
DATE_FORMATS = (REVIEW_TIMESTAMP, REPORT_DATE, SLASH_DATE, REPORT_TIMESTAMP_24H)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ntz(c: Column, fmt: str) -> Column:
    # try_to_timestamp yields a zoned timestamp; it only guards the exact
    # wall-clock parse, which cannot fail once the guard has succeeded.
    pattern = F.lit(fmt)
    return F.when(F.try_to_timestamp(c, pattern).isNotNull(), F.to_timestamp_ntz(c, pattern))


def parse_timestamp(c: str | Column, *formats: str) -> Column:
    """First format that parses ``c`` as a ``timestamp_ntz``; null if none."""
    c = _col(c)
    return F.coalesce(*[_ntz(c, f) for f in formats]) if len(formats) > 1 else _ntz(c, formats[0])


def parse_date(c: str | Column, *formats: str) -> Column:
    """First format that parses ``c`` as a date; null if none."""
    c = _col(c)
    parsed = [F.try_to_date(c, f) for f in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def parse_report_timestamp(c: str | Column) -> Column:
    """Any of the feeds' date texts, runs of spaces treated as one."""
    return parse_timestamp(collapse_spaces(c), *DATE_FORMATS)


def days_active(last: str | Column, first: str | Column) -> Column:
    """Days from ``first`` to ``last``; a single day is 0, it may be negative."""
    return F.datediff(_col(last), _col(first))


def calendar_spine(spark, start: str, end: str, unit: str = "day"):
    """One row per day (or month start) from ``start`` to ``end`` inclusive.

    A reversed range gives no rows.
    """
    step = "interval 1 day" if unit == "day" else "interval 1 month"
    first = "date'%s'" % start if unit == "day" else "trunc(date'%s', 'MM')" % start
    last = "date'%s'" % end if unit == "day" else "trunc(date'%s', 'MM')" % end
    col = "day" if unit == "day" else "month"
    return spark.sql(
        f"select explode(case when {first} <= {last} then sequence({first}, {last}, {step}) "
        f"else array() end) as {col}"
    )
