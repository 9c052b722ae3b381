"""Speed-feed workbooks landed as rows of cells.

Each landed row is one worksheet row: ``cells`` holds its values as text
(null for an empty cell), ``row_no`` counts from 1.  Sheets are read by
position or by a header row found inside the sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citycams.operators.dedup import distinct_lines

TRAFFIC_REPORT = "traffic_events"
OFFICER_REPORT = "officer_action"
OFFICER_SHEET = "Officer Actions"
REJECT_SHEET = "Reject Reason Summary"
TRAFFIC_FIRST_ROW = 4      # rows 1-3: title, range line, header
OFFICER_HEADER_ROW = 3
REJECT_HEADER_ROW = 2
ROW_KEY = ("source_file", "sheet", "row_no")


def cell(i: int) -> Column:
    """The ``i``-th cell (1-based) of a row; null past the row's end."""
    return F.get(F.col("cells"), i - 1)


def sheet_rows(rows: DataFrame, report: str, sheet: str | None = None) -> DataFrame:
    """Rows of one report (and sheet), each landed row once."""
    cond = F.col("report") == report
    if sheet is not None:
        cond = cond & (F.col("sheet") == sheet)
    return distinct_lines(rows.where(cond), ROW_KEY)


def body_rows(rows: DataFrame, header_row: int) -> DataFrame:
    """Rows after ``header_row``, without the last row of each file's sheet.

    The last row holds the sheet's totals.  The last row number per sheet is
    an aggregate joined back, so no sheet is gathered into one task.
    """
    last = rows.groupBy("source_file", "sheet").agg(F.max("row_no").alias("__last"))
    return (
        rows.where(F.col("row_no") > header_row)
        .join(last, ["source_file", "sheet"])
        .where(F.col("row_no") < F.col("__last"))
        .drop("__last")
    )


def header_positions(rows: DataFrame, header_row: int, names: dict[str, str]) -> DataFrame:
    """Per sheet, the 1-based position of each named header (0 if absent).

    ``names`` maps output column to header text.
    """
    header = rows.where(F.col("row_no") == header_row).select(
        "source_file",
        "sheet",
        *[F.array_position(F.col("cells"), text).cast("int").alias(out) for out, text in names.items()],
    )
    return header.dropDuplicates(["source_file", "sheet"])
