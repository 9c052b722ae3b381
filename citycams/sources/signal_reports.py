"""Signal-feed CSV reports landed as rows of cells.

Line 1 of each file is its header; columns differ per report and a file's
columns are bound by its own header, never by position across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycams.operators.dedup import distinct_lines

HEADER_LINE = 1


def file_headers(lines: DataFrame) -> DataFrame:
    """One header (``header`` array<string>) per source file."""
    return (
        lines.where(F.col("line_no") == HEADER_LINE)
        .select("source_file", F.col("cells").alias("header"))
        .dropDuplicates(["source_file"])
    )


def body_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header, each landed line once, with its header."""
    body = distinct_lines(lines.where(F.col("line_no") > HEADER_LINE))
    return body.join(file_headers(lines), "source_file")


def by_header(name: str):
    """The cell under header ``name`` in the line's own file (null if absent)."""
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))


def report_lines(lines: DataFrame, report: str) -> DataFrame:
    return lines.where(F.col("report") == report)


def long_format(lines: DataFrame) -> DataFrame:
    """One row per body line and header position: (column, value)."""
    body = body_lines(lines)
    pairs = F.transform(
        F.col("header"),
        lambda h, i: F.struct(i.alias("pos"), h.alias("column"), F.get(F.col("cells"), i).alias("value")),
    )
    return body.select(
        "report", "cam_type", "report_date", "source_file", "line_no", F.inline(pairs)
    )
