"""Speed-feed "location performance summary by lane" TSV reports.

Each landed row is one text line; lines 1-2 are a title and a header.  Every
later line holds 18 tab-separated fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycams.functions.dates import SLASH_TIMESTAMP, parse_timestamp
from citycams.functions.text import blank_to_null

# The 14 counts of a lane line, in file order, with their report headers.
LANE_COUNTS: tuple[tuple[str, str], ...] = (
    ("vehicle_count", "Vehicle Count"),
    ("event_count", "Event (Violation Count)"),
    ("total_rejects", "Total Rejects (G+H+I+J+K+L)"),
    ("non_events", "Non Events"),
    ("controllable", "Controllable"),
    ("uncontrollable", "Uncontrollable"),
    ("pd_non_events", "PD Non Events"),
    ("pd_controllable", "PD Controllable"),
    ("pd_uncontrollable", "PD Uncontrollable"),
    ("events_still_in_wf", "Events still in WF"),
    ("total_docs_issued", "Total Docs Issued (O+P+Q)"),
    ("citations_issued", "Citations Issued"),
    ("nov_issued", "Nov Issued"),
    ("warning_issued", "Warning Issued"),
)
COUNT_COLUMNS = tuple(name for name, _ in LANE_COUNTS)
FIELDS_PER_LINE = 18
FIRST_DATA_LINE = 3


def lane_fields(lines: DataFrame) -> DataFrame:
    """Data lines split into their fields, commas deleted first.

    Thousands separators make the commas; the export removes them from the
    whole line, descriptions included.  Adds ``fields`` (array<string>) and
    ``n_fields``.
    """
    fields = F.split(F.translate("line", ",", ""), "\t", -1)
    return (
        lines.where(F.col("line_no") >= FIRST_DATA_LINE)
        .withColumn("fields", fields)
        .withColumn("n_fields", F.size("fields"))
    )


def parse_lane_lines(lines: DataFrame) -> DataFrame:
    """Typed lane rows; lines with fewer than 18 fields are left out.

    Empty fields are null, counts are nullable bigints and text is not trimmed.
    """
    f = F.col("fields")
    counts = [
        blank_to_null(F.get(f, 3 + i)).try_cast("bigint").alias(name)
        for i, name in enumerate(COUNT_COLUMNS)
    ]
    return lane_fields(lines).where(F.col("n_fields") >= FIELDS_PER_LINE).select(
        "source_file",
        "line_no",
        "report_date",
        blank_to_null(F.get(f, 0)).alias("location_code"),
        blank_to_null(F.get(f, 1)).alias("location_description"),
        blank_to_null(F.get(f, 2)).try_cast("int").alias("lane"),
        *counts,
        parse_timestamp(blank_to_null(F.get(f, 17)), SLASH_TIMESTAMP).alias("last_violation_date"),
    )
