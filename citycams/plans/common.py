"""Shared types for load jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citycams.operators.dedup import latest_per_key
from citycams.schemas import TableSpec

#: The location filter value of the reports that stands for all locations.
ALL_LOCATIONS = 999
QUARANTINE_COLUMNS = ("feed", "source_file", "line_no", "day", "reason")


@dataclass
class LoadResult:
    """Rows bound for a warehouse table, and the landed lines left out.

    ``shared`` lists the typed-line stages both outputs are derived from; a
    writer that needs both persists them so the landed lines are scanned once.
    """

    rows: DataFrame
    quarantine: DataFrame
    shared: list[DataFrame] = field(default_factory=list)


def version(priority: int = 0, revision: Column | int = 0) -> Column:
    """What ranks a row among others of its key, most significant part first.

    ``forced`` is above 0 only for batches that win whatever they hold.  Then the
    feed's priority, the landing time, the file and the line decide, and last
    ``revision``, for rows that are computed again from the same lines.
    """
    return F.struct(
        F.lit(0).cast("bigint").alias("forced"),
        F.lit(priority).alias("priority"),
        F.col("landed_at").alias("landed_at"),
        F.col("source_file").alias("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
        F.lit(revision).cast("bigint").alias("revision"),
    ).alias("version")


@dataclass
class TableLoad:
    """Everything landed for one warehouse table.

    ``lines`` has the table's columns and ``version``, with several rows for a key
    that landed more than once; ``rows`` is the current one of each.  ``part`` is what a day
    may be loaded by, such as the account; it must hold for ``lines`` and ``quarantine``.
    """

    spec: TableSpec
    lines: DataFrame
    quarantine: DataFrame
    shared: list[DataFrame] = field(default_factory=list)
    part: Column | None = None

    @property
    def rows(self) -> DataFrame:
        return latest_per_key(self.lines, self.spec.key, ["version"]).select(*self.spec.column_names)


def quarantine_rows(
    df: DataFrame,
    feed: str,
    reason: Column,
    line_col: str = "line_no",
    day: Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Lines whose ``reason`` is not null, in the common quarantine layout.

    ``day`` is the report day the line belongs to, so a load of some days
    quarantines only those days' lines.  ``keep`` names further columns.
    """
    return df.where(reason.isNotNull()).select(
        F.lit(feed).alias("feed"),
        F.col("source_file"),
        F.col(line_col).cast("int").alias("line_no"),
        (day if day is not None else F.lit(None)).cast("date").alias("day"),
        reason.alias("reason"),
        *keep,
    )


def location_code(location: int | str | None) -> str | None:
    """The code of a location filter, or None if it stands for all locations.

    A filter is a code or ``'<code>,<label>'``, as the reports' location lists give it.
    """
    code = str(ALL_LOCATIONS if location is None else location).split(",")[0].strip()
    return None if code == str(ALL_LOCATIONS) else code


def in_range(c: Column, s: str | None, e: str | None) -> Column:
    """``c`` lies in the inclusive range; a missing bound does not filter."""
    cond = F.lit(True)
    if s is not None:
        cond = cond & (c >= F.lit(s).cast("date"))
    if e is not None:
        cond = cond & (c <= F.lit(e).cast("date"))
    return cond
