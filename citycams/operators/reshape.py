"""Wide-to-long reshaping of report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Speed-feed outcome columns and the violation category each one counts
# towards, with the column header kept as the violation's details.
SPEED_OUTCOMES: tuple[tuple[int, str, str], ...] = (
    (1, "Events still in WF", "events_still_in_wf"),
    (2, "Non Events", "non_events"),
    (2, "PD Non Events", "pd_non_events"),
    (3, "Controllable", "controllable"),
    (3, "PD Controllable", "pd_controllable"),
    (4, "Uncontrollable", "uncontrollable"),
    (4, "PD Uncontrollable", "pd_uncontrollable"),
    (5, "Citations Issued", "citations_issued"),
    (5, "Nov Issued", "nov_issued"),
    (5, "Warning Issued", "warning_issued"),
)


def violation_unpivot(rollup: DataFrame, keep: tuple[str, ...] = ("source_file", "date", "location_code")) -> DataFrame:
    """Each rolled-up lane row becomes ten (category, details, count) rows.

    Zeros are kept.  ``inline`` over a literal array of structs keeps this a
    narrow, codegen-friendly projection.
    """
    outcomes = F.array(
        *[
            F.struct(
                F.lit(cat).alias("violation_cat"),
                F.lit(details).alias("details"),
                F.col(column).cast("bigint").alias("count"),
            )
            for cat, details, column in SPEED_OUTCOMES
        ]
    )
    return rollup.select(*keep, F.inline(outcomes))


def day_cells(rows: DataFrame, first_cell: int = 5) -> DataFrame:
    """Positional day cells of a wide workbook row, one output row per day.

    Cell ``first_cell + k`` (1-based) belongs to ``range_start + k``, up to
    ``range_end``.  Adds ``day`` and ``raw_count`` (null when the row is short).
    """
    n_days = F.datediff("range_end", "range_start") + 1
    offsets = F.when(n_days > 0, F.sequence(F.lit(0), n_days - 1)).otherwise(F.array().cast("array<int>"))
    return rows.select("*", F.posexplode(offsets).alias("__pos", "__k")).select(
        *rows.columns,
        F.date_add("range_start", F.col("__k")).alias("day"),
        F.get("cells", F.col("__k") + (first_cell - 1)).alias("raw_count"),
    )
