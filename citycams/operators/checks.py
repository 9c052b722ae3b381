"""Set-based checks: missing days, orphan codes and foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycams.functions.dates import calendar_spine


def missing_days(
    spark: SparkSession, target: DataFrame, day_col: str, s: str, e: str, force: bool = False
) -> DataFrame:
    """Days of ``s``..``e`` with no ``target`` row on that day; all days if forced.

    The spine is one row per calendar day, so the anti join's small side is
    bounded by the range length.
    """
    spine = calendar_spine(spark, s, e)
    if force:
        return spine
    present = target.select(F.to_date(F.col(day_col)).alias("day")).where(
        F.col("day").between(F.lit(s).cast("date"), F.lit(e).cast("date"))
    ).distinct()
    return spine.join(present, "day", "left_anti")


def orphans(codes_by_table: dict[str, DataFrame], dimension: DataFrame, key: str = "location_code") -> DataFrame:
    """Codes used by facts but absent from the dimension, with where they occur.

    Exact text comparison.  Each input is reduced to distinct codes before the
    union and the anti join.
    """
    tagged = None
    for table, df in codes_by_table.items():
        part = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"in_{table}", F.lit(True))
        tagged = part if tagged is None else tagged.join(part, key, "full")
    missing = tagged.join(dimension.select(key).distinct(), key, "left_anti")
    return missing.select(key, *[F.coalesce(F.col(f"in_{t}"), F.lit(False)).alias(f"in_{t}") for t in codes_by_table])


def foreign_key_failures(
    facts: Sequence[tuple[str, str, DataFrame]], dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Non-null keys of facts that miss their dimension, with row counts.

    ``facts`` lists table name, key column and rows; ``dimensions`` holds the dimension
    of each key column, which has a column of the same name.  Rows are counted per key
    value first, and all facts that share a dimension meet it in one anti join.
    """
    out = None
    for key, dimension in dimensions.items():
        counted = None
        for table, column, rows in facts:
            if column == key:
                part = rows.where(F.col(key).isNotNull()).select(
                    F.lit(table).alias("fact_table"), F.col(key).cast("string").alias("key_value")
                )
                counted = part if counted is None else counted.unionByName(part)
        counted = counted.groupBy("fact_table", "key_value").agg(F.count(F.lit(1)).alias("rows"))
        known = dimension.select(F.col(key).cast("string").alias("key_value"))
        missing = counted.join(known, "key_value", "left_anti").select(
            "fact_table", F.lit(key).alias("key_column"), "key_value", "rows"
        )
        out = missing if out is None else out.unionByName(missing)
    return out


def distinct_union(dfs: Sequence[DataFrame]) -> DataFrame:
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out.distinct()
