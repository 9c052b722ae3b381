"""Last-write-wins selection of one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    collapsed_col: str | None = None,
) -> DataFrame:
    """Keep, for each key, the row that is greatest by ``order``.

    ``order`` lists the ranking columns, most significant first (for example
    feed priority, landing time, file, line number).  The choice is an
    aggregate, so rows sharing a key are reduced map-side before the shuffle
    and a hot key never lands in one task whole.  With ``collapsed_col`` the
    number of rows that shared the key is kept as well.
    """
    values = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    aggs = [F.max_by(F.struct(*values), rank).alias("__row")]
    if collapsed_col:
        aggs.append(F.count(F.lit(1)).alias(collapsed_col))
    out = df.groupBy(*keys).agg(*aggs)
    tail = [collapsed_col] if collapsed_col else []
    return out.select(*keys, *[F.col(f"__row.{v}").alias(v) for v in values], *tail)


def distinct_lines(df: DataFrame, keys: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """One row per landed line: rows equal in ``keys`` are copies of one line."""
    return df.dropDuplicates(list(keys))
