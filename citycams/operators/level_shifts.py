"""Find the days on which a daily count moved to a lasting new level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def level_shifts(days: DataFrame, key: str, least: int = 7) -> DataFrame:
    """Best split of each key's daily counts into segments with a level of their own.

    ``days`` has ``key``, ``date`` and ``count``, with one row per key and date.  Splits are
    compared by the squared distances of all counts from the mean of their segment, plus
    2 * v * ln(n) per segment, where n is the number of counts and v half the mean squared
    step between neighbours.  Each segment has at least ``least`` counts.  Of equally good
    splits the one with fewer segments is taken, then the one that shifts earlier.

    Returns one row per shift: ``shift_day``, ``mean_before`` and ``mean_after``.  A key's
    counts are put into one array, which the calendar bounds.  From its end backwards, the
    best split of the rest is extended by every possible first segment.
    """
    ordered = Window.partitionBy(key).orderBy("date")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    # Counted from the middle, the sums of squares stay small enough to be exact.
    apart = F.col("count").cast("double") - F.floor(F.avg("count").over(Window.partitionBy(key)))
    sums = (
        days.where("count is not null and date is not null")
        .select(key, "date", "count", apart.alias("apart"), (F.col("count").cast("double") - F.lag("count").over(ordered)).alias("step"))
        .select(
            key,
            "step",
            F.struct(
                "date",
                F.sum(F.col("count").cast("bigint")).over(so_far).alias("total"),
                F.sum("apart").over(so_far).alias("apart"),
                F.sum(F.col("apart") * F.col("apart")).over(so_far).alias("squares"),
            ).alias("day"),
        )
    )
    zero = F.expr("array(named_struct('date', cast(null as date), 'total', 0L, 'apart', 0D, 'squares', 0D))")
    series = sums.groupBy(key).agg(
        F.concat(zero, F.sort_array(F.collect_list("day"))).alias("sums"),
        F.count(F.lit(1)).cast("int").alias("n"),
        (F.avg(F.col("step") * F.col("step")) / 2).alias("noise"),
    )
    # Costs are in units of the noise, rounded so that equal splits compare equal.
    best = F.expr(
        f"""
        aggregate(
          sequence(n - 1, 0, -1),
          array(named_struct('cost', 0D, 'segments', 0, 'next', n)),
          (best, start) -> concat(
            array(coalesce(
              array_min(transform(slice(best, {least}, n), (rest, place) -> named_struct(
                'cost', round(rest.cost + 2 * ln(n) + (
                  sums[start + {least} + place].squares - sums[start].squares
                  - pow(sums[start + {least} + place].apart - sums[start].apart, 2) / ({least} + place)
                ) / noise, 9),
                'segments', rest.segments + 1,
                'next', start + {least} + place))),
              named_struct('cost', double('infinity'), 'segments', 0, 'next', n))),
            best))
        """
    )
    cuts = F.expr("aggregate(sequence(1, best[0].segments), array(0), (cuts, x) -> concat(cuts, array(best[cuts[x - 1]].next)))")
    return (
        series.where(f"n >= {2 * least} and noise > 0")  # equal counts have no shift
        .withColumn("best", best)
        .where("best[0].segments > 1")
        .withColumn("cuts", cuts)
        .select(key, "sums", "cuts", F.explode(F.expr("sequence(1, size(cuts) - 2)")).alias("x"))
        .select(
            key,
            F.expr("sums[cuts[x] + 1].date").alias("shift_day"),
            F.expr("(sums[cuts[x]].total - sums[cuts[x - 1]].total) / (cuts[x] - cuts[x - 1])").alias("mean_before"),
            F.expr("(sums[cuts[x + 1]].total - sums[cuts[x]].total) / (cuts[x + 1] - cuts[x])").alias("mean_after"),
        )
    )
