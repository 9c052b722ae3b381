"""Pair amounts with the amounts that cancel them, nearest days first."""

from __future__ import annotations

import datetime as dt
import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Match = tuple[dt.date, dt.date, int, int, int]

_MATCHES = (
    "array<struct<positive_date: date, negative_date: date, first_positive: int, first_negative: int, pairs: int>>"
)


def match_days(days: list[tuple[dt.date, int, int]]) -> list[Match]:
    """Which days' positive and negative entries of one amount cancel each other.

    ``days`` lists each day once, in order, with the numbers of its positive and negative
    entries.  A match has both days, how many entries of each were taken before, and how many
    pairs it makes.  Between two days that can pair, any other open day would be nearer to one
    of them, so only neighbours are ever compared.
    """
    matches: list[Match] = []
    left: list[int] = []  # open entries of each day, negative ones below 0
    used = [[0, 0] for _ in days]
    for place, (day, positives, negatives) in enumerate(days):
        pairs = min(positives, negatives)
        if pairs:
            matches.append((day, day, 0, 0, pairs))
            used[place] = [pairs, pairs]
        left.append(positives - negatives)
    open_days = [place for place, count in enumerate(left) if count]
    before = dict(zip(open_days, [None, *open_days], strict=False))
    after = dict(zip(open_days, [*open_days[1:], None], strict=False))
    waiting: list[tuple[int, dt.date, dt.date, int, int]] = []

    def offer(one: int | None, other: int | None) -> None:
        if one is not None and other is not None and left[one] * left[other] < 0:
            plus, minus = (one, other) if left[one] > 0 else (other, one)
            gap = abs((days[plus][0] - days[minus][0]).days)
            heapq.heappush(waiting, (gap, days[plus][0], days[minus][0], plus, minus))

    for place in open_days:
        offer(place, after[place])
    while waiting:
        _, plus_day, minus_day, plus, minus = heapq.heappop(waiting)
        pairs = min(left[plus], -left[minus])
        if pairs <= 0:  # one of them was used up by a nearer day
            continue
        matches.append((plus_day, minus_day, used[plus][0], used[minus][1], pairs))
        used[plus][0] += pairs
        used[minus][1] += pairs
        left[plus] -= pairs
        left[minus] += pairs
        for place in (plus, minus):
            if not left[place]:
                earlier, later = before[place], after[place]
                if earlier is not None:
                    after[earlier] = later
                if later is not None:
                    before[later] = earlier
                offer(earlier, later)
    return matches


def cancelling_pairs(entries: DataFrame) -> DataFrame:
    """Pairs of entries of one account with opposite amounts, each entry in one pair at most.

    ``entries`` has ``account_no``, ``entry``, ``date`` and ``amount``, none of them null and one row per
    account and entry.  Pairs with the fewest days between them are taken first, then those with the
    earlier positive and the earlier negative date, then by entry.  Entries are counted per
    day first, so what meets in one task is bounded by the calendar.
    """
    group = ["account_no", "size"]
    signed = entries.where("amount <> 0").select(
        "account_no", "entry", "date", F.abs("amount").alias("size"), (F.col("amount") > 0).alias("positive")
    )
    in_day = Window.partitionBy(*group, "date", "positive").orderBy("entry")
    ranked = signed.withColumn("rank", F.row_number().over(in_day) - 1)
    daily = signed.groupBy(*group, "date").agg(
        F.count_if("positive").cast("int").alias("positives"), F.count_if(~F.col("positive")).cast("int").alias("negatives")
    )
    both = daily.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("date", "positives", "negatives"))).alias("days"),
        F.least(F.sum("positives"), F.sum("negatives")).alias("possible"),
    )
    matched = both.where("possible > 0").select(*group, F.explode(F.udf(match_days, _MATCHES)("days")).alias("match"))
    pairs = matched.select(*group, "match.*", F.explode(F.expr("sequence(0, match.pairs - 1)")).alias("number"))
    for side in ("positive", "negative"):
        own = ranked.where(F.col("positive") == (side == "positive")).select(
            *group, F.col("date").alias(f"{side}_date"), F.col("rank").alias(f"{side}_rank"), F.col("entry").alias(f"{side}_entry")
        )
        pairs = pairs.withColumn(f"{side}_rank", F.col(f"first_{side}") + F.col("number"))
        pairs = pairs.join(own, [*group, f"{side}_date", f"{side}_rank"])
    return pairs.select(
        "account_no", F.col("size").alias("amount"), "positive_entry", "positive_date", "negative_entry", "negative_date"
    )
