"""Coordinates for camera addresses from landed geocoder answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycams.functions.address import standardize_address

DEFAULT_CITY_SUFFIX = ", Harbor City, MD"
DEFAULT_MIN_SCORE = 80.0


def best_candidates(answers: DataFrame) -> DataFrame:
    """The first-ranked answer per query.

    Repeats of a rank should be alike; if they are not, the higher score (then
    the smaller coordinates) is taken so the choice never depends on row order.
    """
    order = F.struct(F.col("rank"), -F.col("score"), F.col("x"), F.col("y"))
    return answers.groupBy("query").agg(
        F.min_by(F.struct("score", "x", "y"), order).alias("best")
    ).select("query", "best.score", "best.x", "best.y")


def geocode(
    addresses: DataFrame,
    answers: DataFrame,
    address_col: str = "address",
    city_suffix: str = DEFAULT_CITY_SUFFIX,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Adds ``query``, ``lat`` (y) and ``long`` (x) to distinct addresses.

    Only the first-ranked answer counts, and only when its score is above
    ``min_score``; otherwise, or without an answer, both are null.
    """
    q = addresses.select(address_col).where(F.col(address_col).isNotNull()).distinct().withColumn(
        "query", F.concat(standardize_address(address_col), F.lit(city_suffix))
    )
    best = best_candidates(answers)
    good = F.col("score") > F.lit(min_score)
    return q.join(best, "query", "left").select(
        address_col,
        "query",
        F.when(good, F.col("y")).alias("lat"),
        F.when(good, F.col("x")).alias("long"),
    )
