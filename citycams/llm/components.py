"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycams.session import checkpoint_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(frame: DataFrame, spent: bool = False) -> DataFrame:
    """Write a frame to the shared checkpoint folder, so that later work starts there.

    ``spent`` says that nothing else reads the frame: its shuffle files are freed at once.
    """
    spark = frame.sparkSession
    checkpoint_dir(spark)
    if not spent:
        return frame.checkpoint()
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        return frame.select("*").checkpoint()  # a new plan, which takes up the setting
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``; order, repeats and self-links do not
    matter, and links with a null end are dropped.  Every pass points the larger
    neighbours of a node to its smallest neighbour, then does the same with the
    smaller ones, until each node points straight to the smallest of its component.
    The number of passes grows with the logarithm of the longest chain.
    """
    stars = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    stars = cut_lineage(stars.distinct())
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("smallest"))
        larger = both.where("root > node").join(smallest, "node").select(
            F.col("root").alias("node"), F.col("smallest").alias("root")
        )
        smallest = larger.groupBy("node").agg(F.min("root").alias("smallest"))
        pointed = larger.join(smallest, "node")
        stars = cut_lineage(
            pointed.select("node", F.col("smallest").alias("root"))
            .union(pointed.where("root <> smallest").select("root", "smallest"))
            .distinct()
        )
        before, state = state, _state(stars)
        if state == before:
            break
    lone = stars.select("root").distinct()
    return stars.select("node", F.col("root").alias("component")).union(
        lone.select(F.col("root").alias("node"), F.col("root").alias("component"))
    )


def _state(stars: DataFrame) -> tuple[int, int | None]:
    """Row count and combined hash, which tell whether a pass changed anything."""
    row = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
    return row[0], row[1]
