"""Join texts by the similarity of their letter sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_LETTERS = 3


def text_pieces(c: str | Column, letters: int = PIECE_LETTERS) -> Column:
    """The distinct pieces of successive letters; none in a shorter text."""
    text = F.col(c) if isinstance(c, str) else c
    places = F.sequence(F.lit(1), F.length(text) - (letters - 1))
    pieces = F.transform(places, lambda place: F.substring(text, place, F.lit(letters)))
    return F.when(F.length(text) >= letters, F.array_distinct(pieces)).otherwise(F.array().cast("array<string>"))


def most_similar(texts: DataFrame, candidates: DataFrame, least: float) -> DataFrame:
    """For each text, the most similar candidate with a similarity of ``least`` or more.

    Both inputs have a column ``text``.  Similarity is the number of pieces in both texts
    divided by that of pieces in either.  Of equally similar candidates the smallest text
    counts.  Returns ``text``, ``matched`` and ``similarity`` for texts that have a match.

    Only texts that share one of their rarest pieces are compared: two texts that are
    similar enough cannot differ in all of these.  So no text meets every candidate.
    """
    if not 0 < least <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    sides = [
        frame.select("text").where("text is not null").distinct().select("text", text_pieces("text").alias("pieces"))
        for frame in (texts, candidates)
    ]
    both = sides[0].select(F.explode("pieces").alias("piece")).unionByName(sides[1].select(F.explode("pieces").alias("piece")))
    counts = both.groupBy("piece").agg(F.count(F.lit(1)).alias("uses"))

    def by_rare_piece(side: DataFrame, text: str, pieces: str) -> DataFrame:
        ranked = (
            side.select("text", "pieces", F.explode("pieces").alias("piece"))
            .join(counts, "piece")
            .groupBy("text")
            .agg(F.first("pieces").alias(pieces), F.sort_array(F.collect_list(F.struct("uses", "piece"))).alias("ranked"))
        )
        size = F.size(pieces)
        # A little less than exact, so that rounding never shortens the list.
        needed = size - F.ceil(size * least - 1e-9).cast("int") + 1
        rare = F.explode(F.slice("ranked", F.lit(1), needed)).alias("rare")
        return ranked.select(F.col("text").alias(text), pieces, rare).select(text, pieces, F.col("rare.piece").alias("piece"))

    pairs = by_rare_piece(sides[0], "text", "own").join(by_rare_piece(sides[1], "matched", "other"), "piece")
    shared = F.size(F.array_intersect("own", "other"))
    similarity = shared / (F.size("own") + F.size("other") - shared)
    compared = pairs.select("text", "matched", similarity.alias("similarity")).where(F.col("similarity") >= least)
    best = compared.groupBy("text").agg(F.min(F.struct(-F.col("similarity"), "matched")).alias("best"))
    return best.select("text", "best.matched", (-F.col("best.col1")).alias("similarity"))
