"""Shared parts of the vector searches: usable rows, k-means, and bounded meetings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that a search structure is fitted on at most; all vectors are indexed.
SAMPLE_VECTORS = 16_384
#: Indexed vectors, and searching vectors, that meet in one task at most on average.
MEETING_VECTORS = 2048


def is_usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def sampled(vectors: DataFrame, most: int = SAMPLE_VECTORS) -> tuple[np.ndarray, np.ndarray]:
    """The ids with the smallest hashes, ``most`` at most, and their vectors as rows."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(most).select("id", "vector").toArrow()
    return rows.column("id").to_numpy(), matrix_of(rows.column("vector"))


def matrix_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay finite.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    gaps = (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)
    return np.maximum(gaps, 0)


def k_means(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """At most ``count`` centres of the points, the same for the same input."""
    distinct = np.unique(points, axis=0)
    chosen = np.random.default_rng(0).permutation(len(distinct))[:count]
    centres = distinct[chosen]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        order = np.argsort(nearest, kind="stable")
        full = np.flatnonzero(sizes)
        firsts = np.append(0, np.cumsum(sizes))[full]
        centres = np.add.reduceat(points[order], firsts, axis=0) / sizes[full, None]
    return centres


def meetings(members: DataFrame, visitors: DataFrame, key: list[str]) -> DataFrame:
    """Bring members and visitors of the same key together in groups of bounded size.

    Both have the columns of ``key``, ``id`` and the same others.  A crowded key is
    dealt to several groups, and every visitor meets every member of its key in exactly
    one of them.  The result adds ``visits`` (whether the row is a visitor),
    ``member_block`` and ``visitor_block``; group by these two and the key.
    """
    sizes = []
    for name, frame in (("member_blocks", members), ("visitor_blocks", visitors)):
        blocks = F.ceil(F.count(F.lit(1)) / MEETING_VECTORS)
        sizes.append(frame.groupBy(*key).agg(blocks.alias(name)))
    both = sizes[0].join(sizes[1], key)

    def dealt(frame: DataFrame, own: str, other: str, visits: bool) -> DataFrame:
        return (
            frame.join(both, key)
            .withColumn(f"{own}_block", F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")))
            .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
            .withColumn("visits", F.lit(visits))
            .select(*frame.columns, "visits", "member_block", "visitor_block")
        )

    return dealt(members, "member", "visitor", False).union(dealt(visitors, "visitor", "member", True))
