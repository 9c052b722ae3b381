"""Near-duplicate vectors through an inverted multi-index.

Unit vectors are cut in halves and each half has a codebook of its own, so that every
pair of codes is a cell of a grid.  Each vector lies in the cell of its nearest codes
and searches cells in order of distance, walking along both sorted code lists at once.
It stops at a distance which holds the wanted share of neighbours.  What meets in a
cell is compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycams.llm.components import connected_components, cut_lineage
from citycams.llm.vectors import (
    is_usable,
    k_means,
    matrix_of,
    meetings,
    sampled,
    squared_distances,
    unit_rows,
)

#: Vectors per cell that the codebooks aim at, and the most codes of a half.
CELL_VECTORS, MOST_CODES = 64, 1024


@dataclass(frozen=True)
class CodeGrid:
    """Codebooks of both vector halves, and how much further than its nearest cell a
    vector searches (in squared distance)."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def code_distances(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = units.shape[1] // 2
        return squared_distances(units[:, :middle], self.first), squared_distances(units[:, middle:], self.second)

    def nearest_cells(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Cells within reach of one vector, nearest first, from its code distances."""
        rows, columns = np.argsort(first), np.argsort(second)
        a, b = first[rows].tolist(), second[columns].tolist()
        limit = a[0] + b[0] + self.reach
        waiting, cells = [(a[0] + b[0], 0, 0)], []
        while waiting:
            distance, i, j = heapq.heappop(waiting)
            if distance > limit:
                break
            cells.append(int(rows[i]) * len(b) + int(columns[j]))
            if j + 1 < len(b):
                heapq.heappush(waiting, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(waiting, (a[i + 1] + b[0], i + 1, 0))
        return cells


def fit_grid(units: np.ndarray, vectors: int, similarity: float, recall: float) -> CodeGrid:
    """Fit codebooks on sampled unit vectors for an index of so many ``vectors``.

    The reach is measured with made neighbours of the sample, which lie just at the
    wanted similarity in random directions: nearer ones are found more often.
    """
    codes = int(min(MOST_CODES, max(1, (vectors / CELL_VECTORS) ** 0.5), max(1, len(units) / 8)))
    middle = units.shape[1] // 2
    grid = CodeGrid(k_means(units[:, :middle], codes), k_means(units[:, middle:], codes), 0.0)
    random = np.random.default_rng(1).normal(size=units.shape)
    random -= (random * units).sum(1, keepdims=True) * units
    lengths = np.maximum(np.linalg.norm(random, axis=1, keepdims=True), 1e-12)
    made = similarity * units + (1 - similarity**2) ** 0.5 * random / lengths
    own_first, own_second = grid.code_distances(units)
    made_first, made_second = grid.code_distances(made)
    here = np.arange(len(units))
    there = own_first[here, made_first.argmin(1)] + own_second[here, made_second.argmin(1)]
    reach = np.quantile(there - own_first.min(1) - own_second.min(1), recall)
    return CodeGrid(grid.first, grid.second, float(reach) + 1e-9)


def similar_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    similarity: float = 0.93,
    recall: float = 0.999,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``similarity``.

    Returns one row per input row: the id column, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (true for that smallest id).  Cosines are computed in double precision.
    Rows whose label or vector is null, and vectors that are zero or hold a null or
    non-finite component, have no links.  Equal vectors are one in the index and count
    one link each; a row with a null id is in no group.  All vectors must have the same
    length.  Other columns are not read.
    """
    source = vectors.select(
        vectors[id_column].alias("id"), vectors[label_column].alias("label"), vectors[vector_column].alias("vector")
    )
    usable = source.where("id is not null and label is not null").where(is_usable("vector"))
    classes = cut_lineage(
        usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    found = cut_lineage(_cell_links(classes, similarity, recall))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    facts = (
        classes.join(linked, "id", "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        source.join(facts, ["label", "vector"], "left")
        .select(
            F.col("id").alias(id_column),
            F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def _cell_links(classes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``id``, ``links`` and ``root`` of what is linked inside each cell.

    ``links`` counts the linked vectors that a visitor of the cell finds there.  A member of
    the cell counts a visitor only if it does not visit that one's cell itself, so both ends
    count each found pair once.  ``root`` is a node of the same component.
    """
    kind = classes.schema["id"].dataType
    schema = T.StructType(
        [T.StructField("id", kind), T.StructField("links", T.LongType()), T.StructField("root", kind)]
    )
    _, sample = sampled(classes)
    if not len(sample):
        return classes.sparkSession.createDataFrame([], schema)
    grid = fit_grid(unit_rows(sample), classes.count(), similarity, recall)

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                first, second = grid.code_distances(unit_rows(matrix_of(batch.column("vector"))))
                cells = [grid.nearest_cells(a, b) for a, b in zip(first, second, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], names=[*batch.schema.names, "cells"])

    with_cells = T.StructType([*classes.schema.fields, T.StructField("cells", T.ArrayType(T.LongType()))])
    searched = cut_lineage(classes.mapInArrow(visit, with_cells))
    columns = ["label", "id", "copies", "vector"]
    members = searched.select(F.col("cells")[0].alias("cell"), *columns, "cells")
    visitors = searched.select(F.explode("cells").alias("cell"), *columns, F.slice("cells", 1, 1).alias("cells"))

    def compare(group: pa.Table) -> pa.Table:
        visits = group.column("visits").to_numpy()
        ids = group.column("id")
        units = unit_rows(matrix_of(group.column("vector")))
        copies = group.column("copies").to_numpy()
        id_values = np.unique(ids.to_numpy(), return_inverse=True)[1]
        here, there = np.flatnonzero(visits), np.flatnonzero(~visits)
        linked = units[here] @ units[there].T >= similarity
        linked &= id_values[here][:, None] != id_values[there]
        counts = np.zeros(len(ids), np.int64)
        counts[here] = linked @ copies[there]
        cells = group.column("cells").combine_chunks()
        homes = cells.take(pa.array(here)).flatten().to_numpy()
        counts[there] = (linked & ~_visited(cells.take(pa.array(there)), homes)).T @ copies[here]
        roots = _roots(linked)
        root_rows = np.empty(len(ids), np.int64)
        root_rows[here], root_rows[there] = there[roots[0]], there[roots[1]]
        touched = np.zeros(len(ids), bool)
        touched[here], touched[there] = linked.any(1), linked.any(0)
        rows = pa.array(np.flatnonzero(touched))
        return pa.table(
            [ids.take(rows), pa.array(counts[touched]), ids.take(pa.array(root_rows[touched]))], names=schema.names
        )

    met = meetings(members, visitors, ["label", "cell"])
    return met.groupBy("label", "cell", "member_block", "visitor_block").applyInArrow(compare, schema)


def _visited(cells: pa.ListArray, homes: np.ndarray) -> np.ndarray:
    """For each home cell and each list of visited cells, whether the list holds the home."""
    known, codes = np.unique(homes, return_inverse=True)
    places = cells.flatten().to_numpy()
    rows = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    at = np.minimum(np.searchsorted(known, places), max(len(known) - 1, 0))
    met = np.zeros((len(known), len(cells)), bool)
    if len(known):
        same = known[at] == places
        met[at[same], rows[same]] = True
    return met[codes]


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix, the first column of its component."""
    columns = np.arange(linked.shape[1])
    while True:
        rows = np.where(linked, columns, linked.shape[1]).min(1, initial=linked.shape[1])
        lower = np.minimum(columns, np.where(linked, rows[:, None], linked.shape[1]).min(0, initial=linked.shape[1]))
        if (lower == columns).all():
            return np.minimum(rows, linked.shape[1] - 1), columns
        columns = lower


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings linked where label and direction agree."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
