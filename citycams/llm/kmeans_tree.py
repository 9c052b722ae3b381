"""Nearest neighbours through a hierarchical k-means tree.

A tree of centres is fitted on a bounded sample, and every vector is put into the leaf
that it reaches by the nearest centre at each level.  A query visits leaves best bin
first: a priority queue holds the branches passed by, nearest first.  The number of
leaves to visit is widened on the sample until the wanted recall is reached, and a query
goes on until its leaves hold enough vectors.  Distances
to all vectors of the visited leaves are computed exactly; only those that can still be
among the nearest, judging by the sample, leave a leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycams.llm.components import cut_lineage
from citycams.llm.vectors import is_usable, k_means, matrix_of, meetings, sampled, squared_distances

#: Branches of a node, vectors that a leaf aims at, and sampled vectors it needs.
BRANCHES, LEAF_VECTORS, LEAF_SAMPLE = 8, 256, 16
#: Sampled vectors that serve as queries when the number of visits is set.
TRIAL_QUERIES = 256


@dataclass
class CentreTree:
    """Nodes by number: the numbers and centres of their children.  Leaves have none."""

    children: list[np.ndarray] = field(default_factory=list)
    centres: list[np.ndarray] = field(default_factory=list)
    visits: int = 1
    sizes: dict[int, int] = field(default_factory=dict)  # indexed vectors by leaf

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to."""
        leaves = np.zeros(len(points), np.int64)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if not len(self.children[node]):
                leaves[rows] = node
                continue
            nearest = squared_distances(points[rows], self.centres[node]).argmin(1)
            waiting += [(int(child), rows[nearest == n]) for n, child in enumerate(self.children[node])]
        return leaves

    def nearest_leaves(self, point: np.ndarray, count: int, least: int = 0) -> list[int]:
        """The first leaves of a best-bin-first walk: ``count``, and more until they hold
        ``least`` indexed vectors."""
        waiting, leaves, held = [(0.0, 0)], [], 0
        while waiting and (len(leaves) < count or held < least):
            _, node = heapq.heappop(waiting)
            if not len(self.children[node]):
                leaves.append(node)
                held += self.sizes.get(node, 0)
                continue
            gaps = squared_distances(point[None], self.centres[node])[0]
            for distance, child in zip(gaps.tolist(), self.children[node].tolist(), strict=True):
                heapq.heappush(waiting, (distance, child))
        return leaves


def fit_tree(sample: np.ndarray, vectors: int, neighbours: int, recall: float) -> CentreTree:
    """A tree over sampled vectors for an index of so many ``vectors``."""
    tree = CentreTree([np.zeros(0, np.int64)], [sample[:0]])
    leaf_size = max(LEAF_SAMPLE, LEAF_VECTORS * len(sample) / max(vectors, 1))
    waiting = [(0, sample)]
    while waiting:
        node, points = waiting.pop()
        if len(points) <= leaf_size:
            continue
        centres = k_means(points, BRANCHES)
        if len(centres) < 2:
            continue
        first = len(tree.children)
        tree.children[node] = np.arange(first, first + len(centres))
        tree.centres[node] = centres
        nearest = squared_distances(points, centres).argmin(1)
        for number in range(len(centres)):
            tree.children.append(np.zeros(0, np.int64))
            tree.centres.append(sample[:0])
            waiting.append((first + number, points[nearest == number]))
    tree.visits = _enough_visits(tree, sample, neighbours, recall)
    return tree


def _enough_visits(tree: CentreTree, sample: np.ndarray, neighbours: int, recall: float) -> int:
    """Visits that find the wanted share of the sample's own nearest neighbours."""
    leaves = tree.leaves_of(sample)
    leaf_count = sum(not len(children) for children in tree.children)
    needed = []
    for row in range(0, len(sample), max(1, len(sample) // TRIAL_QUERIES)):
        gaps = squared_distances(sample[row : row + 1], sample)[0]
        gaps[row] = np.inf
        nearest = np.argsort(gaps, kind="stable")[: min(neighbours, len(sample) - 1)]
        place = {leaf: n for n, leaf in enumerate(tree.nearest_leaves(sample[row], leaf_count), 1)}
        needed += [place[leaf] for leaf in leaves[nearest].tolist()]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.97,
) -> DataFrame:
    """The ``neighbours`` nearest ``vectors`` of each query by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``, the distance in
    double precision; equal distances are ranked by id.  A query does not find rows of
    its own id.  Rows with a null id, and vectors that are null, zero or hold a null or
    non-finite component, take no part.  Rows that repeat an id and vector count once.
    All vectors must have the same length.  Other columns are not read.
    """

    def taken(frame: DataFrame) -> DataFrame:
        chosen = frame.select(frame[id_column].alias("id"), frame[vector_column].alias("vector"))
        return chosen.where("id is not null").where(is_usable("vector")).distinct()

    indexed, asked = taken(vectors), taken(queries)
    kind = indexed.schema["id"].dataType
    schema = T.StructType(
        [
            T.StructField("query_id", asked.schema["id"].dataType),
            T.StructField(id_column, kind),
            T.StructField("score", T.DoubleType()),
        ]
    )
    sample_ids, sample = sampled(indexed)
    tree = fit_tree(sample, indexed.count(), neighbours, recall)
    sample_leaves = tree.leaves_of(sample)

    def limits(ids: np.ndarray, points: np.ndarray, leaves: list[list[int]]) -> list[float]:
        """Distances within which the sampled vectors of the leaves are enough already."""
        found = []
        for own, point, visited in zip(ids, points, leaves, strict=True):
            gaps = squared_distances(point[None], sample)[0]
            gaps = gaps[(sample_ids != own) & np.isin(sample_leaves, visited)]
            if len(gaps) < neighbours:
                found.append(np.inf)
                continue
            # A little more, as these distances are rounded differently.
            found.append(np.sqrt(np.partition(gaps, neighbours - 1)[neighbours - 1]) + 1e-6 * np.abs(point).max())
        return found

    def to_leaves(visits: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    points = matrix_of(batch.column("vector"))
                    if visits:
                        leaves = [tree.nearest_leaves(point, tree.visits, least) for point in points]
                        within = limits(batch.column("id").to_numpy(zero_copy_only=False), points, leaves)
                    else:
                        leaves = [[leaf] for leaf in tree.leaves_of(points).tolist()]
                        within = [0.0] * len(batch)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(leaves, pa.list_(pa.int64())), pa.array(within, pa.float64())],
                        names=["id", "vector", "leaves", "within"],
                    )

        return run

    def placed(frame: DataFrame, visits: bool) -> DataFrame:
        more = [T.StructField("leaves", T.ArrayType(T.LongType())), T.StructField("within", T.DoubleType())]
        found = frame.mapInArrow(to_leaves(visits), T.StructType([*frame.schema.fields, *more]))
        return cut_lineage(found).select(F.explode("leaves").alias("leaf"), "id", "vector", "within")

    def measure(group: pa.Table) -> pa.Table:
        visits = group.column("visits").to_numpy()
        ids = group.column("id").combine_chunks()
        within = group.column("within").to_numpy()
        points = matrix_of(group.column("vector"))
        order = np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable")
        members = order[~visits[order]]  # by id, so that a stable sort breaks ties
        query_rows, found_rows, scores = [], [], []
        for row in np.flatnonzero(visits).tolist():
            others = members[(ids.take(pa.array(members)).to_numpy(zero_copy_only=False) != ids[row].as_py())]
            distances = np.sqrt(((points[others] - points[row]) ** 2).sum(1))
            best = np.argsort(distances, kind="stable")[:neighbours]
            best = best[distances[best] <= within[row]]
            query_rows += [row] * len(best)
            found_rows += others[best].tolist()
            scores += distances[best].tolist()
        return pa.table(
            [ids.take(pa.array(r, pa.int64())) for r in (query_rows, found_rows)] + [pa.array(scores, pa.float64())],
            names=schema.names,
        )

    members = placed(indexed, visits=False)
    tree.sizes = dict(members.groupBy("leaf").count().collect())  # one row per leaf
    # A query passes over the vectors of its own id.
    least = neighbours + (members.groupBy("id").count().agg(F.max("count")).first()[0] or 0)
    met = meetings(members, placed(asked, visits=True), ["leaf"])
    found = met.groupBy("leaf", "member_block", "visitor_block").applyInArrow(measure, schema)
    nearest = Window.partitionBy("query_id").orderBy("score", id_column)
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", id_column, "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 100 = 0"))
