"""Whiten embeddings: uncorrelated components of unit variance, the strongest first.

Golub-Kahan-Lanczos bidiagonalisation finds the singular vectors of the centred rows X
without their covariance matrix.  Every step is one pass over the rows, which multiplies
them with a direction and the result with the rows again.  Only sums as long as a vector
reach the driver.  The bidiagonal matrix that the steps build up is as small as a
covariance matrix, and its singular values and vectors give the components.

Entries are rounded to whole numbers first: their sums are exact, so the mean does not
depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycams.llm.components import cut_lineage

COMPONENTS = 8
#: Entries are multiplied by this before they are rounded down; then an offset is added.
STEPS, OFFSET = 1024, 100_000
#: Directions with less than this share of the largest deviation hold rounding errors only.
NEGLIGIBLE = 1e-10

#: Bytes of vectors that one task handles in a pass.
PARTITION_BYTES = 64 << 20


def _is_finite(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _packed(vectors: DataFrame) -> DataFrame:
    """Rows of ``id`` and whole numbers ``x`` as blocks of many rows, written once."""
    schema = T.StructType(
        [T.StructField("ids", T.ArrayType(vectors.schema["id"].dataType)), T.StructField("rows", T.BinaryType())]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("id"))
                rows = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype("<i8").tobytes()
                yield pa.RecordBatch.from_arrays([ids, pa.array([rows], pa.binary())], names=schema.names)

    blocks = cut_lineage(vectors.mapInArrow(run, schema))
    size = blocks.agg(F.sum(F.octet_length("rows"))).first()[0] or 0
    # Every later pass has a fixed cost per partition, so small ones are put together.
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))
    return blocks.coalesce(parts)


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """The sum of a list of numbers over all blocks.

    Each partition sends one such list to the task that adds them up.
    """

    def added(function: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = None
            for batch in batches:
                for data in batch.column(0):
                    numbers = function(data.as_buffer())
                    held = numbers if held is None else held + numbers
            if held is not None:
                yield pa.RecordBatch.from_arrays([pa.array([held.astype(kind).tobytes()], pa.binary())], names=["numbers"])

        return run

    parts = blocks.select("rows").mapInArrow(added(part), "numbers binary").repartition(1)
    total = parts.mapInArrow(added(lambda data: np.frombuffer(data, kind)), "numbers binary").collect()[0]  # one row
    return np.frombuffer(total.numbers, kind)


def _matrix(data: pa.Buffer, width: int) -> np.ndarray:
    return np.frombuffer(data, "<i8").reshape(-1, width)


def _orthogonal(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    for _ in range(2):  # the second time removes what rounding left
        vector = vector - others @ (others.T @ vector)
    return vector


def principal_directions(blocks: DataFrame, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """All directions of the centred rows (as columns), their singular values, and the sum of all squares.

    Step k finds a right vector v, a left vector u = (X v - b u') / a and the next v from
    X'u - a v, where a and b are the entries of the bidiagonal matrix.  A left vector is as
    long as the table, but it is always X g for some short g, which is kept instead.  New
    vectors are made orthogonal to all earlier ones on both sides.  There are as many
    passes as dimensions, so equal singular values are found as often as they occur.
    """
    width = len(mean)
    random = np.random.default_rng(0)
    right, short, images = (np.zeros((width, 0)) for _ in range(3))  # v, g and X'u of all steps
    diagonal: list[float] = []
    beside: list[float] = []  # above the diagonal; the first entry stands for no step
    following, link, squares = random.standard_normal(width), 0.0, 0.0
    for step in range(width):
        v = following / np.linalg.norm(following)
        direction = v - link * short[:, -1] if link else v
        ways = np.column_stack([short, direction])

        def products(data: pa.Buffer, ways: np.ndarray = ways) -> np.ndarray:
            centred = _matrix(data, width) - mean
            values = centred @ ways
            return np.concatenate([values.T @ values[:, -1], centred.T @ values[:, -1], [np.sum(centred**2)]])

        sums = _total(blocks, products)
        overlaps, norm, image, squares = sums[:step], sums[step], sums[step + 1 : -1], float(sums[-1])
        direction = direction - short @ overlaps
        image = image - images @ overlaps
        size = float(np.sqrt(max(norm - overlaps @ overlaps, 0)))
        if size <= NEGLIGIBLE * np.sqrt(squares):
            if not link:  # a random direction without deviation: none is left
                break
            size, direction, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            direction, image = direction / size, image / size
        right = np.column_stack([right, v])
        short, images = np.column_stack([short, direction]), np.column_stack([images, image])
        diagonal.append(size)
        beside.append(link)
        following = _orthogonal(image - size * v, right)
        link = float(np.linalg.norm(following))
        if link <= NEGLIGIBLE * np.sqrt(squares):  # these directions are complete; start among the others
            following, link = _orthogonal(random.standard_normal(width), right), 0.0
    if not diagonal:
        return right, np.zeros(0), squares
    _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(beside[1:], 1))
    return right @ turned.T, values, squares


def whiten(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = COMPONENTS,
    steps: int = STEPS,
    offset: int = OFFSET,
) -> DataFrame:
    """Each vector's coordinates along the strongest components, scaled to unit variance.

    An entry c counts as the whole number x = floor(``steps`` * c) + ``offset``.  Returns a
    row per vector and component: the id column, ``component`` (from 1, by falling
    variance), ``n`` (vectors in all), ``deviation`` (sum over entries of (n x - S) ** 2, where S
    is the sum of the x of all vectors; null if it exceeds a long), ``whitened``, ``explained``
    (share of the whole variance) and ``identity_error`` (largest difference between the
    covariance of the results and the identity matrix).

    Vectors that are null or hold null or non-finite entries are left out; zero vectors and
    repeated rows count.  All vectors have the same length.  Components without variance are
    left out, so equal vectors give no rows, and neither does an empty table.  Other columns
    are not read.
    """
    usable = vectors.select(vectors[id_column].alias("id"), vectors[vector_column].alias("vector"))
    usable = usable.where(_is_finite("vector"))
    whole = F.transform("vector", lambda c: F.floor(c.cast("double") * steps).cast("long") + offset)
    blocks = _packed(usable.select("id", whole.alias("x")))
    schema = T.StructType(
        [
            T.StructField(id_column, usable.schema["id"].dataType),
            T.StructField("component", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("deviation", T.LongType()),
            T.StructField("whitened", T.DoubleType()),
            T.StructField("explained", T.DoubleType()),
            T.StructField("identity_error", T.DoubleType()),
        ]
    )
    first = blocks.select(F.size("ids").alias("rows"), F.octet_length("rows").alias("bytes")).first()
    width = first.bytes // 8 // first.rows if first else 0
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)

    sums = _total(blocks, lambda data: np.append(_matrix(data, width).sum(0), len(data) // width // 8), np.int64)
    count, sums = int(sums[-1]), sums[:-1]
    mean = sums / count
    directions, values, squares = principal_directions(blocks, mean)
    kept = min(components, int(np.sum(values > NEGLIGIBLE * np.sqrt(squares))))
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions[:, :kept] / (values[:kept] / np.sqrt(count))
    explained = values[:kept] ** 2 / squares

    def covariances(data: pa.Buffer) -> np.ndarray:
        results = (_matrix(data, width) - mean) @ scaled
        return (results.T @ results).ravel()

    covariance = _total(blocks, covariances).reshape(kept, kept) / count
    error = float(np.abs(covariance - np.eye(kept)).max())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows in zip(*batch.columns, strict=True):
                numbers = _matrix(rows.as_buffer(), width)
                results = (numbers - mean) @ scaled
                gaps = count * numbers - sums
                too_large = np.sum(gaps.astype(np.float64) ** 2, axis=1) >= 2.0**63
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values.take(pa.array(np.repeat(np.arange(len(numbers)), kept))),
                        pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(numbers))),
                        pa.array(np.full(results.size, count)),
                        pa.array(np.repeat((gaps**2).sum(1), kept), mask=np.repeat(too_large, kept)),
                        pa.array(results.ravel()),
                        pa.array(np.tile(explained, len(numbers))),
                        pa.array(np.full(results.size, error)),
                    ],
                    names=schema.names,
                )

    return blocks.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight strongest components of all embeddings."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
