"""Near-duplicate documents by banded MinHash samples and odd sketches.

1. Each document gets the set of its word shingles, MinHash samples of the set,
   one key per band of samples, and an odd sketch: a bitmap in which every sample
   flips one bit.  Documents with equal sets become one class.
2. Classes that share a band key are band partners.  The number of bits in which their
   odd sketches differ estimates their similarity; partners that may reach the threshold,
   directly or through others, form a cluster.
3. Inside a cluster, links are confirmed on full sets; pairs that are connected already
   are skipped.
4. Confirmed links give the final components.

Large groups of band partners and large clusters are compared block by block in separate
tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycams.llm.blocks import text_blocks
from citycams.llm.components import connected_components, cut_lineage
from citycams.llm.words import distinct_sets, mix, shingles, words_of

#: 32 bands of 5 samples miss a pair of similarity 0.8 about three times in a million.
BANDS, BAND_SAMPLES = 32, 5
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
#: Shingles compared in one task; a document counts for this many more.
BLOCK_SHINGLES, DOCUMENT_COST = 1_000_000, 500
#: Band partners whose sketches are compared at once.
BLOCK_SKETCHES = 8192

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_SALTS = mix(np.arange(1001, SAMPLES + 1001, dtype=np.uint64))


def minhash_samples(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The MinHash samples of non-empty sets, one row per set."""
    samples = np.empty((len(bounds) - 1, SAMPLES), np.uint64)
    for number, factor in enumerate(_FACTORS):
        samples[:, number] = np.minimum.reduceat(sets * factor, bounds[:-1])
    return samples


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band; equal keys mean equal samples in the same band."""
    salted = mix(samples ^ _SALTS).reshape(-1, BANDS, BAND_SAMPLES)
    return mix(salted.sum(axis=2, dtype=np.uint64))


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps that hold for each bit whether an odd number of samples fell on it."""
    rows = len(samples)
    bits = (mix(samples ^ _SALTS) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)).astype(np.int64)
    places = bits + np.arange(rows)[:, None] * SKETCH_BITS
    counts = np.bincount(places.ravel(), minlength=rows * SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8).reshape(rows, SKETCH_BITS), axis=1)


def estimated_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Jaccard similarity of two sets whose odd sketches differ in so many bits."""
    share = np.minimum(2 * differing_bits / SKETCH_BITS, 1 - 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(1 - share)


def document_sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_id``, ``bands`` and ``sketch`` of each document.

    ``documents`` has the columns ``id`` and ``text``.  ``set_id`` is a 128-bit hash
    of the shingle set; it is null where there are no words.
    """
    schema = T.StructType(
        [
            T.StructField("id", documents.schema["id"].dataType),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_id", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
            T.StructField("sketch", T.BinaryType()),
        ]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets, bounds = distinct_sets(*shingles(words_of(block.column("text")), shingle_words))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            set_ids, bands, sketches = ([None] * len(sizes) for _ in range(3))
            if len(full):
                samples = minhash_samples(sets, bounds[np.append(full, len(sizes))])
                keys, bitmaps = band_keys(samples).view(np.int64), odd_sketches(samples)
                identity = _set_ids(sets, bounds[full])
                for place, row in enumerate(full.tolist()):
                    set_ids[row] = identity[place].tobytes()
                    bands[row] = keys[place]
                    sketches[row] = bitmaps[place].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(set_ids, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                names=schema.names,
            )

    return documents.mapInArrow(run, schema)


def _set_ids(sets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Two independent sums over each set, which do not depend on order."""
    return np.stack(
        [np.add.reduceat(mix(sets ^ salt), firsts) for salt in _SALTS[:2]], axis=1
    )


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % alike (Jaccard).

    Returns one row per input row: the id column, ``n_shingles`` (distinct shingles),
    ``component_id`` (smallest id reachable through links, itself included) and
    ``kept`` (true for that smallest id).  Words are parted by ASCII white space and
    compared with A to Z in lower case; a text with fewer words than a shingle is one
    shingle.  A null or empty text has no shingles and no links.  A row with a null
    id takes no part: its component is null and ``kept`` is true.  Repeated rows are
    equal sets and give equal rows.  Other columns are not read.
    """
    source = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    sketches = cut_lineage(document_sketches(source, shingle_words))
    classes = cut_lineage(
        sketches.where("id is not null and set_id is not null")
        .groupBy("set_id")
        .agg(
            F.min("id").alias("first_id"),
            F.any_value("n_shingles").alias("n_shingles"),
            F.any_value("bands").alias("bands"),
            F.any_value("sketch").alias("sketch"),
        )
    )
    links = _confirmed_links(source, _blocks(classes, _clusters(classes, percent)), shingle_words, percent)
    found = connected_components(links)
    components = classes.select("set_id", "first_id").join(
        found, F.col("first_id") == F.col("node"), "left"
    )
    components = components.select("set_id", F.coalesce("component", "first_id").alias("component"))
    return (
        sketches.select("id", "n_shingles", "set_id")
        .join(components, "set_id", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    All columns stay.  Of rows with the same id and text one is kept; documents with
    null or empty texts or null ids are in no group.
    """
    groups = near_duplicates(documents, id_column, text_column, shingle_words, percent)
    dropped = groups.where("not kept").select(id_column).distinct()
    kept = documents.join(dropped.hint("shuffle_hash"), id_column, "left_anti")
    whole = kept.select(F.struct(*documents.columns).alias("document"))  # apart from the number added here
    copies = Window.partitionBy(f"document.{id_column}", F.xxhash64(f"document.{text_column}")).orderBy(F.lit(0))
    return whole.withColumn("number", F.row_number().over(copies)).where("number = 1").select("document.*")


def _clusters(classes: DataFrame, percent: int) -> DataFrame:
    """Classes that may be alike to band partners: ``node``, ``component``."""
    partners = classes.select("first_id", F.explode("bands").alias("band"))
    sizes = partners.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / (BLOCK_SKETCHES / 2)).alias("blocks"), F.count(F.lit(1)).alias("n"))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks"))
    other = F.explode(F.expr("sequence(0L, greatest(blocks, 2L) - 1)")).alias("other")
    block = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    met = (
        partners.join(sizes.where("n > 1"), "band")
        .select("first_id", "band", own.alias("own"), other)
        .where("own <> other")
        .select("first_id", block)
        .join(classes.select("first_id", "n_shingles", "sketch"), "first_id")
        .repartition("block")
        .sortWithinPartitions("block")
    )
    kind = classes.schema["first_id"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if batch.num_rows:
                rows = batch if rest is None else pa.concat_batches([rest, batch])
                blocks = rows.column("block").to_numpy()
                last = int(np.searchsorted(blocks, blocks[-1]))  # it may go on in the next batch
                rest = rows.slice(last)
                yield _partner_links(rows.slice(0, last), percent)
        if rest is not None:
            yield _partner_links(rest, percent)

    return connected_components(met.mapInArrow(run, T.StructType([T.StructField("a", kind), T.StructField("b", kind)])))


def _partner_links(rows: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Links (``a``, ``b``) that connect what may be alike inside each block of sketches."""
    ids, blocks, sizes = rows.column("first_id"), rows.column("block").to_numpy(), rows.column("n_shingles").to_numpy()
    bitmaps = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
    edges = np.append(np.flatnonzero(np.diff(blocks, prepend=blocks[:1] - 1)), len(blocks))
    links: list[tuple[int, int]] = []
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        group = np.arange(begin, end)
        for row in range(begin, end - 1):
            others = np.arange(row + 1, end)
            others = others[group[others - begin] != group[row - begin]]
            for other in _may_be_alike(bitmaps, sizes, row, others, percent).tolist():
                if group[other - begin] != group[row - begin]:
                    group[group == group[other - begin]] = group[row - begin]
                    links.append((row, other))
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(ends[:, n])) for n in (0, 1)], names=["a", "b"])


def _may_be_alike(bitmaps: np.ndarray, sizes: np.ndarray, row: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``others`` whose sketch and set size allow the wanted similarity to ``row``."""
    similarity = percent / 100
    least = similarity - 6 * np.sqrt(similarity * (1 - similarity) / SAMPLES)  # six standard errors
    differing = np.bitwise_count(bitmaps[others] ^ bitmaps[row]).sum(axis=1)
    others = others[estimated_similarity(differing) >= least]
    return others[100 * np.minimum(sizes[others], sizes[row]) >= percent * np.maximum(sizes[others], sizes[row])]


def _blocks(classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deal the classes of each cluster to tasks so that every pair meets in one.

    A cluster of more than one block has a task for every two blocks.
    """
    members = clusters.join(classes.drop("bands"), F.col("node") == F.col("first_id")).drop("first_id")
    sizes = members.groupBy("component").agg(
        F.ceil(F.sum(F.col("n_shingles") + DOCUMENT_COST) / (BLOCK_SHINGLES / 2)).alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.expr("sequence(0L, greatest(blocks, 2L) - 1)")).alias("other")
    return (
        members.join(sizes, "component")
        .select("*", own.alias("own"), other)
        .where("own <> other")
        .select(
            "component", "node", "set_id", "sketch",
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        )
    )


def _confirmed_links(source: DataFrame, blocks: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what is alike inside each block."""
    texts = source.join(blocks.hint("shuffle_hash"), F.col("id") == F.col("node"))
    kind = source.schema["id"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        sets, bounds = distinct_sets(*shingles(words_of(block.column("text")), shingle_words))
        same = [
            row
            for row, (a, b, expected) in enumerate(
                zip(bounds[:-1], bounds[1:], block.column("set_id").to_pylist(), strict=True)
            )
            if a < b and _set_ids(sets[a:b], np.zeros(1, np.int64))[0].tobytes() == expected
        ]  # an id that repeats with another text joins more than the class meant
        bitmaps = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint64)
        groups = similar_groups(sets, bounds, bitmaps.reshape(-1, SKETCH_BITS // 64), np.array(same, int), percent)
        ids = block.column("node").to_pylist()
        pairs = [(ids[row], ids[groups[row]]) for row in same if groups[row] != row]
        return pa.table(
            [pa.array([p[n] for p in pairs], block.schema.field("node").type) for n in (0, 1)], names=["a", "b"]
        )

    return texts.select("component", "low", "high", "node", "set_id", "sketch", "text").groupBy(
        "component", "low", "high"
    ).applyInArrow(run, schema)


def similar_groups(
    sets: np.ndarray, bounds: np.ndarray, bitmaps: np.ndarray, rows: np.ndarray, percent: int
) -> np.ndarray:
    """For each row, a row of its group; groups join rows linked by full-set similarity."""
    sizes = np.diff(bounds)
    values, codes = np.unique(sets, return_inverse=True)
    seen = np.zeros(len(values), bool)
    group = np.arange(len(sizes))
    for place, row in enumerate(rows[:-1].tolist()):
        others = rows[place + 1 :]
        others = others[group[others] != group[row]]
        others = _may_be_alike(bitmaps, sizes, row, others, percent)
        if not len(others):
            continue
        own = codes[bounds[row] : bounds[row + 1]]
        seen[own] = True
        shared = np.array([np.count_nonzero(seen[codes[bounds[o] : bounds[o + 1]]]) for o in others.tolist()])
        seen[own] = False
        for other in others[100 * shared >= percent * (sizes[others] + sizes[row] - shared)].tolist():
            if group[other] != group[row]:
                group[group == group[other]] = group[row]
    return group


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents grouped where their 3-word shingle sets are at least 85 % alike."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=3, percent=85)
