"""Write token sequences to binary shards in training order, and read them back.

A keyed Feistel permutation gives every sequence a slot in a random order.  The slot follows
from the document's id and the place in the document, so the same key always repeats the
order, however the documents are spread over files and tasks.  The range of slots is divided evenly among shards; each shard is
one file whose records follow the order of slots and all have the same length.  Record
n of the whole training order is thus found from file sizes alone, and reading can stop
and go on anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citycams.llm.blocks import text_blocks, texts_of
from citycams.llm.token_ids import token_encoder
from citycams.llm.vocabulary import load_vocabulary, vocabulary_path
from citycams.llm.words import mix
from citycams.session import run_path

SEQUENCE_TOKENS = 256
SHARD_BYTES = 32 << 20
#: Records handed on at once when a shard is read.
READ_RECORDS = 8192
#: A document's sequences take successive numbers, this many apart from those of the next id.
#: Where numbers meet all the same, the records themselves decide the order.
NUMBERS_PER_DOCUMENT = 1 << 20
#: Slots are numbers below this one.
SLOTS = 1 << 63
FEISTEL_ROUNDS = 6
#: Stands in a record for a null document id.
NO_ID = -(1 << 63)
#: Every record ends with the end token, 1, which Spark's text writer adds as its line end.
END_TOKEN, RECORD_END = 1, "\x01\x00"


@cache
def record_type(sequence_tokens: int) -> np.dtype:
    """The fields of a record, little-endian and without gaps."""
    return np.dtype(
        [
            ("document", "<i8"),
            ("start", "<u4"),
            ("tokens", "<u2"),
            ("ids", "<u2", (sequence_tokens - 1,)),
            ("end", "<u2"),
        ]
    )


def permuted(numbers: np.ndarray, key: int) -> np.ndarray:
    """A one-to-one map of 0 .. SLOTS - 1 onto itself that looks random.

    The Feistel network maps 64-bit numbers; those that leave the range go through it
    again until they are back inside, which keeps the map one-to-one.
    """
    keys = mix(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) + mix(np.array([key], np.uint64)))
    half, low = np.uint64(32), np.uint64(0xFFFFFFFF)
    result = numbers.astype(np.uint64)
    outside = np.arange(len(result))
    while len(outside):
        left, right = result[outside] >> half, result[outside] & low
        for round_key in keys:
            left, right = right, left ^ (mix(right ^ round_key) & low)
        result[outside] = left << half | right
        outside = outside[result[outside] >= SLOTS]
    return result


def write_token_shards(
    documents: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    key: int = 0,
    sequence_tokens: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
) -> None:
    """Write all documents as sequences of ``sequence_tokens`` tokens in a keyed order.

    Each document is cut into sequences, of which the last is filled with end tokens; a
    null or empty text is one sequence of end tokens.  ``path`` is a new folder with one
    file per shard.  Spark's own writer commits the files, so a repeated task leaves no
    trace.  Ids must be integers or null; repeated rows are written each; other columns are
    not read.  The vocabulary must fit 16 bits.
    """
    file = vocabulary_path(vocabulary)
    if len(load_vocabulary(file).token_bytes) > 1 << 16:
        raise ValueError("token ids must fit 16 bits")
    given = F.col(id_column).cast("long")
    source = documents.select(
        F.coalesce(given, F.lit(NO_ID)).alias("id"),
        F.coalesce(given, F.xxhash64(text_column)).alias("place"),
        F.col(text_column).alias("text"),
    )
    text_size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-text_size // SHARD_BYTES))  # two bytes for about two bytes of text
    width = -(-SLOTS // shards)
    content = sequence_tokens - 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(file)
        for block in text_blocks(batches):
            encoded = [encode(text) for text in texts_of(block)]
            lengths = np.array([len(ids) for ids in encoded])
            counts = np.maximum(-(-lengths // content), 1)
            records = np.zeros(counts.sum(), record_type(sequence_tokens))
            firsts = np.append(0, np.cumsum(counts))
            part = np.arange(len(records)) - np.repeat(firsts[:-1], counts)
            records["document"] = np.repeat(block.column("id").to_numpy(), counts)
            records["start"] = part * content
            records["tokens"] = np.minimum(np.repeat(lengths, counts) - part * content, content)
            tokens = np.full((len(records), content), END_TOKEN, np.uint16)
            for ids, first, count in zip(encoded, firsts.tolist(), counts.tolist(), strict=False):
                tokens[first : first + count].reshape(-1)[: len(ids)] = ids
            records["ids"] = tokens
            places = np.repeat(block.column("place").to_numpy(), counts).astype(np.uint64)
            numbers = places * np.uint64(NUMBERS_PER_DOCUMENT) + part.astype(np.uint64)
            slots = permuted(numbers % np.uint64(SLOTS), key)
            size = records.dtype.itemsize
            data = np.frombuffer(records.tobytes(), np.uint8).reshape(-1, size)[:, : size - len(RECORD_END)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((slots // np.uint64(width)).astype(np.int32)),
                    pa.array(slots.astype(np.int64)),
                    pa.array([row.tobytes() for row in data], pa.binary()),
                ],
                names=["shard", "slot", "record"],
            )

    records = source.mapInArrow(run, "shard int, slot long, record binary")
    ordered = records.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot", "record")
    # A cast to string keeps the bytes as they are.
    lines = ordered.select("shard", F.col("record").cast("string").alias("value"))
    lines.write.partitionBy("shard").option("lineSep", RECORD_END).text(path)


def read_token_shards(
    spark: SparkSession, path: str, from_position: int = 0, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Sequences of written shards from a place in the training order on.

    Returns ``position`` (from 0 without gaps), ``shard``, ``byte_offset`` in the
    shard's file, ``doc_id``, ``start`` (tokens of the document before the sequence),
    ``n_tokens`` and ``ids`` (binary, little-endian unsigned 16-bit, without filling).
    Shards before the wanted position are not read.
    """
    fields = record_type(sequence_tokens)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    if "shard" not in files.columns:  # no document was written
        files = files.withColumn("shard", F.lit(None).cast("int"))
    in_order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    records = F.expr(f"length div {fields.itemsize}")
    first = F.coalesce(F.sum(records).over(in_order), F.lit(0)).alias("first")
    # A row per file, found without reading the files.
    starts = files.select(F.col("shard").alias("of"), records.alias("records"), first)
    starts = starts.where(F.col("first") + F.col("records") > from_position)
    resumed = starts.agg(F.min("of")).first()[0]
    files = files.where(F.col("shard") >= F.lit(resumed).cast("int"))  # the folder names rule out the others

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, first, content in zip(*batch.columns, strict=True):
                records = np.frombuffer(content.as_buffer(), fields)
                for begin in range(max(0, from_position - first.as_py()), len(records), READ_RECORDS):
                    rows = records[begin : begin + READ_RECORDS]
                    number = np.arange(begin, begin + len(rows))
                    ids = [r[:n].tobytes() for r, n in zip(rows["ids"], rows["tokens"].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(number + first.as_py()),
                            pa.array(np.full(len(rows), shard.as_py(), np.int32)),
                            pa.array(number * fields.itemsize),
                            pa.array(rows["document"], mask=rows["document"] == NO_ID),
                            pa.array(rows["start"].astype(np.int64)),
                            pa.array(rows["tokens"].astype(np.int64)),
                            pa.array(ids, pa.binary()),
                        ],
                        names=["position", "shard", "byte_offset", "doc_id", "start", "n_tokens", "ids"],
                    )

    contents = files.join(starts.hint("broadcast"), F.col("shard") == F.col("of"))  # a few bytes per file
    return contents.select("shard", "first", "content").mapInArrow(
        run, "position long, shard int, byte_offset long, doc_id long, start long, n_tokens long, ids binary"
    )


def ordered_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to shards under the checkpoint folder; return what they hold."""
    path = run_path(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{root}/documents.parquet"), path)
    return read_token_shards(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
