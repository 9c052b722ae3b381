"""Pack documents into sequences without padding, by powers of two.

The token count of a document, its end token included, is a sum of powers of two.
The document is cut into pieces of just these lengths, with the longest length
repeated as often as needed, and each piece is a sequence of its own.  Sequences
of equal length form a bucket, which trains as full batches, and no sequence
holds text of two documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycams.llm.blocks import text_blocks, texts_of
from citycams.llm.token_ids import token_encoder
from citycams.llm.vocabulary import vocabulary_path

END_TOKEN = 1
LONGEST = 2048


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two that add up to ``tokens``, none above ``longest``, longest first."""
    rest = tokens % longest
    powers = [1 << bit for bit in reversed(range(longest.bit_length() - 1)) if rest >> bit & 1]
    return [longest] * (tokens // longest) + powers


def power_of_two_pieces(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    vocabulary: str | None = None,
    longest: int = LONGEST,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """Sequences of power-of-two length that hold every token of every document.

    Returns one row per piece: the id column, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens`` (with the end token), ``sequence_id`` and ``offset`` (always 0,
    as a piece fills its sequence).  ``length`` names the bucket: writing with
    ``partitionBy("length")`` gives one folder per bucket.  Nothing is shuffled.
    A null or empty text is the end token alone; repeated rows are packed each;
    other columns are not read.  ``longest`` is a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest piece must be a power of two")
    path = vocabulary_path(vocabulary)
    source = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    schema = T.StructType(
        [
            T.StructField(id_column, source.schema["id"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
        ]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(path)
        for block in text_blocks(batches):
            rows: list[int] = []
            starts: list[int] = []
            lengths: list[int] = []
            pieces: list[bytes] = []
            totals: list[int] = []
            for row, text in enumerate(texts_of(block)):
                ids = np.append(encode(text), end_token).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    pieces.append(ids[start : start + length].tobytes())
                    totals.append(len(ids))
                    start += length
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id").take(pa.array(rows, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(pieces, pa.binary()),
                    pa.array(totals, pa.int64()),
                ],
                names=schema.names,
            )

    return source.mapInArrow(run, schema).withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as power-of-two sequences, with a checksum of each piece's ids."""
    pieces = power_of_two_pieces(spark.read.parquet(f"{root}/documents.parquet"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
