"""Count the tokens of every text, huge ones in overlapping chunks.

A text of more than one chunk is encoded piece by piece, so memory stays bounded.  Each
chunk runs some way into the next one.  Where both encodings hold the same token of the
same word, they agree from there on, and the counts are put together at its end.  If the
overlap has no such token, it is widened.

Why the place is safe: words are found from left to right without looking back, so two
scans that end a word at the same place find the same words after it.  Inside a word,
byte-pair encoding is settled by neighbours: a row of tokens is the encoding of a word if
every two neighbours stay two tokens when encoded alone.  Neighbours before the shared
token come from one encoding, the others from the other one.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from citycams.llm.blocks import text_blocks, texts_of

DEFAULT_FILE = "word_bpe_49k.json"
#: Characters per chunk, and how far a chunk runs into the next one at first.
CHUNK, OVERLAP = 1 << 16, 512
#: Characters after a word's end that may decide where it ends ("'r" may go on as "'re").
LOOK_AHEAD = 2
#: Tokens that a training sequence holds.
SEQUENCE_TOKENS = 2048


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a JSON file, kept by each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class Chunk:
    """The tokens of a part of a text, with places counted in the whole text."""

    begin: int
    stop: int
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    word_ends: np.ndarray

    def shareable(self, text: str, begin: int, stop: int) -> dict[tuple[int, int, int, int], int]:
        """Tokens inside a stretch that another encoding may share, and how many end with each.

        They hold whole characters, and combine with none before or after them.
        A word that runs beyond the stretch counts as ending there.
        """
        first, last = np.searchsorted(self.starts, begin), np.searchsorted(self.ends, stop)
        found = {}
        for n in range(first, last):
            start, end = int(self.starts[n]), int(self.ends[n])
            whole = (n == 0 or self.ends[n - 1] <= start) and (n + 1 == len(self.ids) or self.starts[n + 1] >= end)
            if whole and start < end < stop - LOOK_AHEAD and _stands_alone(text[start]) and _stands_alone(text[end]):
                found[start, end, int(self.ids[n]), min(int(self.word_ends[n]), stop)] = n + 1
        return found

    def same_beginning(self, other: Chunk, count: int) -> bool:
        """Whether the first ``count`` tokens are the same."""
        return np.array_equal(self.ends[:count], other.ends[:count]) and np.array_equal(self.ids[:count], other.ids[:count])


def _stands_alone(character: str) -> bool:
    """Whether a character never combines with the one before it."""
    return unicodedata.category(character)[0] != "M" and not "\u1160" <= character <= "\u11ff"


def _encoded(tokenizer: Tokenizer, text: str, begin: int, stop: int) -> Chunk:
    encoding = tokenizer.encode(text[begin:stop], add_special_tokens=False)
    places = np.array(encoding.offsets, np.int64).reshape(-1, 2) + begin
    words = np.array(encoding.word_ids, np.int64)
    ends = places[:, 1]
    word_ends = ends[np.searchsorted(words, words, "right") - 1] if len(words) else ends
    return Chunk(begin, min(stop, len(text)), places[:, 0], ends, np.array(encoding.ids, np.int64), word_ends)


def _inside(names: list[str], text: str, place: int) -> bool:
    """Whether a place cuts the name of a special token."""
    return any(text.find(name, max(0, place - len(name) + 1), place + len(name) - 1) >= 0 for name in names)


def _splice(text: str, left: Chunk, right: Chunk, names: list[str]) -> tuple[int, int] | None:
    """How many tokens of each chunk end at the first place from which both agree."""
    if not len(left.ends) or left.ends[-1] <= right.begin:
        if not len(right.starts) or right.starts[0] >= left.stop:
            return len(left.ids), 0  # nothing but white space in the overlap
    known = left.shareable(text, right.begin, left.stop)
    for token, count in right.shareable(text, right.begin, left.stop).items():
        if token in known and not _inside(names, text, token[0]) and not _inside(names, text, token[1]):
            return known[token], count
    return None


def spliced_count(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of a text, never encoding much more than a chunk at once."""
    names = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    left = _encoded(tokenizer, text, 0, chunk + overlap)
    total = counted = 0  # tokens counted in all, and those of the left chunk counted before
    while left.stop < len(text):
        middle, width = left.begin + chunk, overlap
        right = _encoded(tokenizer, text, middle, middle + chunk + overlap)
        splice = _splice(text, left, right, names)
        while splice is None and left.stop < len(text):
            width *= 2
            before, left = left, _encoded(tokenizer, text, left.begin, middle + width)
            if not before.same_beginning(left, counted):  # the last splice no longer holds
                return len(tokenizer.encode(text, add_special_tokens=False))
            right = _encoded(tokenizer, text, middle, middle + chunk + width)
            splice = _splice(text, left, right, names)
        if splice is None:
            break
        total += splice[0] - counted
        counted, left = splice[1], right
    return total + len(left.ids) - counted


def count_tokens(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_file: str | None = None,
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """The size of every whole text in bytes (``n_bytes``) and tokens (``n_tokens``).

    Tokens are those of the ``tokenizers`` library without added special tokens; names of
    special tokens inside a text count as such.  One row per input row: the id column and
    both sizes.  A null text counts as empty; repeated rows stay; an empty table gives no
    rows; other columns are not read.  Nothing is shuffled.  ``tokenizer_file`` is a JSON
    file that every machine can open.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    source = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    schema = T.StructType(
        [
            T.StructField(id_column, source.schema["id"].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
        ]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for block in text_blocks(batches):
            texts = texts_of(block)
            short = [text if len(text) <= chunk else "" for text in texts]
            counts = [len(encoding) for encoding in tokenizer.encode_batch_fast(short, add_special_tokens=False)]
            for row, text in enumerate(texts):
                if len(text) > chunk:
                    counts[row] = spliced_count(tokenizer, text, chunk, overlap)
            sizes = [len(text.encode()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], names=schema.names
            )

    return source.mapInArrow(run, schema)


def counted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counted = count_tokens(spark.read.parquet(f"{root}/documents.parquet"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
