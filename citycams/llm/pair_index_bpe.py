"""Byte-pair encoding and decoding of whole texts by a pair occurrence index.

Each task gathers the distinct words of its texts into one symbol array and maps
every mergeable pair to all its positions.  Merge rules are then applied in
ascending rank, each to all its positions at once, and only the lists of the
pairs beside a merge change.  Texts are put together from the encoded words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycams.llm.blocks import text_blocks, texts_of
from citycams.llm.vocabulary import PIECE_PATTERN, Vocabulary, load_vocabulary, vocabulary_path

#: Text bytes encoded at once; they share the fixed cost of each merge rule.
ENCODE_BYTES = 4 << 20
#: Encoded words that a Python worker remembers between blocks.
REMEMBERED_WORDS = 250_000


class PairIndexEncoder:
    """Encodes and decodes texts with the merge rules of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        keys = np.array(vocabulary.left, np.int64) << 32 | np.array(vocabulary.right, np.int64)
        self._rank_of_key = np.argsort(keys)
        self._keys = keys[self._rank_of_key]
        self._pieces = regex.compile(PIECE_PATTERN)
        names = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        A space always starts a new piece unless more white space follows it, so
        texts are cut at spaces and each distinct word is encoded once.  Texts
        with longer white space after a space are cut by the full pattern.
        """
        cut = [self._at_spaces(text) for text in texts]
        distinct = set().union(*cut)
        unsafe = {word for word in distinct if word == " " or word[1:2].isspace()}
        if unsafe:
            cut = [
                words if unsafe.isdisjoint(words) else self._in_pieces(text)
                for words, text in zip(cut, texts, strict=True)
            ]
            distinct = set().union(*cut)
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        self._words.update(self._encode_words(list(distinct.difference(self._words))))
        return [b"".join(map(self._words.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids; broken UTF-8 becomes U+FFFD."""
        tokens = self.vocabulary.token_bytes
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")

    @staticmethod
    def _at_spaces(text: str) -> list[str]:
        """The text cut before every space; each word but the first starts with one."""
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def _in_pieces(self, text: str) -> list[str]:
        runs = self._special.split(text) if self._special else [text]
        return [
            piece
            for run in runs
            for piece in ([run] if run in self.vocabulary.special else self._pieces.findall(run))
        ]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        special = self.vocabulary.special
        some_special = self._special and self._special.search("".join(words))
        cut = [self._in_pieces(word) if some_special else self._pieces.findall(word) for word in words]
        pieces = [b"\0" if piece in special else piece.encode() for own in cut for piece in own]
        if not pieces:
            return dict.fromkeys(words, b"")
        ends = np.cumsum([len(piece) for piece in pieces]) - 1
        word_bytes = np.append(0, ends + 1)[np.cumsum([0, *map(len, cut)])]
        symbols = self.vocabulary.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        if some_special:
            fixed = [(n, special[piece]) for n, piece in enumerate(p for own in cut for p in own) if piece in special]
            symbols[ends[[n for n, _ in fixed]]] = [i for _, i in fixed]
        symbols = self._merge(symbols, ends)
        kept = symbols >= 0
        ids = symbols[kept].astype("<u4").tobytes()
        bounds = (4 * np.concatenate([[0], np.cumsum(kept)])[word_bytes]).tolist()
        return {word: ids[a:b] for word, a, b in zip(words, bounds, bounds[1:], strict=False)}

    def _merge(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Apply all merge rules inside pieces, whose last positions are ``ends``;
        a symbol that was merged into the one before it becomes -1."""
        size = len(symbols)
        left, right, merged = self.vocabulary.left, self.vocabulary.right, self.vocabulary.merged
        symbols = np.append(symbols, -1)  # position ``size`` stands for no neighbour
        after = np.arange(1, size + 2)
        before = np.arange(-1, size)
        before[0] = size
        before[ends + 1] = size
        after[ends] = after[size] = size

        positions, ranks = self._known_pairs(symbols, np.arange(size), after[:size])
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        firsts = np.flatnonzero(np.diff(ranks, prepend=-1))
        waiting = ranks[firsts].tolist()  # ascending, hence a heap
        index: dict[int, list[int] | np.ndarray] = dict(
            zip(waiting, np.split(positions, firsts[1:]), strict=False)
        )
        while waiting:
            rank = heapq.heappop(waiting)
            at = np.asarray(index.pop(rank))
            a, b = left[rank], right[rank]
            at = at[(symbols[at] == a) & (symbols[after[at]] == b)]
            if a == b:
                at = _every_second(np.unique(at), after)
            if not len(at):
                continue
            second = after[at]
            third = after[second]
            symbols[at] = merged[rank]
            symbols[second] = -1
            after[at] = third
            before[third] = at
            starts = np.concatenate([before[at], at])
            found, new_ranks = self._known_pairs(symbols, starts, after[starts])
            for position, new_rank in zip(found.tolist(), new_ranks.tolist(), strict=True):
                known = index.get(new_rank)
                if known is None:
                    index[new_rank] = [position]
                    heapq.heappush(waiting, new_rank)
                elif isinstance(known, list):
                    known.append(position)
                else:
                    index[new_rank] = [*known.tolist(), position]
        return symbols[:size]

    def _known_pairs(
        self, symbols: np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose pair has a merge rule, and the ranks of these rules."""
        keys = symbols[first] << 32 | symbols[second]
        at = np.searchsorted(self._keys, keys)
        at[at == len(self._keys)] = 0
        known = self._keys[at] == keys
        return first[known], self._rank_of_key[at[known]]


def _every_second(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping positions of a doubled symbol, those that merge from the left."""
    if len(at) < 2:
        return at
    starts_run = np.append(True, after[at[:-1]] != at[1:])
    number = np.arange(len(at))
    return at[(number - np.maximum.accumulate(np.where(starts_run, number, 0))) % 2 == 0]


@lru_cache(maxsize=2)
def encoder(path: str) -> PairIndexEncoder:
    """The encoder of a vocabulary file, kept by each Python worker."""
    return PairIndexEncoder(load_vocabulary(path))


def encode_and_decode(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """Token ids of every whole text, and the text that these ids decode to.

    Returns one row per input row: the id column, ``ids`` (binary, little-endian
    unsigned 32-bit), ``n_tokens`` and ``decoded``.  A null text counts as empty;
    repeated rows stay; other columns are not read.  ``vocabulary`` names a
    tokenizer's JSON file, which every machine must be able to open.
    """
    path = vocabulary_path(vocabulary)
    source = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    schema = T.StructType(
        [
            T.StructField(id_column, source.schema["id"].dataType),
            T.StructField("ids", T.BinaryType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("decoded", T.StringType()),
        ]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for block in text_blocks(batches, max_bytes=ENCODE_BYTES):
            ids = bpe.encode(texts_of(block))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id"),
                    pa.array(ids, pa.binary()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([bpe.decode(x) for x in ids], pa.string()),
                ],
                names=schema.names,
            )

    return source.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and checksums of ids and decoded text for every document."""
    coded = encode_and_decode(spark.read.parquet(f"{root}/documents.parquet"))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
