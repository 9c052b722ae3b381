"""Encoding, packing and shards against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from citycams.llm.pair_index_bpe import encode_and_decode, encoder
from citycams.llm.token_ids import token_encoder
from citycams.llm.token_pieces import piece_lengths, power_of_two_pieces
from citycams.llm.token_shards import permuted, read_token_shards, write_token_shards
from citycams.llm.vocabulary import vocabulary_path

PARTS = [" ", "  ", "\n", "\t ", "a", "aa", "the", " The", "'s", "'re", "12", "!?", "<|endoftext|>", "é", "\xa0", "　", "漢字", "\x1c", "\x00", "🙂"]


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(11)
    made = ["".join(choose.choices(PARTS, k=choose.randint(0, 40))) for _ in range(300)]
    return [None, "", " ", "a" * 70_000, "word " * 5000, *made, *made[:3]]


@pytest.fixture(scope="module")
def expected(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.fixture(scope="module")
def frame(spark, texts):
    rows = [(n, text, n % 3, n) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int, start long")


def test_encoding_and_decoding_equal_the_library(frame, texts, expected):
    rows = {r.doc_id: r for r in encode_and_decode(frame).collect()}
    for n, (text, ids) in enumerate(zip(texts, expected, strict=True)):
        assert np.frombuffer(rows[n].ids, "<u4").tolist() == ids
        assert rows[n].n_tokens == len(ids) and rows[n].decoded == (text or "")


def test_every_character_is_encoded_like_the_library():
    path = vocabulary_path()
    characters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c}{c}! {c}b" for c in characters[n : n + 200]) for n in range(0, len(characters), 200)]
    library = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    for own, fast, right in zip(encoder(path).encode(texts), map(token_encoder(path), texts), library, strict=True):
        assert np.frombuffer(own, "<u4").tolist() == right.ids == fast.tolist()


@pytest.mark.parametrize("blank", [" ", "\t", "\n", "\xa0", "a", "!"])
def test_very_long_runs_are_encoded_like_the_library(spark, blank):
    path = vocabulary_path()
    run = blank * 3_000_000
    texts = [run, f"one{run}two", f"one{run}<|endoftext|>", f"{blank * 99_999}x{blank * 100_000} y"]
    library = [e.ids for e in Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)]
    assert [token_encoder(path)(text).tolist() for text in texts] == library
    pieces = power_of_two_pieces(spark.createDataFrame([(1, texts[1])], "doc_id long, text string"))
    assert {r.doc_tokens for r in pieces.select("doc_tokens").distinct().collect()} == {len(library[1]) + 1}


def test_broken_characters_decode_like_the_library(expected):
    tokenizer, own = Tokenizer.from_file(vocabulary_path()), encoder(vocabulary_path())
    for ids in expected:
        assert own.decode(np.array(ids[::2], "<u4").tobytes()) == tokenizer.decode(ids[::2], skip_special_tokens=False)


def test_pieces_hold_each_document_once_without_padding(frame, expected):
    pieces = power_of_two_pieces(frame, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for n, ids in enumerate(expected):
        own = sorted((p for p in pieces if p.doc_id == n), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == np.array([*ids, 1], "<u4").tobytes()
        assert [p.length for p in own] == piece_lengths(len(ids) + 1, 64)
        assert all(p.length & (p.length - 1) == 0 and p.offset == 0 and p.doc_tokens == len(ids) + 1 for p in own)


def test_longest_piece_must_be_a_power_of_two(frame):
    with pytest.raises(ValueError, match="power of two"):
        power_of_two_pieces(frame, longest=100)


def test_permutation_is_one_to_one_and_keyed():
    numbers = np.arange(20_000)
    one, other = permuted(numbers, 1), permuted(numbers, 2)
    assert len(np.unique(one)) == len(numbers) and one.max() < 1 << 63
    assert (one != other).all() and (one == permuted(numbers, 1)).all()


def test_shards_hold_everything_in_a_random_order_and_can_be_resumed(spark, frame, expected, tmp_path, monkeypatch):
    monkeypatch.setattr("citycams.llm.token_shards.SHARD_BYTES", 20_000)
    path = os.path.join(tmp_path, "shards")
    write_token_shards(frame, path, sequence_tokens=32)
    rows = read_token_shards(spark, path, sequence_tokens=32).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    assert len({r.shard for r in rows}) > 3
    assert [r.doc_id for r in rows] != sorted(r.doc_id for r in rows)
    for n, ids in enumerate(expected):
        own = sorted((r for r in rows if r.doc_id == n), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == np.array(ids, "<u2").tobytes()
    rest = read_token_shards(spark, path, from_position=1000, sequence_tokens=32).collect()
    assert sorted(rest) == sorted(rows[1000:])
    again = os.path.join(tmp_path, "again")
    write_token_shards(frame, again, sequence_tokens=32)
    same = read_token_shards(spark, again, sequence_tokens=32).orderBy("position").collect()
    assert [zlib.crc32(r.ids) for r in same] == [zlib.crc32(r.ids) for r in rows]


def test_order_does_not_depend_on_the_partitions(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr("citycams.llm.token_shards.SHARD_BYTES", 20_000)
    orders = []
    for parts in (1, 3, 8):
        path = str(tmp_path / f"in-{parts}")
        write_token_shards(frame.repartition(parts), path, sequence_tokens=32)
        rows = read_token_shards(spark, path, sequence_tokens=32).orderBy("position").collect()
        orders.append([(r.position, r.shard, r.doc_id, r.start, bytes(r.ids)) for r in rows])
    assert orders[0] == orders[1] == orders[2]
    last = max(shard for _, shard, *_ in orders[0])
    begin = min(position for position, shard, *_ in orders[0] if shard == last)
    rest = read_token_shards(spark, path, from_position=begin + 1, sequence_tokens=32)
    assert sorted(r.position for r in rest.collect()) == [p for p, *_ in orders[0] if p > begin]
    assert "PartitionFilters: [isnotnull(shard" in (plan := rest._jdf.queryExecution().executedPlan().toString()) and f">= {last})" in plan


def test_null_ids_stay_null(spark, tmp_path):
    frame = spark.createDataFrame([(None, "one"), (None, None), (3, "three")], "doc_id long, text string")
    write_token_shards(frame, str(tmp_path / "s"))
    assert sorted(str(r.doc_id) for r in read_token_shards(spark, str(tmp_path / "s")).collect()) == ["3", "None", "None"]
    assert power_of_two_pieces(frame).where("doc_id is null").count() == 2
    assert encode_and_decode(frame).where("doc_id is null").count() == 2


def test_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert encode_and_decode(frame).collect() == []
    assert power_of_two_pieces(frame).collect() == []
    write_token_shards(frame, str(tmp_path / "none"))
    assert read_token_shards(spark, str(tmp_path / "none")).collect() == []
