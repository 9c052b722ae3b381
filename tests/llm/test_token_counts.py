"""Token counts of huge texts in chunks against the library's count of the whole text."""

import os
import random

import pytest

from citycams.llm.token_counts import count_tokens, spliced_count, word_tokenizer

PARTS = [
    " ", "  ", "\n", "\t", " " * 90, "a", "aab", "the", " The", "wonderful", "'s", "'re", "'", "'ll", "!?", "!!!", "12",
    "<|endoftext|>", "<|startoftext|>", "<|", "\u00e9", "e\u0301", "\u0301", "\u0323", "\xa0", "\u6f22\u5b57",
    "\u0e44\u0e17\u0e22", "\u1100\u1161\u11a8", "\uac01", "\u0130", "\u0391\u03a3", "\U0001f642", "\U00010000", "\x00",
    "z" * 120, "abcde" * 40, "?!" * 60,
]


@pytest.fixture(scope="module")
def tokenizer():
    return word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_spliced_counts_equal_those_of_whole_texts(tokenizer):
    choose = random.Random(5)
    for _ in range(1500):
        text = "".join(choose.choices(PARTS, k=choose.randint(1, 120)))
        right = len(tokenizer.encode(text, add_special_tokens=False))
        assert spliced_count(tokenizer, text, chunk=choose.randint(5, 60), overlap=choose.randint(1, 20)) == right, repr(text)


@pytest.mark.parametrize("seed", range(4))
def test_one_long_word_needs_no_whole_encoding(tokenizer, seed):
    choose = random.Random(seed)
    word = "".join(choose.choices("etaoinshrdlu", k=100_000))
    longest = 0

    class Watched:
        get_added_tokens_decoder = tokenizer.get_added_tokens_decoder

        def encode(self, text, add_special_tokens):
            nonlocal longest
            longest = max(longest, len(text))
            return tokenizer.encode(text, add_special_tokens=add_special_tokens)

    assert spliced_count(Watched(), word, 4000, 64) == len(tokenizer.encode(word, add_special_tokens=False))
    assert longest < 10_000


def test_tables_with_odd_rows(spark, tokenizer):
    texts = [None, "", " ", "one two", "one two", "word " * 40_000, " " * 1_000_000, "a" * 300_000, "é" * 70_000]
    rows = [(n, text, 0, "x") for n, text in enumerate(texts)] + [(None, "no id", 0, "x"), (3, "one two", 0, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, id string")
    found = sorted(map(str, count_tokens(frame).collect()))
    expected = [
        f"Row(doc_id={n}, n_bytes={len((text or '').encode())}, "
        f"n_tokens={len(tokenizer.encode(text or '', add_special_tokens=False))})"
        for n, text, _, _ in rows
    ]
    assert found == sorted(expected)
    assert count_tokens(frame.limit(0)).collect() == []
