"""Dated host lists and licence notices on small made-up inputs."""

import datetime as dt
import math
import random
import textwrap

import pytest

from citycams.llm.dated_lists import judge_captures, validity_intervals
from citycams.llm.licences import NOTICES, file_licences


def day(number):
    return dt.datetime(2024, 1, number)


ENTRIES = [
    ("Example.com", day(5), True),
    ("example.com", day(10), False),
    ("example.com", day(10), False),
    ("bad.example.com", day(7), True),
    ("late.org", day(20), True),
    ("parent.net", day(2), True),
    ("blog.parent.net", day(3), True),
    ("blog.parent.net", day(6), False),
    ("both.org", day(3), False),
    ("both.org", day(3), True),
    (None, day(1), True),
    ("x.org", None, True),
]
ENTRY_SCHEMA = "host string, listed_at timestamp, blocked boolean"
CAPTURE_SCHEMA = "page_id int, url string, fetched_at timestamp, history string"


def test_entries_hold_until_the_next_one(spark):
    intervals = validity_intervals(spark.createDataFrame(ENTRIES, ENTRY_SCHEMA)).collect()
    assert {(r.host, r.valid_from, r.valid_until, r.blocked) for r in intervals} == {
        ("example.com", day(5), day(10), True),
        ("example.com", day(10), None, False),
        ("bad.example.com", day(7), None, True),
        ("late.org", day(20), None, True),
        ("parent.net", day(2), None, True),
        ("blog.parent.net", day(3), day(6), True),
        ("blog.parent.net", day(6), None, False),
        ("both.org", day(3), None, True),
    }


def test_captures_are_judged_as_of_their_fetch_time(spark):
    cases = [
        ("http://example.com/a", day(4), False, None),
        ("https://www.EXAMPLE.com:8080/", day(5), True, "example.com"),
        ("https://user@example.com?q", day(10), False, "example.com"),
        ("https://a.bad.example.com/", day(12), True, "bad.example.com"),
        ("https://a.bad.example.com/", day(6), True, "example.com"),
        ("https://notexample.com/", day(6), False, None),
        ("https://blog.parent.net/", day(5), True, "blog.parent.net"),
        ("https://blog.parent.net/", day(7), True, "parent.net"),  # lifted, but the parent is blocked
        ("https://late.org/", day(19), False, None),
        ("https://both.org./", day(19), True, "both.org"),
        ("no address", day(6), False, None),
        (None, day(6), False, None),
        ("http://example.com/a", None, False, None),
    ]
    rows = [(n, url, time, "kept") for n, (url, time, _, _) in enumerate(cases)]
    captures = spark.createDataFrame([*rows, rows[0]], CAPTURE_SCHEMA)
    judged = judge_captures(captures.drop("history").withColumn("blocked", captures.page_id > 0), spark.createDataFrame(ENTRIES, ENTRY_SCHEMA))
    found = sorted((r.page_id, r.blocked, r.listed_host) for r in judged.collect())
    expected = [(n, blocked, host) for n, (_, _, blocked, host) in enumerate(cases)]
    assert found == sorted([*expected, expected[0]], key=lambda r: r[0])


def test_empty_lists_and_captures(spark):
    none = spark.createDataFrame([], ENTRY_SCHEMA)
    captures = spark.createDataFrame([(1, "http://a.org", day(1), "x")], CAPTURE_SCHEMA)
    assert [r.blocked for r in judge_captures(captures, none).collect()] == [False]
    assert judge_captures(captures.limit(0), spark.createDataFrame(ENTRIES, ENTRY_SCHEMA)).collect() == []


def test_licences_from_notices_and_folders(spark):
    rows = [
        (1, "a/LICENSE", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        (2, "a/b/c/file.txt", "nothing here"),
        (3, "a/b/own.txt", "long text\n" * 5000 + "Licensed under the Apache License, Version 2.0.\nend"),
        (4, "a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        (5, "ab/file.txt", "the license of this text is not named"),
        (6, "a/file.txt", None),
        (7, None, "Released under the MIT License."),
        (8, None, "plain"),
        (9, "top.txt", ""),
        (9, "top.txt", ""),
    ]
    files = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, path string, text string, licence string")
    found = sorted((r.doc_id, r.licence, r.licence_path) for r in file_licences(files).collect())
    assert found == [
        (1, "MIT", "a/LICENSE"),
        (2, "GPL-3.0", "a/b/COPYING.txt"),
        (3, "Apache-2.0", "a/b/own.txt"),
        (4, "GPL-3.0", "a/b/COPYING.txt"),
        (5, None, None),
        (6, "MIT", "a/LICENSE"),
        (7, "MIT", None),
        (8, None, None),
        (9, None, None),
        (9, None, None),
    ]
    assert file_licences(files.limit(0)).collect() == []


def commented(text, width, sign):
    return "\n".join(f"{sign} {line}" for line in textwrap.wrap(text, width))


@pytest.mark.parametrize("licence", sorted(NOTICES))
def test_wrapped_notices_are_found_anywhere(spark, licence):
    """Every template, wrapped as a comment or inside a paragraph, is found under its own name."""
    prose = " ".join(f"word{n} of the text" for n in range(300))
    rows = []
    for text in NOTICES[licence]:
        rows += [commented(text, 30, "#") + "\nimport os\n" + prose, f"{prose} {text} {prose}", "Copyright 2020 Someone\n" + text]
    files = spark.createDataFrame([(n, f"d/{n}", text) for n, text in enumerate([*rows, prose])], "doc_id int, path string, text string")
    found = {r.doc_id: r.licence for r in file_licences(files).collect()}
    assert found == {n: licence for n in range(len(rows))} | {len(rows): None}


def test_similarity_is_the_best_cosine_of_all_runs(spark):
    """Against a plain calculation over every run of words."""
    notices = {"A": ["one two two three"], "B": ["four five one six seven eight"]}
    choose = random.Random(4)
    vocabulary = "one two three four five six seven eight nine ten".split()
    texts = [" ".join(choose.choices(vocabulary, k=choose.randint(0, 25))) for _ in range(150)]
    held = {w: sum(w in t.split() for t in texts) for w in vocabulary}
    known = set("one two three four five six seven eight".split())
    weight = {w: math.log((1 + len(texts)) / (1 + held[w] * (w in known))) + 1 for w in vocabulary}

    def vector(words):
        return {w: words.count(w) * weight[w] for w in words}

    def cosine(a, b):
        norm = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
        return sum(x * b.get(w, 0) for w, x in a.items()) / norm

    files = spark.createDataFrame([(n, f"{n}/x", t) for n, t in enumerate(texts)], "doc_id int, path string, text string")
    for row in file_licences(files, notices).collect():
        words, best = texts[row.doc_id].split(), 0
        for name, (notice,) in notices.items():
            template = notice.split()
            for start in range(max(1, len(words) - len(template) + 1)) if words else []:
                best = max(best, cosine(vector(words[start : start + len(template)]), vector(template)))
        assert (row.similarity or 0) == pytest.approx(best if best >= 0.7 else 0)
