"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from citycams.llm.odd_sketches import _clusters, document_sketches, near_duplicates, without_near_duplicates


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    runs = range(max(1, len(words) - size + 1)) if words else []
    return {tuple(words[i : i + size]) for i in runs}


def expected_groups(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: a base with many edited copies, exact copies, and odd ones."""
    choose = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    base = choose.choices(words, k=120)
    rows = []
    for _ in range(40):
        text = list(base)
        for _ in range(choose.randint(0, 4)):
            text[choose.randrange(len(text))] = choose.choice(words)
        rows.append(" ".join(text))
    rows += [" ".join(choose.choices(words, k=60)) for _ in range(20)]
    rows += ["One two THREE four", "one  two\tthree\nfour", "one", "ONE", "", None, "   ", "x " * 5000, "x " * 5000]
    return list(enumerate(rows, 10))


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, rows, size, percent):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(frame, shingle_words=size, percent=percent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected_groups(rows, size, percent)


def test_large_clusters_are_compared_in_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr("citycams.llm.odd_sketches.BLOCK_SHINGLES", 5000)
    monkeypatch.setattr("citycams.llm.odd_sketches.BLOCK_SKETCHES", 8)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(frame, shingle_words=3, percent=85).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected_groups(rows, 3, 85)


def test_shared_boilerplate_makes_no_cluster(spark):
    choose = random.Random(8)
    common = [f"c{n}" for n in range(100)]
    texts = [" ".join(common + [f"w{choose.randrange(10**6)}" for _ in range(100)]) for _ in range(60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    classes = document_sketches(frame, 5).withColumnRenamed("id", "first_id")
    bands = [set(r.bands) for r in classes.collect()]
    assert any(a & b for n, a in enumerate(bands) for b in bands[:n])  # some are band partners
    assert _clusters(classes, 80).count() == 0


def test_one_document_of_each_group_stays_with_all_columns(spark):
    text = " ".join(f"word{n}" for n in range(50))
    rows = [(1, text, "a"), (2, text + " more", "b"), (2, text + " more", "b"), (3, "other text", "c"),
            (3, "other text", "c"), (4, None, "d"), (5, "", "e"), (None, text, "f")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.component_id for r in kept.collect()) == ["a", "c", "d", "e", "f"]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(frame).collect() == []
    assert without_near_duplicates(frame).collect() == []
