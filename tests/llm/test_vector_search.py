"""Vector searches against brute force on made-up vectors."""

import numpy as np
import pytest

from citycams.llm.inverted_multi_index import similar_vectors
from citycams.llm.kmeans_tree import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string"
ODD = [
    (9001, None, 1, "null"),
    (9002, [0.0] * 16, 1, "zero"),
    (9003, [float("nan")] + [1.0] * 15, 1, "not a number"),
    (9004, [None] + [1.0] * 15, 1, "null part"),
    (9005, [float("inf")] + [1.0] * 15, 1, "infinite"),
]


@pytest.fixture(scope="module")
def rows():
    """Clusters of close vectors, exact copies, and single ones."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(60, 16))
    vectors = centres[random.integers(0, 60, 1500)] + random.normal(scale=0.12, size=(1500, 16))
    vectors[:200] = vectors[0]  # copies
    vectors[200:700] = random.normal(size=(500, 16))
    labels = random.integers(0, 2, 1500)
    vectors = vectors.astype(np.float32)
    return [(n, v.tolist(), int(k), str(n)) for n, (v, k) in enumerate(zip(vectors, labels, strict=True))]


def test_links_and_components_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr("citycams.llm.vectors.MEETING_VECTORS", 64)  # crowded cells are dealt out
    given = [*rows, *ODD, (9006, rows[0][1], None, "no label")]
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(given, SCHEMA)).collect()}
    vectors = np.array([r[1] for r in rows], np.float64)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    component = np.arange(len(rows))
    for _ in range(len(rows)):
        lower = np.where(linked, component, len(rows)).min(1)
        if (lower == component).all():
            break
        component = lower
    links = np.array([found[n].n_links for n in range(len(rows))])
    assert np.minimum(links, linked.sum(1) - 1).sum() >= 0.99 * (linked.sum() - len(rows))
    assert (links <= linked.sum(1) - 1).all()
    assert np.mean([found[n].component_id == component[n] for n in range(len(rows))]) > 0.99
    for odd in range(9001, 9007):
        assert (found[odd].n_links, found[odd].component_id, found[odd].kept) == (0, odd, True)


def test_both_ends_count_each_found_link(spark):
    """Even where many links are missed, no vector is in a group without a link of its own."""
    random = np.random.default_rng(9)
    centres = np.repeat(random.normal(size=(400, 16)), 2, axis=0)
    made = centres + random.normal(scale=0.25, size=centres.shape)
    frame = spark.createDataFrame([(n, v.tolist(), 1, "x") for n, v in enumerate(made.astype(np.float32))], SCHEMA)
    found = {r.vec_id: r for r in similar_vectors(frame, recall=0.3).collect()}
    groups = {}
    for r in found.values():
        groups.setdefault(r.component_id, []).append(r.n_links)
    pairs = [links for links in groups.values() if len(links) == 2]
    assert len(pairs) > 50 and all(links == [1, 1] for links in pairs)
    assert all(links == [0] for links in groups.values() if len(links) == 1)


def test_nearest_vectors_reach_the_recall(spark, rows):
    frame = spark.createDataFrame([*rows, *ODD], SCHEMA)
    found = nearest_vectors(frame, frame.where("vec_id % 20 = 0")).collect()
    vectors = np.array([r[1] for r in rows], np.float64)
    hits = 0
    for query in range(0, len(rows), 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        assert np.allclose([r.score for r in own], distances[[r.vec_id for r in own]], rtol=1e-12)
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        distances[query] = np.inf
        hits += len({r.vec_id for r in own} & set(np.argsort(distances, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * len(rows) / 20 * 10
    assert {r.query_id for r in found} == set(range(0, len(rows), 20))


def test_a_small_remote_group_finds_more_than_itself(spark):
    random = np.random.default_rng(8)
    centres = random.normal(scale=50, size=(8, 8))
    vectors = np.repeat(centres, 500, axis=0)  # one visit finds enough copies
    vectors[:3] = 1000 + random.normal(scale=0.1, size=(3, 8))
    frame = spark.createDataFrame([(n, v.tolist(), 1, "") for n, v in enumerate(vectors)], SCHEMA)
    found = nearest_vectors(frame, frame.where("vec_id < 3 or vec_id = 700")).groupBy("query_id").count().collect()
    assert dict(found) == {0: 10, 1: 10, 2: 10, 700: 10}


def test_few_candidates_are_all_returned(spark):
    rows = [(0, [1.0, 0.0], 1, "a"), (1, [0.0, 1.0], 1, "b"), (2, [1.0, 0.0], 1, "c"), (2, [1.0, 0.0], 1, "c")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors(frame, frame.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 2, 0.0), (2, 1, 2**0.5)]


def test_empty_table(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert similar_vectors(frame).collect() == []
    assert nearest_vectors(frame, frame).collect() == []
