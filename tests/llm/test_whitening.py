"""Whitened vectors against the eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from citycams.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, n int, x string"


def check(spark, matrix, components=8):
    rows = [(n, row.tolist(), 0, "x") for n, row in enumerate(matrix)]
    found = whiten(spark.createDataFrame(rows, SCHEMA), components=components).orderBy("component", "vec_id").toPandas()
    x = np.floor(1024 * matrix).astype(int) + 100_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    kept = min(components, int((values > 1e-8 * values.max()).sum()))
    assert len(found) == kept * len(x)
    results = found.whitened.to_numpy().reshape(kept, len(x)).T
    for number in range(kept):
        e = values[-1 - number]
        own = found[found.component == number + 1]
        assert np.allclose(own.explained, e / values.sum(), rtol=1e-10)
        # An eigenvector gives back itself times its eigenvalue, also where several share one.
        direction = centred.T @ results[:, number] / len(x) / np.sqrt(e)
        assert np.linalg.norm(direction) == pytest.approx(1, abs=1e-9)
        assert np.allclose(centred.T @ (centred @ direction) / len(x), e * direction, atol=1e-9 * values.max())
    assert found.identity_error.max() < 1e-9
    assert np.allclose(results.T @ results / len(x), np.eye(kept), atol=1e-9)
    deviation = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert (found[found.component == 1].deviation.to_numpy() == deviation).all()


def test_random_vectors(spark):
    random = np.random.default_rng(1)
    check(spark, random.standard_normal((400, 20)) * np.linspace(0.1, 2, 20))


def test_equal_variances_and_missing_dimensions(spark):
    check(spark, np.vstack([np.eye(6), -np.eye(6)]))
    flat = np.random.default_rng(2).standard_normal((50, 3)).round() @ np.eye(3, 9)
    check(spark, flat)
    check(spark, np.random.default_rng(3).standard_normal((4, 12)))
    check(spark, np.random.default_rng(4).standard_normal((30, 2)))


def test_odd_rows(spark):
    good = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.0, 0.0]), (None, [3.0, -1.0])]
    bad = [(4, None), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0])]
    frame = spark.createDataFrame([(*row, 0, "x") for row in good + bad], SCHEMA)
    found = whiten(frame).collect()
    assert sorted(str(r.vec_id) for r in found) == sorted(["1", "1", "2", "None"] * 2)
    assert {r.n for r in found} == {4}
    assert whiten(frame.where("vec_id > 3")).collect() == []
    assert whiten(frame.where("vec_id = 1")).collect() == []
    assert whiten(frame.limit(0)).collect() == []
