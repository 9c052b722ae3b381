"""Ordinal quality regression on made-up ratings."""

import random

import numpy as np
import pytest

from citycams.llm.ordinal_quality import (
    fit_on_ratings,
    fit_ordinal,
    good_documents,
    graded_labels,
    with_quality,
)


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up texts whose marker words follow their grade; a quarter is held out."""
    choose = random.Random(2)
    rows = []
    for n in range(1200):
        grade = choose.choice([0, 1, 2, 2])
        words = [f"w{choose.randrange(300)}" for _ in range(choose.randint(5, 60))]
        marker = {0: "badword", 1: "!!! $$$ !!!", 2: "fine"}[grade]
        words.insert(choose.randrange(len(words)), marker)
        rows.append((n, " ".join(words), grade, n % 4 == 0))
    return spark.createDataFrame(rows, "doc_id long, text string, grade int, held_out boolean")


def test_held_out_documents_get_their_grade(rated):
    model = fit_on_ratings(rated, rated.where("not held_out"), levels=3)
    assert (np.diff(model.thresholds) > 0).all()
    scored = with_quality(rated.where("held_out"), model, wanted_grade=2).collect()
    assert all(0 <= r.wanted_probability <= 1 and 0 <= r.expected_grade <= 2 for r in scored)
    assert np.mean([round(r.expected_grade) == r.grade for r in scored]) > 0.95
    assert np.mean([(r.wanted_probability >= 0.5) == (r.grade == 2) for r in scored]) > 0.95


def test_all_rows_and_other_columns_stay(spark, rated):
    model = fit_on_ratings(rated, rated, levels=3, most=300)
    rows = [(1, None, 9.0, "a"), (2, "", 9.0, "b"), (2, "", 9.0, "b"), (None, "fine " * 100_000, 9.0, "c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, expected_grade double, quality string")
    scored = with_quality(frame, model, wanted_grade=2)
    assert scored.columns == ["doc_id", "text", "quality", "expected_grade", "wanted_probability"]
    assert sorted(r.quality for r in scored.collect()) == ["a", "b", "b", "c"]


def test_without_ratings_everything_is_good(spark, rated):
    none = spark.createDataFrame([(None, 1), (5, None)], "doc_id long, grade int")
    assert good_documents(rated, none).count() == rated.count()
    model = fit_ordinal(np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64), levels=3)
    assert model.tail_probabilities(np.array([-5.0])).tolist() == [[1.0, 1.0]]


def test_grades_from_marks(spark):
    marks = [(1, 1, 1), (2, 0, 0), (3, 1, 0), (4, None, 0), (5, 0, 1)]
    grades = graded_labels(spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).collect()
    assert [r.grade for r in grades] == [0, 1, 2, None, 0]


def test_empty_table(spark, rated):
    assert good_documents(spark.createDataFrame([], rated.schema), rated).collect() == []
