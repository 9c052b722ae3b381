"""Document quality by ordinal regression on graded ratings.

A cumulative-link model has one weight per hashed text feature, shared by all
grades, and ordered thresholds: P(grade <= k) = 1 / (1 + exp(score - threshold k)).
It gives the expected grade of a document and the probability of at least a wanted
grade, on which selection rests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycams.llm.blocks import text_blocks
from citycams.llm.words import mix, signs_of, terms_of

#: Hashed features; the weights are a vector of this length.
FEATURES = 1 << 20
#: Rated documents that a model is fitted on at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 12_000
STEM_BYTES = 5
#: A document is selected from this probability of a good grade on.
SELECTED_FROM = 0.6
#: A feature needs so many rated documents to get a weight.
LEAST_DOCUMENTS = 10


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1 and up, one row per score."""
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, one after another, and their bounds.

    Features are the words, their first letters (which word families share), the
    signs between words, and how many words are the same as the one before them (on
    a scale of powers of two).
    """
    terms, signs = terms_of(texts), signs_of(texts)
    again = np.zeros(len(terms.hashes) + 1, np.int64)
    same = terms.hashes[1:] == terms.hashes[:-1]
    np.cumsum(same, out=again[1 : len(same) + 1])
    again[-1] = again[-2] if len(again) > 1 else 0
    stems = mix(terms.beginnings(STEM_BYTES) + np.uint64(1))
    features = []
    for row in range(len(texts)):
        first, last = terms.bounds[row], terms.bounds[row + 1]
        repeats = int(again[max(last - 1, first)] - again[first])
        own = np.concatenate(
            [
                terms.hashes[first:last],
                stems[first:last],
                mix(signs.hashes[signs.bounds[row] : signs.bounds[row + 1]]),
                mix(np.array([repeats.bit_length()], np.uint64)),
            ]
        )
        features.append(np.unique(own % np.uint64(FEATURES)).astype(np.int32))
    return (
        np.concatenate(features) if features else np.zeros(0, np.int32),
        np.append(0, np.cumsum([len(f) for f in features], dtype=np.int64)),
    )


def fit_ordinal(
    features: np.ndarray, bounds: np.ndarray, grades: np.ndarray, levels: int, steps: int = 150, decay: float = 1e-3
) -> OrdinalModel:
    """Fit weights and thresholds by gradient steps of adaptive size (Adam).

    Row i has the features from ``bounds[i]`` to ``bounds[i + 1]``; grades run from 0
    to ``levels`` - 1.  Without ratings, every text gets the best grade.
    """
    if not len(grades):
        return OrdinalModel(np.zeros(FEATURES, np.float32), np.full(levels - 1, -np.inf))
    common = np.flatnonzero(np.bincount(features, minlength=FEATURES) >= LEAST_DOCUMENTS)
    number = np.full(FEATURES, -1)
    number[common] = np.arange(len(common))
    rows = np.repeat(np.arange(len(grades)), np.diff(bounds))
    columns = number[features]
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    # Parameters: weights, first threshold, logarithms of the gaps between thresholds.
    parameters = np.zeros(len(common) + levels - 1)
    below_grade = np.cumsum(np.bincount(grades, minlength=levels))[:-1] + 0.5
    prior = np.log(below_grade / (len(grades) + 1 - below_grade))
    parameters[len(common) :] = np.append(prior[:1], np.log(np.diff(prior) + 1e-3))
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, shape = parameters[: len(common)], parameters[len(common) :]
        gaps = np.exp(shape[1:])
        thresholds = shape[0] + np.append(0, np.cumsum(gaps))
        scores = np.bincount(rows, weights[columns], len(grades))
        below = _sigmoid(np.column_stack([thresholds[None, :] - scores[:, None], np.full(len(grades), 40.0)]))
        below = np.column_stack([np.zeros(len(grades)), below])  # P(grade < k)
        here = np.arange(len(grades))
        low, high = below[here, grades], below[here, grades + 1]
        likelihood = np.maximum(high - low, 1e-12)
        slope_high, slope_low = high * (1 - high) / likelihood, low * (1 - low) / likelihood
        on_score = (slope_high - slope_low) / len(grades)  # of the negative log-likelihood
        on_threshold = np.bincount(grades, -slope_high, levels)[:-1] + np.bincount(grades, slope_low, levels)[1:]
        on_threshold /= len(grades)
        gradient = np.concatenate(
            [
                np.bincount(columns, on_score[rows], len(common)) + decay * weights,
                [on_threshold.sum()],
                gaps * np.cumsum(on_threshold[::-1])[::-1][1:],
            ]
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameters -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    dense = np.zeros(FEATURES, np.float32)
    dense[common] = parameters[: len(common)]
    shape = parameters[len(common) :]
    return OrdinalModel(dense, shape[0] + np.append(0, np.cumsum(np.exp(shape[1:]))))


def feature_scores(model: OrdinalModel, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The model's score of each row of features."""
    sums = np.append(0, np.cumsum(model.weights[features], dtype=np.float64))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def fit_on_ratings(
    documents: DataFrame,
    ratings: DataFrame,
    levels: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
    most: int = TRAINING_DOCUMENTS,
) -> OrdinalModel:
    """Fit a model on the rated documents, or on ``most`` of them.

    The sample is a fixed one: the rated ids with the smallest hashes.  Ratings whose
    id or grade is null are left out.
    """
    rated = (
        ratings.select(ratings[id_column].alias("id"), ratings[grade_column].cast("int").alias("grade"))
        .where("id is not null and grade is not null")
        .orderBy(F.xxhash64("id"), "id", "grade")
        .limit(most)
    )
    texts = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    chosen = texts.join(F.broadcast(rated), "id").select("grade", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            features, bounds = text_features(block.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(features))
            yield pa.RecordBatch.from_arrays([block.column("grade"), lists], names=["grade", "features"])

    rows = chosen.mapInArrow(run, "grade int, features array<int>").toArrow()
    lists = rows.column("features").combine_chunks()
    bounds = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
    grades = rows.column("grade").to_numpy().astype(np.int64)
    return fit_ordinal(lists.flatten().to_numpy(), bounds.astype(np.int64), grades, levels)


def with_quality(
    documents: DataFrame, model: OrdinalModel, wanted_grade: int, text_column: str = "text"
) -> DataFrame:
    """Add ``expected_grade`` and ``wanted_probability``, that of at least ``wanted_grade``.

    Existing columns of these names are replaced; all rows and other columns stay.  A
    null text is scored as an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks([pa.record_batch([texts], names=["text"])]):
            scores = feature_scores(shared.value, *text_features(block.column("text")))
            tails = shared.value.tail_probabilities(scores)
            parts.append(np.column_stack([tails.sum(axis=1), tails[:, wanted_grade - 1]]))
        both = np.concatenate(parts) if parts else np.zeros((0, 2))
        return pa.StructArray.from_arrays([both[:, 0], both[:, 1]], names=["grade", "wanted"])

    # Marked so that a filter on the result does not compute it a second time.
    score = F.arrow_udf(run, "struct<grade: double, wanted: double>").asNondeterministic()
    names = [c for c in documents.columns if c not in ("expected_grade", "wanted_probability")]
    scored = documents.select(F.struct(*names).alias("document"), score(text_column).alias("score"))
    return scored.select(
        "document.*", F.col("score.grade").alias("expected_grade"), F.col("score.wanted").alias("wanted_probability")
    )


def graded_labels(labels: DataFrame) -> DataFrame:
    """Grades from the two marks of a rating: 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def good_documents(documents: DataFrame, ratings: DataFrame) -> DataFrame:
    """The documents that are probably good by a model fitted on ``ratings``.

    ``ratings`` has the columns of ``graded_labels``; all columns of documents stay.
    """
    model = fit_on_ratings(documents, ratings, levels=3)
    whole = documents.select(F.struct(*documents.columns).alias("whole"), "text")  # apart from the scores added here
    scored = with_quality(whole, model, wanted_grade=2)
    return scored.where(F.col("wanted_probability") >= SELECTED_FROM).select("whole.*")


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely good than not."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_on_ratings(documents, graded_labels(spark.read.parquet(f"{root}/labels.parquet")), levels=3)
    scored = with_quality(documents.select("doc_id", "text"), model, wanted_grade=2)
    return scored.select("doc_id", "expected_grade", "wanted_probability").withColumn(
        "selected", F.col("wanted_probability") >= SELECTED_FROM
    )
