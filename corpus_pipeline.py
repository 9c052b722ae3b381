"""Turn raw documents into training sequences, one written stage after another.

``STAGES`` names the stages in order.  Each function takes the session, the
documents that the stage before it kept, and the folder of the input tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycams.llm import compact_windows, odd_sketches, ordinal_quality, token_pieces
from citycams.session import run_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model fitted on the rated ones takes for good."""
    ratings = ordinal_quality.graded_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return ordinal_quality.good_documents(docs, ratings)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return odd_sketches.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each passage of 50 words or more only where it stands first."""
    cut = compact_windows.without_passages(docs, compact_windows.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences of power-of-two length."""
    return token_pieces.power_of_two_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality selection", select_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed sequences.

    Each stage is written as Parquet under the checkpoint folder and read again, so
    a lost executor never costs more than the stage that it worked on.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_path(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
