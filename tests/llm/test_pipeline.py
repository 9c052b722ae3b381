"""The corpus pipeline over the smallest tables."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [source.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.schema.names == source.schema.names
        assert docs.select("doc_id").subtract(source.select("doc_id")).isEmpty()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[0] // 2
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in packed} == {d.doc_id for d in docs.collect()}
    assert all(len(np.frombuffer(p.ids, "<u4")) == p.length for p in packed)


def test_stages_leave_all_columns_alone(spark):
    """Columns named like those that the stages work with come back unchanged."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ("copy_number", "number", "cut_text", "cut_spans", "cut_id", "wanted_probability", "document", "score")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
    same = [F.col(name) == F.concat(F.lit(name), "doc_id") for name in names]
    assert docs.count() > 0 and docs.where(~F.forall(F.array(*same), lambda x: x)).isEmpty()
