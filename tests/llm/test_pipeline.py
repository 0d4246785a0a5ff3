"""The corpus pipeline, stage by stage, on stored and on odd documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import sf_dir


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stages_take_effect(spark, size):
    folder = sf_dir(size)
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("severity", F.lit("clash"))
    before = docs
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, folder).checkpoint()
        if name != "packing":
            assert after.columns == docs.columns
        if name in ("toxicity", "near_duplicates"):
            assert 0.5 * before.count() < after.count() < before.count()
        if name == "identifiers":
            assert after.count() == before.count()
            assert not after.where(F.col("text").rlike("[a-z0-9]@mail[0-9]")).count()
            assert before.where(F.col("text").rlike("[a-z0-9]@mail[0-9]")).count()
        before = after
    assert before.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_empty_table(spark):
    folder = sf_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
    assert docs.count() == 0


# The texts are made up for the test; the rude words stand for toxic language.
def test_filters_keep_unrelated_rows_and_columns(spark):
    folder = sf_dir("sf0.001")
    words = " ".join(f"w{i}" for i in range(80))
    rows = [(1, words, "low", 7), (2, words + " more", "low", 7), (2, "an unrelated text under the same id", "low", 7), (3, words, "x", 1),
            (4, "told twice " * 9 + words[:90], "x", 1), (4, "told twice " * 9 + words[:90], "y", 2), (None, "no id at all here", "x", 1),
            (None, words, "x", 1), (5, None, "x", 1), (5, None, "x", 1), (6, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, severity string, is_toxic int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.repartition(3), folder)
    assert kept.columns == docs.columns
    texts = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert texts == sorted((d or 0, t or "") for d, t, *_ in [*rows[:1], rows[2], rows[4], rows[6], *rows[8:]])
    judged = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert judged.schema == docs.schema
    assert sorted(map(repr, judged.collect())) == sorted(map(repr, docs.collect()))
