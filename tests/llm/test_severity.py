"""Severity model: accuracy on held-out labels, rising thresholds, odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import severity
from tests.conftest import sf_dir


def test_held_out_documents_are_graded_right(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir('sf0.1')}/labels.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = severity.train(docs, labels.where(~held_out))
    graded = severity.grade_severity(docs.join(labels.where(held_out), "doc_id"), model)
    share = {r.toxic: r.rejected for r in graded.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int")).alias("rejected")).collect()}
    assert share[1] > 0.85 and share[0] < 0.01
    assert (np.diff(model.thresholds) >= 0).all()


def test_odd_rows(spark):
    # Made-up words: "vile" and "foul" stand for toxic language.
    rows = [(i, f"fine text {'vile, foul' if i % 3 == 0 else 'kind'} {'abcdefghi'[i // 10]}{'abcdefghij'[i % 10]}", i % 3 == 0)
            for i in range(90)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(b)) for i, _, b in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = severity.train(docs, labels, min_lift=2.0)
    odd = spark.createDataFrame([(1, None, 9.0), (2, "", 9.0), (3, "VILE!", 9.0), (3, "VILE!", 9.0), (None, "x " * 99999, 9.0)],
                                "doc_id long, text string, severity double")
    got = severity.grade_severity(odd, model)
    assert got.columns == ["doc_id", "text", "severity", "is_toxic"]
    assert sorted((r.text or "")[:5] for r in got.collect() if r.is_toxic) == ["VILE!", "VILE!"]
    assert severity.grade_severity(odd.limit(0), model).count() == 0
    nothing = severity.train(docs, labels.where("toxic = 0"))
    assert not any(r.is_toxic for r in severity.grade_severity(docs, nothing).collect())


@pytest.mark.parametrize("clean_in_ten", [9, 5, 2])
def test_defaults_work_at_any_toxic_share(spark, clean_in_ten):
    # Made-up words: "vile" and "foul" stand for toxic language.
    rows = [(i, f"some text {'kind' if i % 10 < clean_in_ten else ('vile', 'foul')[i // 10 % 2]} n{chr(97 + i % 26)}{chr(97 + i // 26)}",
             int(i % 10 >= clean_in_ten)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = severity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(-1, None, 0), (-2, "new words", 0)], table.schema)
    assert all(r.is_toxic == bool(r.toxic) for r in severity.grade_severity(table.union(odd), model).collect())


# The words are made up; "bad" and "awful" stand for toxic language.
def test_learns_given_grades(spark):
    rows = [(i, f"plain text {chr(97 + i % 26)}{chr(97 + i // 26)} " + ["", "bad", "awful"][i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3) for i in range(300)], "doc_id long, grade int")
    model = severity.train(docs, labels)
    assert len(model.thresholds) == 2
    plain, bad, awful = model.expected(["a text", "a bad text", "an awful text"])
    assert plain < 0.5 < bad < 1.5 < awful
