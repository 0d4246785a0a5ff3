"""Every corpus query over whole stored tables: one row per input row where that is promised."""

from __future__ import annotations

import pytest

from shelfspark.llm import queries
from tests.conftest import sf_dir

PER_DOCUMENT = ["remove_repeated_passages", "shard_documents", "quality_ledger", "mix_documents", "find_identifiers",
                "similar_documents", "grade_severity", "align_tokenizers", "near_duplicates"]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_all_rows_come_back(spark, size):
    folder = sf_dir(size)
    ids = sorted(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    for name in PER_DOCUMENT:
        assert sorted(r.doc_id for r in getattr(queries, name)(spark, folder).collect()) == ids, name
    packed = queries.pack_documents(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(ids)
    pages = spark.read.parquet(f"{folder}/pages.parquet").count()
    assert queries.judge_urls(spark, folder).count() == pages
    assert queries.top_matches(spark, folder).where("rank = 20").count() > 0
