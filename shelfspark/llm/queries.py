"""Queries of (session, table folder) over documents, pages and vectors."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (alignment, hilbert, identifiers, jaccard, mixing, packing, passages, reputation, rule_ledger, severity,
               simhash, topk)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into 2048-token sequences; each piece is named by its ids' checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer, marks=packing.MARKS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard index of 0.9 or more on three-word shingles."""
    return jaccard.similar_documents(read_table(spark, sf_dir, "documents"), shingle=3, percent=90)


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the 50-word passages that an earlier document holds; the kept text as a digest."""
    kept = passages.remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def top_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best other vectors of every twentieth vector, by inner product of components in 64ths."""
    whole = F.expr("transform(embedding, x -> cast(floor(64 * cast(x as double)) as long))")
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = read_table(spark, sf_dir, "embeddings").where(finite).select("vec_id", whole.alias("weights"))
    return topk.top_matches(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def severity_model(spark: SparkSession, sf_dir: str) -> severity.SeverityModel:
    """The severity model of the labelled documents."""
    return severity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def grade_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of toxic language in each document, and whether it is rejected for it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return severity.grade_severity(docs, severity_model(spark, sf_dir)).drop("text")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, close in source, language and size."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 16).cast("long")
    codes = [hilbert.by_hash(F.col("source"), 4), hilbert.by_hash(F.col("lang"), 4), hilbert.by_magnitude(size, 4, smallest=16)]
    sharded = hilbert.shard_rows(read_table(spark, sf_dir, "documents"), "doc_id", codes, shards=40, bits=4)
    return sharded.select("doc_id", size.alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's url allowed or blocked, by editorial rules first and host reputation otherwise."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    labels = read_table(spark, sf_dir, "labels").select(F.col("doc_id").alias("page_id"),
                                                        F.expr("toxic = 1 or quality = 0").alias("is_bad"))
    return reputation.judge_urls(pages, pages.join(labels, "page_id"), block=["net/", "example.com/de/"],
                                 allow=["example.net/en/", "org/fr/"])


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, with source weights 1, 2 and 3 in turn."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.mix_documents(docs, mixing.turning_weights(docs, [1, 2, 3]), max_epochs=3)


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measurements and failed rules of every document, with the current policy's verdict."""
    ledger = rule_ledger.rule_ledger(read_table(spark, sf_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~rule_ledger.keeps("base")).alias("base_failed"), rule_ledger.keeps("v1").alias("kept"), "failures")


def find_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal identifiers per document: counts by kind, and the places as text and digest."""
    found = identifiers.find_identifiers(read_table(spark, sf_dir, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, identifiers.KINDS[:4])
    base = places(F.filter("spans", lambda s: s["kind"] != "other"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def align_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how usual the links between them are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_documents(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                        os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, and the first document of its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
