"""Training sequences from raw documents, in five stages.

Each stage takes the session, the documents its predecessor kept and the table
folder, and returns documents with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import identifiers, jaccard, mixing, packing, rule_ledger, severity
from shelfspark.session import new_run_dir
from shelfspark.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of id and text, so that repeated or null ids do not mix up texts."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` (if there) as the changed text has it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns) if "n_chars" in columns \
        else docs.select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity of toxic language stays below the limit.

    Null and empty texts stay, repeated rows are judged alike, and no other column changes.
    """
    model = severity.train(docs, read_table(spark, sf_dir, "labels"))
    others = [c for c in docs.columns if c != "text"]
    graded = severity.grade_severity(docs.select("text", F.struct(*others).alias("_others")), model)
    return graded.where("not is_toxic").select("text", "_others.*").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: the one with the smallest id, rows without an id last.

    Rows are told apart by id and text, so an id that stands for several texts costs none of them. Of rows equal in
    both, one stays. Texts without words are similar to nothing and stay, repeated or not.
    """
    keyed = _keyed(docs)
    groups = jaccard.similar_documents(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle=5, percent=80)
    groups = groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("_row")).agg(
        F.first("component_id").alias("group"), F.count("*").alias("copies"))
    ids = keyed.select("_row", "doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    members = groups.join(ids, "_row").checkpoint()
    firsts = members.groupBy("group").agg(F.min(order)["_row"].alias("_first"))
    members = members.join(firsts, "group").select("_row", "copies", (F.col("_row") == F.col("_first")).alias("_stays"))
    members = members.where("copies > 1 or not _stays").checkpoint()
    kept = keyed.join(members.hint("shuffle_hash"), "_row", "left_anti").select(docs.columns)
    copied = members.where("_stays")
    if copied.isEmpty():
        return kept
    return kept.unionByName(keyed.join(copied, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal identifiers replaced by their kind."""
    keyed = _keyed(docs)
    found = identifiers.find_identifiers(keyed.select(F.col("_row").alias("doc_id"), "text")).where(F.size("spans") > 0)
    found = found.groupBy(F.col("doc_id").alias("_row")).agg(F.first("spans").alias("_spans"))
    masked = keyed.join(found.hint("shuffle_hash"), "_row", "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(identifiers.mask(F.col("text"), F.col("_spans"))))
    return _with_text(masked, docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, dropped or, for one per source, cut, so that sources meet their target weights."""
    keyed = _keyed(docs)
    mix = mixing.mix_documents(keyed.select(F.col("_row").alias("doc_id"), "text", "source"),
                               mixing.turning_weights(docs, [1, 2, 3]))
    mix = mix.groupBy(F.col("doc_id").alias("_row")).agg(F.max("taken").alias("_taken"), F.max("size").alias("_size"))
    copies = (keyed.join(mix.where("_taken > 0").hint("shuffle_hash"), "_row")
              .withColumn("_part", F.explode(F.expr("transform(sequence(0, 3), i -> _taken - i * _size)"))).where("_part > 0"))
    cut = F.array_join(F.slice(rule_ledger.words_of(F.col("text")), 1, F.col("_part").cast("int")), " ")
    return _with_text(copies.withColumn("text", F.when(F.col("_part") >= F.col("_size"), F.col("text")).otherwise(cut)), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, marks=packing.MARKS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("identifiers", mask_identifiers),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
