"""The import run over unusual archives, CSV loads into a stored table, and the file of a re-export."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import hashlib
import os
import random
import zipfile

from pyspark.sql import functions as F

from shelfspark.plans import export_jobs
from shelfspark.sources import csv_tables
from shelfspark.sources.tables import read_table
from shelfspark.state import TableStore

from .conftest import sf_dir


def product(record_id: str) -> str:
    """A made-up product of a feed file."""
    return (f'<product datestamp="20240101"><a001>{record_id}</a001><a002>03</a002><productidentifier><b221>03</b221>'
            f"<b244>97800000{record_id}</b244></productidentifier><b012>BB</b012><title><b202>01</b202><b203>Title</b203></title>"
            "</product>")


def feed(date: str, *records: tuple[str, str]) -> str:
    """A made-up feed file of products with their titles."""
    return f"<ONIXmessage><header><m182>{date}</m182></header>" + "".join(
        product(record).replace("Title", title) for record, title in records) + "</ONIXmessage>"


def manifest(record: str, url: str) -> str:
    return f"<content><docid>{record}</docid><link><type>CBILD</type><size>large</size><url>{url}</url></link></content>"


# Made-up archives: the newest data stands neither in the first nor in the last one by name.
ARCHIVES = {
    "A1.zip": {"F.XML": feed("20240105", ("91001", "new"), ("91002", "tie, first"))},
    "A2.zip": {"F.XML": feed("20240103", ("91001", "old"), ("91003", "only"))},
    "A3.zip": {"F.XML": feed("20240105", ("91002", "tie, second"), ("91001", "tie, late"))},
    "lib_gesamt_1.zip": {"m.xml": manifest("91001", "http://one") + manifest("91003", "http://three")},
    "lib_gesamt_2.zip": {"m.xml": manifest("91001", "http://two")},
    "CBILD_1.zip": {"EN_9780000000001_1_CBILD.JPG": "first picture", "note.txt": "no picture"},
    "CBILD_2.zip": {"EN_9780000000001_1_CBILD.JPG": "second picture", "EN_9780000000002_1_CBILD.JPG": "\x00\xff" * 999},
}


def test_csv_load_appends_or_replaces(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/state")
    schema = spark.createDataFrame([], "id string, amount int").schema

    def load(name, lines, **options):
        with open(f"{scratch_dir}/{name}.csv", "w") as f:
            f.write("id;amount\n" + "\n".join(lines) + "\n")
        rows = csv_tables.load_table(spark, store, "stock", f"{scratch_dir}/{name}.csv", schema, "id", **options)
        return {r["id"]: r["amount"] for r in rows.collect()}

    def reasons():
        latest = max(glob.glob(f"{scratch_dir}/state/stock_rejects/*"), key=os.path.getmtime)
        return sorted((r["id"] or "", r["reason"]) for r in spark.read.parquet(latest).collect())

    assert load("first", ["a;1", "b;many", ";3", "a;4", "c;"]) == {"a": 1, "c": None}
    assert reasons() == [("", "key"), ("a", "repeat"), ("b", "type")]
    assert load("second", ["a;9", "d;2"]) == {"a": 1, "c": None, "d": 2}
    assert reasons() == [("a", "exists")]
    assert load("third", ["a;9"], truncate=True) == {"a": 9}


def test_reexport_writes_its_rows(spark, scratch_dir):
    rows = export_jobs.reexport_products(spark, sf_dir("sf0.001"), out=scratch_dir, date="2025-01-01")
    files = glob.glob(f"{scratch_dir}/csv/*.csv")
    written = spark.read.csv(files, sep=";", header=True, multiLine=True, escape='"').select("custom_seller_identifier").collect()
    assert sorted(written) == sorted(rows.select("custom_seller_identifier").collect()) != []


def test_a_quoted_csv_file_is_read_in_parts(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(str(i), "".join(rng.choices(['a', '"', ";", "\n", "\r\n", " ", "é"], k=rng.randrange(30))), rng.choice(["", " y "]))
            for i in range(1500)]
    with open(f"{scratch_dir}/a.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f, delimiter=";", lineterminator="\n").writerows([("id", "text", "note"), *rows])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert spark.read.text(scratch_dir).select(F.spark_partition_id()).distinct().count() > 9
        got = csv_tables.read_csv_lines(spark, scratch_dir).orderBy("_line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [tuple(x or "" for x in r[:3]) for r in got] == rows
    assert [r["_line"] for r in got] == list(range(1, 1501))
