"""State that lasts between runs, and inputs that imports used to lose."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfspark.functions.dates import utc_timestamp, utc_timestamp_ntz
from shelfspark.plans import export_jobs
from shelfspark.sources import html
from shelfspark.state import TableStore
from tests.conftest import sf_dir

UTC = dt.timezone.utc


def test_exports_and_rollback_share_one_store(spark, scratch_dir):
    folder = sf_dir("sf0.001")
    first, second = export_jobs.export_cycle(spark, folder).orderBy("run").collect()
    for run in (first, second):
        assert run.staged == run.created + run.updated + run.deleted + run.skipped
    assert first.staged > 0 and second.staged == 0 and second.live == first.live

    store = TableStore(spark, f"{scratch_dir}/store")
    for hour in (0, 1):
        export_jobs.apply_export(spark, folder, dt.datetime(2025, 1, 1, hour, tzinfo=UTC), store=store)
    runs = store.read("export_runs").orderBy(F.desc("id")).limit(2).collect()
    assert runs[0].number_of_products == 0 and runs[0].export_file == ""
    assert runs[1].number_of_products > 0 and runs[1].export_file.endswith("-0.zip")
    export_jobs.rollback_export(spark, folder, store=store)
    assert store.read("export_runs").agg(F.max("id")).first()[0] == runs[1].id


def test_times_do_not_follow_the_local_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        now = dt.datetime(2025, 7, 1, 8, 30)
        for given in (now, now.replace(tzinfo=UTC)):
            row = spark.range(1).select(utc_timestamp(given).cast("string"), utc_timestamp_ntz(given).cast("string")).first()
            assert tuple(row) == ("2025-07-01 08:30:00", "2025-07-01 08:30:00")
    finally:
        monkeypatch.undo()
        time.tzset()


def test_documents_are_parsed_in_small_pieces():
    count = 3 * html.PIECE_DOCUMENTS + 1
    batch = pa.RecordBatch.from_pydict({"archive": ["a"] * count, "position": pa.array(range(count), pa.int32()), "member": ["m"] * count,
                                        "html": ['<META NAME="EAN" CONTENT="1">x', None] * (count // 2) + [""] * (count % 2)})
    pieces = list(html._extract_batches(iter([batch])))
    assert max(p.num_rows for p in pieces) == html.PIECE_DOCUMENTS
    assert [i for p in pieces for i in p.column("position").to_pylist()] == list(range(count))
    assert pieces[0].column("ean").to_pylist()[:2] == ["1", None]
