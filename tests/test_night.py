"""The nightly run against the single jobs one after the other, and exports that break off."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfspark.plans import annotation_jobs, catalog_jobs, delta_jobs, export_jobs, feed_jobs, ledger_jobs, night_jobs
from shelfspark.sources.html import parse_description
from shelfspark.sources.tables import read_table
from shelfspark.state import TableStore

from .conftest import sf_dir

NOW = night_jobs.NEW_YEAR


def by_single_jobs(spark, folder, scratch):
    """Actions after running import and export jobs over copies of the tables that hold only the pending archives."""
    pending = ledger_jobs.pending_files(spark, folder, NOW, limit=10**6)
    names = [r[0].rsplit("/", 1)[-1] for r in pending.select("path").collect()]
    for name in ("onix_products", "media_manifests"):
        read_table(spark, folder, name).where(F.col("archive").isin(names)).write.parquet(f"{scratch}/{name}.parquet")
    for name in ("listings", "export_runs"):
        read_table(spark, folder, name).write.parquet(f"{scratch}/{name}.parquet")
    read_table(spark, folder, "product_store").write.parquet(f"{scratch}/product_store.parquet")
    merged = feed_jobs.ingest_catalog_feed(spark, scratch, NOW, "20250101")
    patched = annotation_jobs.media_patched_catalog(merged, read_table(spark, scratch, "media_manifests"), NOW,
                                                    "https://media.example.net", "shop")
    patched.drop("changed").write.parquet(f"{scratch}/after/product_store.parquet")
    for name in ("listings", "export_runs"):
        read_table(spark, folder, name).write.parquet(f"{scratch}/after/{name}.parquet")
    rejects = delta_jobs.export_rejects(spark, f"{scratch}/after").select(F.col("record_id").alias("custom_seller_identifier"))
    return delta_jobs.export_delta_actions(spark, f"{scratch}/after").join(rejects, "custom_seller_identifier", "left_anti")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nightly_run(spark, scratch_dir, scale):
    folder = sf_dir(scale)
    store = TableStore(spark, f"{scratch_dir}/night")
    night = {tuple(r) for r in night_jobs.nightly_run(spark, folder, store=store).collect()}
    want = by_single_jobs(spark, folder, f"{scratch_dir}/tables").select(*night_jobs.ACTION_FIELDS)
    assert night == {tuple(r) for r in want.collect()} and night
    if scale == "odd":
        assert {tuple(r) for r in night_jobs.nightly_run(spark, folder, rounds=3).collect()} == night
        # The next night starts from the published state and finds nothing new.
        later = night_jobs.nightly_run(spark, folder, NOW + dt.timedelta(hours=1), store=store)
        assert later.count() == 0
        assert "MapInPandas" not in export_jobs.export_delta(spark, folder, delta_jobs.delta.EPOCH, store=store)._jdf.queryExecution().toString()


def test_resumed_exports_write_everything_once(spark):
    folder = sf_dir("odd")
    whole = {r[:3]: r[3] for r in export_jobs.resume_export(spark, folder, 0).collect()}
    assert set(whole.values()) == {2}
    actions = delta_jobs.resolve_actions(spark, folder)
    rejects = delta_jobs.export_rejects(spark, folder).select("record_id")
    assert {(r[0], r[2]) for r in whole} == {tuple(r) for r in actions.join(rejects, "record_id", "left_anti").collect()}
    order = sorted(r[0] for r in actions.select("record_id").collect())
    for skip in (None, len(order) + 5):
        parts = export_jobs.resume_export(spark, folder, skip).collect()
        assert len(parts) == len(whole) and {r[:3] for r in parts} == set(whole)
        first = set(order[:len(order) // 2 if skip is None else skip])
        assert {r[0] for r in parts if r[3] == 1} == first & {r[0] for r in whole}


def test_a_broken_run_is_logged_and_changed_products_come_again(spark, scratch_dir):
    folder, store = sf_dir("odd"), TableStore(spark, f"{scratch_dir}/store")
    begun = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    export_jobs.apply_export(spark, folder, begun, store=store, first=20)
    sent = [r[0] for r in store.read("exported").select("custom_seller_identifier").collect()]
    run = store.read("export_runs").orderBy(F.desc("id")).first()
    assert (run.number_of_products, run.finished_at) == (None, None)
    catalog = read_table(spark, folder, "product_store")
    changed = F.when(F.col("record_id") == min(sent), F.lit(begun + dt.timedelta(minutes=5))).otherwise(F.col("updated_at"))
    store.publish("catalog", catalog.withColumn("updated_at", changed))
    export_jobs.apply_export(spark, folder, begun + dt.timedelta(hours=1), store=store)
    again = {r[0] for r in store.read("exported").select("custom_seller_identifier").collect()}
    assert again & set(sent) == {min(sent)}
    assert store.read("export_runs").orderBy(F.desc("id")).first().number_of_products == len(again)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshed_descriptions(spark, scale):
    folder = sf_dir(scale)

    def rows(name):
        return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

    done = {r["path"].rsplit("/", 1)[-1] for r in rows("download_ledger") if r["success"]}
    pending = {r[0].rsplit("/", 1)[-1] for r in ledger_jobs.pending_files(spark, folder, NOW, limit=10**6).select("path").collect()} - done
    texts = {True: {}, False: {}}
    for page in sorted(rows("description_pages"), key=lambda r: (r["archive"], r["position"])):
        status, ean, text = parse_description(page["html"])
        if status == "ok" and page["archive"] in done | pending:
            texts[page["archive"] in done][ean] = text
    live = {r["custom_seller_identifier"] for r in rows("listings") if r["action"] != "delete"}
    categories = {r[0]: r[1] for r in catalog_jobs.assign_categories(spark, folder).select("record_id", "categories").collect()}
    want = set()
    for r in rows("product_store"):
        new, old = texts[False].get(r["ean"]), texts[True].get(r["ean"])
        if new is not None and new != old and r["record_id"] in live:
            gone = r["notification_type"] == "05" or not categories[r["record_id"]]
            want.add((r["record_id"], r["ean"], new, old is None, "delete" if gone else ""))
    assert {tuple(r) for r in night_jobs.refresh_descriptions(spark, folder).collect()} == want and want
