"""Export, listing-state and ledger jobs against reference SQL, models and a worked example."""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shelfspark.operators import render
from shelfspark.plans import export_jobs, ledger_jobs
from shelfspark.state import TableStore

from .conftest import assert_matches_sql, sf_dir

SQL_CASES = [
    ("read_id_list", export_jobs.read_id_list, export_jobs.READ_ID_LIST_SQL),
    ("lookup_products", export_jobs.lookup_products, export_jobs.LOOKUP_PRODUCTS_SQL),
    ("write_category_index", export_jobs.write_category_index, export_jobs.WRITE_CATEGORY_INDEX_SQL),
    ("rollback_export", export_jobs.rollback_export, export_jobs.ROLLBACK_EXPORT_SQL),
    ("seed_listings", export_jobs.seed_listings, export_jobs.SEED_LISTINGS_SQL),
    ("write_listing_csv", export_jobs.write_listing_csv, export_jobs.WRITE_LISTING_CSV_SQL),
    ("route_files", ledger_jobs.route_files, ledger_jobs.ROUTE_FILES_SQL),
    ("route_annotation_members", ledger_jobs.route_annotation_members, ledger_jobs.ROUTE_ANNOTATION_MEMBERS_SQL),
    ("pending_files", ledger_jobs.pending_files, ledger_jobs.PENDING_FILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    folder = sf_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_export_delta_and_listings(spark):
    folder = sf_dir("sf0.01")
    rows = export_jobs.export_delta(spark, folder)
    assert rows.columns[:3] == ["title", "categories", "condition"] and len(rows.columns) == 24
    ids = [r["custom_seller_identifier"] for r in rows.collect()]
    assert len(ids) == len(set(ids)) and ids
    built = export_jobs.build_listings(spark, folder)
    assert built.filter("action = 'create' AND categories IS NULL").count() == 0
    dry = export_jobs.dry_run_export(spark, folder)
    dry_ids = sorted(r["custom_seller_identifier"] for r in dry.collect())
    assert len(dry_ids) <= 1000
    again = export_jobs.reexport_products(spark, folder)
    assert again.count() > 0


def test_export_goes_on_after_skipped_products(spark):
    root = sf_dir("sf0.001")

    def ids(skip):
        rows = export_jobs.export_delta(spark, root, skip=skip).select("custom_seller_identifier").collect()
        return sorted(r.custom_seller_identifier for r in rows)

    whole = ids(0)
    assert len(whole) > 5
    assert ids(5) == whole[5:]
    assert ids(len(whole)) == []


def test_apply_export_and_archives(spark):
    folder = sf_dir("sf0.001")
    now = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    exported = {r["custom_seller_identifier"]: r["action"] for r in export_jobs.export_delta(spark, folder).collect()}
    new = {r["custom_seller_identifier"]: r for r in export_jobs.apply_export(spark, folder, now=now).collect()}
    old = {r["custom_seller_identifier"] for r in pq.read_table(f"{folder}/listings.parquet").to_pylist()}
    assert set(new) == old | set(exported)
    for key, action in exported.items():
        assert new[key]["action"] == action and new[key]["updated_at"] == now.replace(tzinfo=None)
    manifest = export_jobs.pack_export_archives(spark, folder, date="2030-01-01").collect()
    assert [m["member"] for m in manifest] == ["Export-2030-01-01-0.csv"]


def test_pending_files_and_ledger_match_model(spark):
    folder = sf_dir("odd")
    now = dt.datetime(2024, 6, 1, 12, tzinfo=dt.timezone.utc)
    cutoff = now - dt.timedelta(hours=20)
    landing = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    ledger = {r["path"]: r for r in pq.read_table(f"{folder}/download_ledger.parquet").to_pylist()}
    pending = []
    for row in landing:
        entry = ledger.get(row["path"])
        if entry and entry["success"]:
            continue
        if "TTUPD" in row["path"].rsplit("/", 1)[-1]:
            continue
        if entry and not entry["success"] and entry["attempts"] >= 3 and entry["updated_at"] > cutoff:
            continue
        pending.append((row["path"], entry["attempts"] if entry else None))
    pending.sort()
    got = [(r["path"], r["rank"], r["attempts"]) for r in
           ledger_jobs.pending_files(spark, folder, now=now, limit=50).orderBy("rank").collect()]
    assert got == [(p, i + 1, a) for i, (p, a) in enumerate(pending[:50])]
    updated = {r["path"]: r for r in ledger_jobs.update_ledger(spark, folder, now=now).collect()}
    for row in landing:
        if row["path"].endswith(".zip") and "TTUPD" not in row["path"]:
            prev = ledger.get(row["path"])
            assert updated[row["path"]]["attempts"] == (prev["attempts"] + 1 if prev else 1)
            assert updated[row["path"]]["success"] is True
    for path, entry in ledger.items():
        processed = path in {r["path"] for r in landing if r["path"].endswith(".zip") and "TTUPD" not in r["path"]}
        expired = not entry["success"] and entry["attempts"] >= 3 and entry["updated_at"] <= cutoff
        assert (path in updated) == (processed or not expired)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_second_export_without_catalog_change_stages_nothing(spark, scratch_dir, scale):
    from shelfspark.sources.tables import TABLES, read_table, table_path

    folder = sf_dir(scale)
    now = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    first = export_jobs.export_delta(spark, folder).count()
    assert first > 0
    listings = export_jobs.apply_export(spark, folder, now=now, date="2030-01-01")
    run_dir = os.path.dirname(os.path.dirname(os.path.dirname(listings.inputFiles()[0].removeprefix("file:"))))
    runs = TableStore(spark, run_dir).read("export_runs")
    assert runs.count() == read_table(spark, folder, "export_runs").count() + 1
    for name in TABLES:
        df = {"listings": listings, "export_runs": runs}.get(name) or read_table(spark, folder, name)
        df.write.parquet(table_path(scratch_dir, name))
    assert export_jobs.export_delta(spark, scratch_dir).count() == 0


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_diff_matches_field_by_field_model(spark, scale):
    folder = sf_dir(scale)
    upcoming = render.cast_listing_types(export_jobs.export_delta(spark, folder)).collect()
    stored = pq.read_table(f"{folder}/listings.parquet").to_pylist()
    fields = [f for f in render.LISTING_TYPES if f != "custom_seller_identifier"]
    want = set()
    for new in upcoming:
        for old in stored:
            if old["custom_seller_identifier"] != new["custom_seller_identifier"]:
                continue
            for f in fields:
                if _as_text(old[f]) != _as_text(new[f]):
                    want.add((new["custom_seller_identifier"], f, _as_text(old[f]), _as_text(new[f])))
    rows = export_jobs.listing_diff(spark, folder).collect()
    assert len(rows) == len(want) and want
    assert {tuple(r) for r in rows} == want


def test_content_of_long_descriptions_and_digital_products(spark):
    rows = spark.createDataFrame(
        [(form, "TITLE", "AUTHOR", "ger", 100, "200701", "PUBLISHER", "1111111111111", 850, 20, "ä " * 5000) for form in ("BB", "DA")],
        "form string, title string, author string, language string, pages int, publication_date string, publisher string, "
        "ean string, subject int, availability int, description string")
    content = {r["form"]: r["content"] for r in render.render_content(rows).collect()}
    # 9,000 bytes hold 3,000 two-byte letters with a space each, less the mark of the cut
    assert 2990 <= content["BB"].count("ä") <= 3000 and "..." in content["BB"]
    assert "100 Seiten" in content["BB"] and "100 Seiten" not in content["DA"]
    assert content["DA"].startswith("<h3>TITLE</h3>")
