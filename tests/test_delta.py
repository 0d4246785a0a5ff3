"""Delta staging and offer terms against reference SQL and hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import delta, render
from shelfspark.plans import delta_jobs
from shelfspark.profile import Profile

from .conftest import assert_matches_sql, sf_dir

CASES = [
    ("export_delta_actions", delta_jobs.export_delta_actions, delta_jobs.EXPORT_DELTA_ACTIONS_SQL),
    ("select_delta", delta_jobs.select_delta, delta_jobs.SELECT_DELTA_SQL),
    ("resolve_actions", delta_jobs.resolve_actions, delta_jobs.RESOLVE_ACTIONS_SQL),
    ("filter_eligible", delta_jobs.filter_eligible, delta_jobs.FILTER_ELIGIBLE_SQL),
    ("changed_since", delta_jobs.changed_since, delta_jobs.CHANGED_SINCE_SQL),
    ("export_watermark", delta_jobs.export_watermark, delta_jobs.EXPORT_WATERMARK_SQL),
    ("export_run_report", delta_jobs.export_run_report, delta_jobs.EXPORT_RUN_REPORT_SQL),
    ("export_preview", delta_jobs.export_preview, delta_jobs.EXPORT_PREVIEW_SQL),
    ("export_rejects", delta_jobs.export_rejects, delta_jobs.EXPORT_REJECTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    folder = sf_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_over_the_whole_catalog(spark, scale):
    """With no counted export run every product is staged, so the rejects cover the whole catalog."""
    import duckdb

    from .conftest import sorted_rows

    folder = sf_dir(scale)
    got = delta_jobs.export_rejects(spark, folder, since=delta.EPOCH)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("product_store", "listings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute(f"CREATE VIEW export_runs AS SELECT * FROM read_parquet('{folder}/export_runs.parquet') WHERE false")
    want = sorted_rows(con.execute(delta_jobs.EXPORT_REJECTS_SQL).fetchall())
    assert sorted_rows(got.collect()) == want


def test_all_three_actions_at_smallest_scale(spark):
    actions = {r["action"] for r in delta_jobs.export_delta_actions(spark, sf_dir("sf0.001")).collect()}
    assert actions == {"create", "", "delete"}


def _catalog(spark, rows):
    schema = ("record_id string, ean string, form string, notification_type string, availability int, "
              "audience int, price decimal(12,4), stock int, tax_code string, order_days int, updated_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_staging_rules_on_built_rows(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    later = t0 + dt.timedelta(days=1)
    rows = [
        ("new", "1", "BA", "03", 20, 0, Decimal("0.99"), 0, "R", 4, later),        # eligible, unlisted
        ("tomb", "2", "BB", "03", 21, 10, Decimal("10000.00"), 5, "S", 10, later),  # eligible, tombstone
        ("gone", "3", "BA", "03", 22, 0, Decimal("5"), 1, "", 11, later),          # ineligible, live
        ("old", "4", "BA", "03", 20, 0, Decimal("5"), 1, "", 1, t0),               # unchanged
        ("kill", "5", "BA", "05", 20, 0, Decimal("5"), 1, "", 1, later),           # deletion notice
        ("aud", "6", "BA", "03", 20, None, Decimal("5"), 1, "", 1, later),         # NULL audience, unlisted
        ("cheap", "7", "BA", "03", 20, 0, Decimal("0.98"), 1, "", 1, later),       # below price, unlisted
    ]
    catalog = _catalog(spark, rows)
    listings = spark.createDataFrame([("tomb", "delete", t0), ("gone", "", t0), ("kill", "", t0)],
                                     "custom_seller_identifier string, action string, created_at timestamp")
    staged = delta.resolve_actions(delta.select_delta(catalog, listings, t0))
    got = {r["record_id"]: (r["staged_action"], r["action"]) for r in staged.collect()}
    assert got == {
        "new": ("create", "create"),
        "tomb": ("update", "create"),
        "gone": ("delete", "delete"),
        "kill": ("update", "delete"),
    }


def test_staging_as_written(spark):
    """As-written mode: deletes need product and listing created after the watermark, then go out as updates."""
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    before, later = t0 - dt.timedelta(days=30), t0 + dt.timedelta(days=1)
    schema = ("record_id string, ean string, form string, notification_type string, availability int, "
              "audience int, price decimal(12,4), stock int, tax_code string, order_days int, "
              "updated_at timestamp, created_at timestamp")
    catalog = spark.createDataFrame([
        ("fresh", "1", "BA", "03", 22, 0, Decimal("5"), 1, "", 1, later, later),     # ineligible, both new
        ("aged", "2", "BA", "03", 22, 0, Decimal("5"), 1, "", 1, later, later),      # ineligible, old listing
        ("legacy", "3", "BA", "03", 22, 0, Decimal("5"), 1, "", 1, later, before),   # ineligible, old product
        ("kill", "4", "BA", "05", 20, 0, Decimal("5"), 1, "", 1, later, later),      # deletion notice, listed
        ("new", "5", "BA", "03", 20, 0, Decimal("5"), 1, "", 1, later, later),       # eligible, unlisted
    ], schema)
    listings = spark.createDataFrame(
        [("fresh", "", later), ("aged", "", before), ("legacy", "", later), ("kill", "", before)],
        "custom_seller_identifier string, action string, created_at timestamp")

    def actions(profile):
        staged = delta.resolve_actions(delta.select_delta(catalog, listings, t0, profile), profile)
        return {r["record_id"]: (r["staged_action"], r["action"]) for r in staged.collect()}

    assert actions(Profile()) == {
        "fresh": ("delete", "delete"), "aged": ("delete", "delete"), "legacy": ("delete", "delete"),
        "kill": ("update", "delete"), "new": ("create", "create"),
    }
    assert actions(Profile(literal=True)) == {
        "fresh": ("delete", ""), "kill": ("update", "delete"), "new": ("create", "create"),
    }


def test_offer_terms(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("a", "1", "BA", "03", 20, 0, Decimal("19.99"), 3, "R", 4, t),
        ("b", "2", "BA", "03", 20, 0, Decimal("6.9999"), 0, "S", 5, t),
        ("c", "3", "BA", "03", 20, 0, Decimal("0"), 0, "r", 11, t),
    ]
    out = render.derive_offer_terms(_catalog(spark, rows)).orderBy("record_id").select(
        "quantity", "price_cents", "vat", "transport_time").collect()
    assert [tuple(r) for r in out] == [(3, 1999, 7, "1-4"), (0, 699, 19, "5-10"), (0, 0, 0, "12")]


def test_watermark_without_counted_runs(spark):
    runs = spark.createDataFrame(
        [(1, None, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))],
        "id bigint, number_of_products bigint, created_at timestamp")
    row = delta.export_watermark(runs).first()
    assert row["since"].replace(tzinfo=None) == dt.datetime(1970, 1, 1) or row["since"].year == 1970
    assert row["run_id"] is None
    assert delta.export_watermark(runs.filter(F.lit(False))).count() == 1
