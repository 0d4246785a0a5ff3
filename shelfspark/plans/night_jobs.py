"""The nightly run: everything that arrived goes into the catalog, and everything that changed goes out.

The files of the pending archives are taken from the parsed feed tables, so the
run needs no second look at the archives themselves.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delta, render
from ..operators import ledger as ledger_ops
from ..profile import DEFAULT_PROFILE, Profile
from ..session import new_run_dir, shared_dir
from ..sinks import listing_csv
from ..sources import html
from ..sources.tables import read_table
from ..state import TableStore
from . import ingest_jobs
from .export_jobs import apply_export, current_table, enrich_for_listing

NEW_YEAR = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
#: What a night leaves on the marketplace for each product.
ACTION_FIELDS = ("custom_seller_identifier", "gtin", "action", "quantity", "price_cents", "vat", "transport_time")


def import_pending(spark: SparkSession, root: str, store: TableStore, now: dt.datetime, base_url: str, user: str,
                   rounds: int = 1, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Import the parsed rows of every pending archive into the store; returns the new catalog.

    The archives are spread over ``rounds``, each of which publishes its state
    and its part of the ledger. The number of rounds does not change the result.
    """
    ledger = current_table(spark, root, "download_ledger", store)
    waiting = ledger_ops.waiting_files(read_table(spark, root, "landing_files"), ledger, now, profile)
    waiting = waiting.select("path", ledger_ops.base_name(F.col("path")).alias("archive")).withColumn(
        "round", F.pmod(F.xxhash64("archive"), F.lit(rounds))).checkpoint()
    catalog = store.read("catalog")
    catalog = read_table(spark, root, "product_store") if catalog is None else catalog
    as_of = now.astimezone(ZoneInfo("Europe/Berlin")).strftime("%Y%m%d")
    for number in range(rounds):
        part = waiting.where(F.col("round") == number)
        tables = {name: read_table(spark, root, name).join(part.select("archive").distinct(), "archive", "left_semi")
                  for name in ("onix_products", "media_manifests", "description_pages", "image_files")}
        catalog = ingest_jobs.merge_products(store, catalog, tables["onix_products"], now, as_of, profile)
        ingest_jobs.merge_media(store, tables["media_manifests"], base_url, user, profile)
        ingest_jobs.merge_descriptions(store, tables["description_pages"])
        ingest_jobs.merge_image_files(store, tables["image_files"])
        ledger = store.publish("download_ledger", ledger_ops.update_ledger(ledger, part.select("path"), now, profile))
    store.merge("descriptions")
    return ingest_jobs.apply_media(store, catalog, now, profile)


def nightly_run(spark: SparkSession, root: str, now: dt.datetime = NEW_YEAR, base_url: str = "https://media.example.net",
                user: str = "shop", rounds: int = 1, store: TableStore | None = None,
                profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Import every pending archive, export what changed, and return the marketplace actions of the night.

    Publishes the catalog, the descriptions, the listings, the download ledger
    and the run log in ``store`` for the next night, and writes the listing CSV files.
    """
    store = store or TableStore(spark, new_run_dir(spark, "night"))
    import_pending(spark, root, store, now, base_url, user, rounds, profile)
    apply_export(spark, root, now, now.strftime("%Y-%m-%d"), profile, store)
    return store.read("exported").select(*ACTION_FIELDS)


def refresh_descriptions(spark: SparkSession, root: str, now: dt.datetime = NEW_YEAR, store: TableStore | None = None,
                         profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Import pending description documents and write the live listings whose text is new or changed to CSV.

    A new text changes no product, so the delta export would miss these listings.
    Texts are compared by EAN first; only the EANs that changed then meet their
    products. Publishes the descriptions and the download ledger; the listings
    and the run log stay as they are, and eligibility and blocklist are not checked.
    """
    store = store or TableStore(spark, new_run_dir(spark, "description-refresh"))
    shared_dir(spark)
    ledger = current_table(spark, root, "download_ledger", store)
    waiting = ledger_ops.waiting_files(read_table(spark, root, "landing_files"), ledger, now, profile).select("path").checkpoint()
    name = ledger_ops.base_name(F.col("path")).alias("archive")
    done = ledger.where("success").select(name, F.lit(True).alias("stored"))
    origin = done.unionByName(waiting.select(name, F.lit(False).alias("stored"))).groupBy("archive").agg(F.max("stored").alias("stored"))
    parsed = html.extract_descriptions(read_table(spark, root, "description_pages").join(origin.select("archive"), "archive", "left_semi"))
    parsed = parsed.join(origin, "archive").checkpoint()
    held = store.read("descriptions")
    held = html.latest_descriptions(parsed.where("stored"), keep_position=True) if held is None else held
    fresh = html.latest_descriptions(parsed.where("not stored"), keep_position=True)
    store.write_side("description_quarantine", parsed.where((F.col("status") == html.STATUS_QUARANTINE) & ~F.col("stored")))
    before = held.select("ean", F.col("text").alias("_before"), F.lit(True).alias("_held"))
    changed = fresh.join(before, "ean", "left").where("_held is null or not (text <=> _before)").select(
        "ean", F.col("_held").isNull().alias("first_text")).checkpoint()
    store.publish("descriptions", held.join(fresh.select("ean"), "ean", "left_anti").unionByName(fresh))
    store.publish("download_ledger", ledger_ops.update_ledger(ledger, waiting, now, profile))

    catalog = store.read("catalog")
    catalog = read_table(spark, root, "product_store") if catalog is None else catalog
    live = current_table(spark, root, "listings", store).where(F.col("action") != delta.ACTION_DELETE).select(
        F.col("custom_seller_identifier").alias("record_id"))
    chosen = enrich_for_listing(spark, root, catalog.join(changed, "ean").join(live, "record_id", "left_semi"), profile, store)
    gone = (F.col("notification_type") == profile.deletion_notification) | (F.size("categories") == 0)
    chosen = chosen.withColumn("action", F.when(gone, delta.ACTION_DELETE).otherwise(delta.ACTION_UPDATE))
    rows = store.publish("refreshed", render.build_listings(chosen, profile).join(
        chosen.select(F.col("record_id").alias("custom_seller_identifier"), "description", "first_text"), "custom_seller_identifier"))
    listing_csv.write_listing_csv(rows, new_run_dir(spark, "refreshed-csv"), now.strftime("%Y-%m-%d"), profile.export_chunk_rows, profile).collect()
    return rows.select("custom_seller_identifier", "gtin", "description", "first_text", "action")
