"""Export jobs: render listing rows, write marketplace files, keep the listings state.

The flagship export reads the watermark, stages changed products against the
listings, drops products failing the listing rules, renders the 24 listing
fields and, when run for real, writes CSV chunks and archives and publishes
the new listings and run log together. A dry run writes files but no state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delta, enrich, listings as listing_ops, render, rules
from ..profile import DEFAULT_PROFILE, Profile
from ..session import new_run_dir
from ..sinks import listing_csv
from ..sources.tables import read_table
from ..state import TableStore
from .annotation_jobs import stored_descriptions, stored_image_paths

# Reference SQL (DuckDB) for trimmed ids of the id list files.
READ_ID_LIST_SQL = """
SELECT DISTINCT file_name, line_no, trim(line, E' \\t\\r\\n') AS id FROM id_requests
WHERE trim(line, E' \\t\\r\\n') <> ''
"""

# Reference SQL (DuckDB) for requested ids resolved against the catalog.
LOOKUP_PRODUCTS_SQL = """
WITH i AS (
  SELECT DISTINCT file_name, line_no, trim(line, E' \\t\\r\\n') AS id FROM id_requests
  WHERE trim(line, E' \\t\\r\\n') <> ''
)
SELECT i.file_name, i.line_no, i.id, p.record_id IS NOT NULL AS found, p.ean
FROM i LEFT JOIN product_store p ON p.record_id = i.id
"""

# Reference SQL (DuckDB) for the category index lines.
WRITE_CATEGORY_INDEX_SQL = """
SELECT custom_seller_identifier, custom_seller_identifier || '|' || coalesce(categories, '') AS line FROM listings
"""

# Reference SQL (DuckDB) for the listings after undoing the latest export run.
ROLLBACK_EXPORT_SQL = """
WITH r AS (SELECT created_at FROM export_runs ORDER BY created_at DESC, id DESC LIMIT 1),
t AS (SELECT l.*, l.updated_at >= (SELECT created_at FROM r) AS touched FROM listings l)
SELECT custom_seller_identifier,
       CASE WHEN touched AND action = 'delete' THEN '' ELSE action END AS action,
       coalesce(touched AND action = 'delete', false) AS rolled_back
FROM t WHERE NOT coalesce(touched AND action = 'create', false)
"""

# Reference SQL (DuckDB) for the listing keys after seeding placeholder creates.
SEED_LISTINGS_SQL = """
WITH i AS (
  SELECT DISTINCT trim(line, E' \\t\\r\\n') AS id FROM id_requests WHERE trim(line, E' \\t\\r\\n') <> ''
)
SELECT custom_seller_identifier, action, false AS added FROM listings
UNION ALL
SELECT id, 'create', true FROM i WHERE id NOT IN (SELECT custom_seller_identifier FROM listings)
"""

# Reference SQL (DuckDB) for the CSV chunk files of the listings (rows of 20000).
WRITE_LISTING_CSV_SQL = """
WITH r AS (
  SELECT custom_seller_identifier AS id, (row_number() OVER (ORDER BY custom_seller_identifier) - 1) // 20000 AS n
  FROM listings
)
SELECT 'Export-' || strftime(current_date, '%Y-%m-%d') || '-' || n || '.csv' AS file_name,
       count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM r GROUP BY n
"""


def _today() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")


def _now(now: dt.datetime | None) -> dt.datetime:
    return now or dt.datetime.now(dt.timezone.utc)


def enrich_for_listing(spark: SparkSession, root: str, products: DataFrame, profile: Profile = DEFAULT_PROFILE,
                       store: TableStore | None = None) -> DataFrame:
    """Categories, long description and image URLs for products about to be rendered.

    Texts and pictures that an import left in the ``store`` are used as they are; without any, the raw documents are parsed.
    """
    texts = store.read("descriptions") if store else None
    pictures = next((t for t in map(store.read, ("pictures", "image_files")) if t is not None), None) if store else None
    with_groups = enrich.assign_categories(products, read_table(spark, root, "product_groups"), profile)
    with_text = enrich.attach_descriptions(with_groups, texts if texts is not None else stored_descriptions(spark, root))
    return enrich.resolve_images(with_text, pictures if pictures is not None else stored_image_paths(spark, root), None, profile)


def current_table(spark: SparkSession, root: str, name: str, store: TableStore | None = None) -> DataFrame:
    """The store's current version of a state table; the given table until there is one."""
    current = store.read(name) if store else None
    return current if current is not None else read_table(spark, root, name)


def staged_products(spark: SparkSession, root: str, since, profile: Profile = DEFAULT_PROFILE,
                    store: TableStore | None = None) -> DataFrame:
    """Products staged since the watermark with their final action and the listing rules they fail."""
    catalog = store.read("catalog") if store else None
    staged = delta.select_delta(catalog if catalog is not None else read_table(spark, root, "product_store"), current_table(spark, root, "listings", store),
                                since, profile)
    return rules.check_rules(delta.resolve_actions(staged, profile), profile)


def exportable(spark: SparkSession, root: str, since, profile: Profile = DEFAULT_PROFILE,
               store: TableStore | None = None) -> DataFrame:
    """Staged products with their final action that pass every listing rule."""
    return staged_products(spark, root, since, profile, store).filter(F.col("passes"))


def export_delta(spark: SparkSession, root: str, since=None, profile: Profile = DEFAULT_PROFILE,
                 store: TableStore | None = None, skip: int = 0) -> DataFrame:
    """Rendered listing rows for every product to create, update or delete since the last export.

    ``skip`` leaves out that many products, the first by record id, to go on with an export that broke off.
    """
    if since is None:
        since = delta.watermark_value(current_table(spark, root, "export_runs", store))
    products = exportable(spark, root, since, profile, store)
    if skip:
        products = products.join(products.select("record_id").orderBy("record_id").limit(skip), "record_id", "left_anti")
    return render.build_listings(enrich_for_listing(spark, root, products, profile, store), profile)


def listing_diff(spark: SparkSession, root: str, since=None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Fields whose rendered value the next export changes, per listing, to review an update before it goes out.

    One row per listing key and differing field with the stored and the
    upcoming value as text; listings the export creates are not listed.
    """
    return listing_ops.listing_diff(read_table(spark, root, "listings"), export_delta(spark, root, since, profile),
                                    profile)


def build_listings(spark: SparkSession, root: str, since=delta.EPOCH, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The 24-field listing row per staged product (every product changed after ``since``)."""
    catalog = read_table(spark, root, "product_store")
    staged = delta.resolve_actions(delta.select_delta(catalog, read_table(spark, root, "listings"), since, profile),
                                   profile)
    return render.build_listings(enrich_for_listing(spark, root, staged, profile), profile)


def dry_run_export(spark: SparkSession, root: str, since=delta.EPOCH, rows: int | None = None,
                   date: str | None = None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Listing rows of the first exportable products by record id, written to CSV; no state changes.

    The row cap is the dry run's purpose (a sample file to inspect); it is a
    top-k on record id, so each partition keeps at most that many rows.
    """
    limit = rows or profile.dry_run_rows
    first = exportable(spark, root, since, profile).orderBy("record_id").limit(limit)
    listing_rows = render.build_listings(enrich_for_listing(spark, root, first, profile), profile)
    out = new_run_dir(spark, "dry-run")
    written = spark.read.parquet(TableStore(spark, out).write_side("rows", listing_rows))
    listing_csv.write_listing_csv(written, f"{out}/csv", date or _today(), profile.export_chunk_rows,
                                  profile).collect()
    return written


def requested_ids(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.read_id_list(read_table(spark, root, "id_requests"))


def reexport_products(spark: SparkSession, root: str, out: str | None = None, date: str | None = None,
                      profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Listing rows for requested record ids, without eligibility or blocklist checks (repeats kept).

    The rows are also written as CSV chunks to ``<out>/csv`` (``out``: a new folder of this run); no state changes.
    """
    catalog = read_table(spark, root, "product_store")
    ids = requested_ids(spark, root).select(F.col("id").alias("record_id"))
    chosen = catalog.join(ids, "record_id", "inner")
    keys = delta.listing_keys(read_table(spark, root, "listings"))
    with_state = (chosen.join(keys, chosen["record_id"] == F.col("_listing_id"), "left")
                  .withColumn("live", delta.live_listing(F.col("listing_action")))
                  .withColumn("staged_action", F.lit(None).cast("string")))
    acted = delta.resolve_actions(with_state, profile)
    out = out or new_run_dir(spark, "reexport")
    listing_rows = render.build_listings(enrich_for_listing(spark, root, acted, profile), profile)
    written = spark.read.parquet(TableStore(spark, out).write_side("rows", listing_rows))
    listing_csv.write_listing_csv(written, f"{out}/csv", date or _today(), profile.export_chunk_rows, profile).collect()
    return written


def not_yet_sent(staged: DataFrame, borders: DataFrame | None, since) -> DataFrame:
    """Staged products that no broken-off run has sent since the last complete one.

    ``borders`` has a row per broken run: when it began and the last record id
    it handled. A product up to the border comes again only if it changed since
    that run began. Few runs break off in a row, so their borders are literals.
    """
    for run in borders.where(F.col("started_at") > F.lit(since)).collect() if borders is not None else ():
        staged = staged.where((F.col("record_id") > run["border"]) | (F.col("updated_at") > F.lit(run["started_at"])))
    return staged


def border_after(staged: DataFrame, first: int) -> str | None:
    """Record id of the product number ``first`` in record id order, or None if that is before the first one."""
    spark = staged.sparkSession
    ranked = listing_csv.global_positions(staged.select("record_id"), "record_id", int(spark.conf.get("spark.sql.shuffle.partitions")))
    return ranked.where(F.col("rank") <= first).agg(F.max("record_id")).first()[0]


def apply_export(spark: SparkSession, root: str, now: dt.datetime | None = None, date: str | None = None,
                 profile: Profile = DEFAULT_PROFILE, store: TableStore | None = None, first: int | None = None) -> DataFrame:
    """Run the export: write CSV chunks and archives, publish the new listings and the run log entry.

    With a ``store``, the run goes on from the catalog, the listings and the run
    log that the last run left there. A run with nothing to export is logged with count 0 and no file.

    The run is logged without a count when it begins, so one that fails stays
    visible and does not move the watermark. With ``first``, only that many
    staged products (by record id) are handled and the run stays open: the next
    one goes on behind them.
    """
    now = _now(now)
    out = new_run_dir(spark, "export")
    store = store or TableStore(spark, out)
    runs = current_table(spark, root, "export_runs", store)
    listings = current_table(spark, root, "listings", store)
    borders = store.read("export_borders")
    run_id = runs.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]

    def logged(count: int | None, file: str | None, finished: dt.datetime | None) -> DataFrame:
        return runs.unionByName(spark.createDataFrame(
            [(run_id, count, file, now, dt.datetime.now(dt.timezone.utc), finished)],
            "id bigint, number_of_products bigint, export_file string, created_at timestamp, updated_at timestamp, finished_at timestamp"))

    store.publish("export_runs", logged(None, None, None))
    since = delta.watermark_value(runs)
    staged = not_yet_sent(staged_products(spark, root, since, profile, store), borders, since)
    tables = {}
    if first is not None:
        border = border_after(staged, first) if first else None
        staged = staged.where(F.col("record_id") <= F.lit(border))
        reached = spark.createDataFrame([(run_id, now, border)], "run_id bigint, started_at timestamp, border string").where("border is not null")
        tables["export_borders"] = reached if borders is None else borders.unionByName(reached)
    rows = render.build_listings(enrich_for_listing(spark, root, staged.filter("passes"), profile, store), profile)
    exported = store.publish("exported", render.cast_listing_types(rows, profile))
    files = listing_csv.write_listing_csv(exported, f"{out}/csv", date or _today(), profile.export_chunk_rows,
                                          profile).collect()
    packed = listing_csv.pack_archives(spark, f"{out}/csv", f"{out}/zip").collect() if files else []
    names = ",".join(sorted(p["archive"] for p in packed))
    tables["listings"] = listing_ops.apply_export(listings, exported, now, profile)
    tables["export_runs"] = (logged(sum(f["row_count"] for f in files), names, dt.datetime.now(dt.timezone.utc)) if first is None
                             else logged(None, names, None))
    return store.publish_together(tables)["listings"]


def resume_export(spark: SparkSession, root: str, skip: int | None = None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """An export that breaks off after ``skip`` staged products (default: half of them) and the run that finishes it.

    Returns every product written, with its action and the run that wrote it.
    """
    store = TableStore(spark, new_run_dir(spark, "resumed-export"))
    if skip is None:
        since = delta.watermark_value(read_table(spark, root, "export_runs"))
        skip = staged_products(spark, root, since, profile).count() // 2
    written = []
    for run, first in ((1, skip), (2, None)):
        apply_export(spark, root, profile=profile, store=store, first=first)
        written.append(store.read("exported").select("custom_seller_identifier", "gtin", "action", F.lit(run).alias("run")))
    return written[0].unionByName(written[1])


def export_cycle(spark: SparkSession, root: str, now: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
                 profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Two exports an hour apart on one store, with what each staged, wrote and skipped.

    Shows that an export takes up every change once: with no catalog change in
    between, the second run stages nothing.
    """
    store = TableStore(spark, new_run_dir(spark, "export-cycle"))
    result = None
    for run in (1, 2):
        since = delta.export_watermark(current_table(spark, root, "export_runs", store)).first()["since"]
        staged = staged_products(spark, root, since, profile, store)
        written = {name: F.count_if(F.col("passes") & (F.col("action") == action)).alias(name)
                   for name, action in (("created", "create"), ("updated", ""), ("deleted", "delete"))}
        counts = staged.agg(F.count("*").alias("staged"), *written.values(), F.count_if(~F.col("passes")).alias("skipped")).first()
        listings = apply_export(spark, root, now + dt.timedelta(hours=run - 1), profile=profile, store=store)
        row = listings.agg(F.count_if(delta.live_listing(F.col("action"))).alias("live")).select(
            F.lit(run).alias("run"), F.lit(since).alias("since"), *(F.lit(n).cast("long").alias(c) for c, n in counts.asDict().items()),
            "live")
        result = row if result is None else result.unionByName(row)
    return result


def rollback_export(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE,
                    store: TableStore | None = None) -> DataFrame:
    """Undo the latest export run in the listings; publish the listings and the run log without it."""
    store = store or TableStore(spark, new_run_dir(spark, "rollback"))
    runs = current_table(spark, root, "export_runs", store)
    latest = runs.agg(F.max(F.struct("created_at", "id")).alias("w")).first()["w"]
    listings = current_table(spark, root, "listings", store)
    if latest is None:
        rolled = listings.withColumn("rolled_back", F.lit(False))
    else:
        rolled = listing_ops.rollback_export(listings, latest["created_at"], profile)
        runs = runs.filter(F.col("id") != latest["id"])
    published = store.publish_together({"listings": rolled, "export_runs": runs})["listings"]
    return published.select("custom_seller_identifier", "action", "rolled_back")


def seed_listings(spark: SparkSession, root: str, now: dt.datetime | None = None,
                  profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Placeholder creates for ids already on the marketplace; publish listings, report skipped ids."""
    result, skipped = listing_ops.seed_listings(read_table(spark, root, "listings"), requested_ids(spark, root),
                                                _now(now), profile)
    store = TableStore(spark, new_run_dir(spark, "seed"))
    store.write_side("skipped", skipped)
    return store.publish("listings", result).select("custom_seller_identifier", "action", "added")


def lookup_products(spark: SparkSession, root: str) -> DataFrame:
    """Requested ids resolved to catalog products; ``found`` is false for unknown ids."""
    return listing_ops.lookup_products(requested_ids(spark, root), read_table(spark, root, "product_store"))


def read_id_list(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed record ids of the id list files, one row per non-blank line."""
    return requested_ids(spark, root)


def write_listing_csv(spark: SparkSession, root: str, date: str | None = None, rows: int | None = None,
                      profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Write the listings as marketplace CSV chunks; one result row per file."""
    out = new_run_dir(spark, "listing-csv")
    return listing_csv.write_listing_csv(read_table(spark, root, "listings"), out, date or _today(),
                                         rows or profile.export_chunk_rows, profile)


def pack_export_archives(spark: SparkSession, root: str, date: str | None = None,
                         profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Write the listings as CSV chunks, then zip each chunk for upload; returns the archive manifest."""
    out = new_run_dir(spark, "archives")
    listing_csv.write_listing_csv(read_table(spark, root, "listings"), f"{out}/csv", date or _today(),
                                  profile.export_chunk_rows, profile).collect()
    return listing_csv.pack_archives(spark, f"{out}/csv", f"{out}/zip")


def write_category_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the text index of listing ids and categories; returns its lines."""
    return listing_csv.write_category_index(read_table(spark, root, "listings"),
                                            new_run_dir(spark, "category-index"))
