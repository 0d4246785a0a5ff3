"""Annotation feed jobs: long descriptions, media manifests, image files.

Descriptions are keyed by EAN and keep the last arriving text; media
manifests patch the catalog's image URLs by record id; image files are stored
under EAN-sharded logical paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich, merge, render
from ..profile import DEFAULT_PROFILE, Profile
from ..session import new_run_dir
from ..sources import csv_tables, html, images, media
from ..sources.tables import read_table
from ..state import TableStore

#: Values filled into manifest URL placeholders when a job is run without its own.
DEFAULT_MEDIA_BASE_URL = "https://media.example.org"
DEFAULT_MEDIA_USER = "shop"

# Reference SQL (DuckDB) for one description per EAN from the legacy annotation log.
COMPACT_ANNOTATIONS_SQL = """
WITH w AS (
  SELECT ean, arg_max({'id': id, 'text': text, 'language': language}, (created_at IS NOT NULL, created_at, id)) AS w
  FROM annotation_log WHERE type = 'KTEXT' GROUP BY ean
)
SELECT ean, w.id AS id, w.text AS text, w.language AS language FROM w
"""

# Reference SQL (DuckDB) for the usable links of the media manifests, placeholders filled.
READ_MEDIA_LINKS_SQL = f"""
WITH e AS (
  SELECT DISTINCT archive, position, docid, ean, link FROM media_manifests
), l AS (
  SELECT archive, position, docid, ean, unnest(link) AS l, unnest(range(len(link))) AS idx FROM e
)
SELECT archive, position, CAST(idx AS INTEGER) AS idx, docid, ean, l.type AS type, l.size AS size,
       replace(replace(l.url, '$$URL$$', '{DEFAULT_MEDIA_BASE_URL}'), '$$USER$$', '{DEFAULT_MEDIA_USER}') AS url
FROM l WHERE l.type IS NOT NULL AND l.type <> ''
"""

# Reference SQL (DuckDB) for the best-size URL per manifest entry and type.
BEST_MEDIA_SQL = f"""
WITH e AS (
  SELECT DISTINCT archive, position, docid, ean, link FROM media_manifests
), l AS (
  SELECT archive, position, docid, unnest(link) AS l, unnest(range(len(link))) AS idx FROM e
), r AS (
  SELECT *, list_position(['original', 'xl', 'large', 'middle', 'small'], l.size) AS rk FROM l
  WHERE l.type IS NOT NULL AND l.type <> ''
)
SELECT archive, position, type, w.docid AS docid, w.size AS size,
       replace(replace(w.url, '$$URL$$', '{DEFAULT_MEDIA_BASE_URL}'), '$$USER$$', '{DEFAULT_MEDIA_USER}') AS url
FROM (
  SELECT archive, position, l.type AS type, arg_min({{'docid': docid, 'size': l.size, 'url': l.url}}, (rk, -idx)) AS w
  FROM r WHERE rk IS NOT NULL AND rk > 0 GROUP BY archive, position, l.type
)
"""

# Reference SQL (DuckDB) for the stored image files under EAN-sharded paths.
INGEST_IMAGE_FILES_SQL = """
WITH m AS (
  SELECT *, split_part(member, '_', 2) AS e, split_part(member, '_', 4) AS f FROM image_files
  WHERE suffix(member, 'JPG') AND len(string_split(member, '_')) >= 4
), p AS (
  SELECT *, right(e, 3) || '/EAN_' || CASE WHEN length(e) < 13 THEN lpad(e, 13, '0') ELSE e END || '.'
            || CASE WHEN strpos(f, '.') > 0 THEN lower(substr(f, strpos(f, '.') + 1)) ELSE '' END AS path
  FROM m
)
SELECT path, w.ean AS ean, w.archive AS archive, w.member AS member, w.size_bytes AS size_bytes
FROM (
  SELECT path, arg_max({'ean': e, 'archive': archive, 'member': member, 'size_bytes': size_bytes},
                       (archive, position)) AS w
  FROM p GROUP BY path
)
"""


# Reference SQL (DuckDB) for the cover and second image URL per catalog product, default base URL.
RESOLVE_IMAGES_SQL = f"""
WITH stored AS ({INGEST_IMAGE_FILES_SQL})
SELECT p.record_id,
       CASE WHEN p.front_url IS NOT NULL AND p.front_url <> '' THEN p.front_url
            WHEN EXISTS (SELECT 1 FROM stored s WHERE s.path = p.record_id || '.jpg')
            THEN '{DEFAULT_PROFILE.cover_base_url}' || p.record_id || '.jpg'
            ELSE '' END AS cover_url,
       CASE WHEN p.back_url IS NOT NULL AND p.back_url <> '' THEN p.back_url
            WHEN p.extra_url IS NOT NULL AND p.extra_url <> '' THEN p.extra_url END AS second_url
FROM product_store p
"""

# Reference SQL (DuckDB) for stored image files whose EAN no listing carries.
FIND_ORPHAN_MEDIA_SQL = f"""
WITH stored AS ({INGEST_IMAGE_FILES_SQL}),
c AS (SELECT path, regexp_extract(regexp_extract(path, '[^/]*$'), '^EAN_([0-9]{{10,13}})\\.(jpg|JPG)$', 1) AS ean
      FROM stored)
SELECT path, ean FROM c
WHERE ean <> '' AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.gtin = c.ean)
"""

# The per-docid media patches as DuckDB CTEs (e, l, r, best, latest, v), default placeholders.
_MEDIA_PATCH_CTES = f"""
e AS (SELECT DISTINCT archive, position, docid, link FROM media_manifests),
l AS (SELECT archive, position, docid, unnest(link) AS l, unnest(range(len(link))) AS idx FROM e),
r AS (
  SELECT archive, position, docid, l.type AS type, l.url AS url, idx,
         list_position(['original', 'xl', 'large', 'middle', 'small'], l.size) AS rk
  FROM l WHERE l.type IN ('CBILD', 'ABILD', 'RUECK')
),
best AS (
  SELECT archive, position, docid, type,
         replace(replace(arg_min(url, (rk, -idx)), '$$URL$$', '{DEFAULT_MEDIA_BASE_URL}'),
                 '$$USER$$', '{DEFAULT_MEDIA_USER}') AS url
  FROM r WHERE rk > 0 GROUP BY archive, position, docid, type
),
latest AS (SELECT docid, type, arg_max(url, (archive, position)) AS url FROM best GROUP BY docid, type),
v AS (
  SELECT docid,
         max(url) FILTER (WHERE type = 'CBILD') AS front, bool_or(type = 'CBILD') AS has_front,
         max(url) FILTER (WHERE type = 'ABILD') AS extra, bool_or(type = 'ABILD') AS has_extra,
         max(url) FILTER (WHERE type = 'RUECK') AS back, bool_or(type = 'RUECK') AS has_back
  FROM latest GROUP BY docid
)
"""

# Reference SQL (DuckDB) for the catalog image URLs after applying the media manifests, default placeholders.
INGEST_MEDIA_FEED_SQL = f"""
WITH {_MEDIA_PATCH_CTES},
o AS (
  SELECT p.record_id, p.front_url AS old_front, p.extra_url AS old_extra, p.back_url AS old_back,
         CASE WHEN v.has_front THEN v.front ELSE p.front_url END AS front_url,
         CASE WHEN v.has_extra THEN v.extra ELSE p.extra_url END AS extra_url,
         CASE WHEN v.has_back THEN v.back ELSE p.back_url END AS back_url
  FROM product_store p LEFT JOIN v ON v.docid = p.record_id
)
SELECT record_id, front_url, extra_url, back_url,
       front_url IS DISTINCT FROM old_front OR extra_url IS DISTINCT FROM old_extra
       OR back_url IS DISTINCT FROM old_back AS changed
FROM o
"""

# Reference SQL (DuckDB) for the outcome of each media patch against the catalog.
MEDIA_PATCH_REPORT_SQL = f"""
WITH {_MEDIA_PATCH_CTES},
o AS (
  SELECT v.docid, v.front AS front_url, v.extra AS extra_url, v.back AS back_url, p.record_id IS NOT NULL AS found,
         coalesce(v.front, p.front_url) IS DISTINCT FROM p.front_url
         OR coalesce(v.extra, p.extra_url) IS DISTINCT FROM p.extra_url
         OR coalesce(v.back, p.back_url) IS DISTINCT FROM p.back_url AS changed
  FROM v LEFT JOIN product_store p ON p.record_id = v.docid
)
SELECT docid, any_value(front_url) AS front_url, any_value(extra_url) AS extra_url, any_value(back_url) AS back_url,
       CASE WHEN NOT bool_or(found) THEN 'no_product' WHEN bool_or(changed) THEN 'changed' ELSE 'unchanged' END
         AS outcome
FROM o GROUP BY docid
"""


def _now(now):
    return now or dt.datetime.now(dt.timezone.utc)


def stored_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Current descriptions built from the raw description documents."""
    return html.latest_descriptions(html.extract_descriptions(read_table(spark, root, "description_pages")))


def stored_image_paths(spark: SparkSession, root: str) -> DataFrame:
    """Logical image paths built from the image archive members."""
    return images.ingest_image_files(read_table(spark, root, "image_files"))


def extract_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Status, EAN and body text per description document."""
    return html.extract_descriptions(read_table(spark, root, "description_pages")).select(
        "archive", "position", "member", "status", "ean", "text")


def ingest_description_feed(spark: SparkSession, root: str) -> DataFrame:
    """Last arriving description per EAN; publishes the descriptions table and quarantines EAN-less documents."""
    extracted = html.extract_descriptions(read_table(spark, root, "description_pages"))
    store = TableStore(spark, new_run_dir(spark, "descriptions"))
    store.write_side("quarantine", extracted.filter(F.col("status") == html.STATUS_QUARANTINE))
    return store.publish("descriptions", html.latest_descriptions(extracted))


def description_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Description documents the import sets aside, with the reason, for auditing the import.

    ``internal`` documents carry the internal-item marker and are dropped;
    ``no_ean`` documents name no EAN and go to quarantine.
    """
    extracted = html.extract_descriptions(read_table(spark, root, "description_pages"))
    reason = (F.when(F.col("status") == html.STATUS_DROPPED, F.lit("internal"))
              .when(F.col("status") == html.STATUS_QUARANTINE, F.lit("no_ean")))
    return (extracted.filter(F.col("status") != html.STATUS_OK)
            .select("archive", "position", "member", reason.alias("reason")))


def attach_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """The current long description of each catalog product, by EAN."""
    catalog = read_table(spark, root, "product_store").select("record_id", "ean")
    return enrich.attach_descriptions(catalog, stored_descriptions(spark, root)).select(
        "record_id", "ean", "description")


def read_media_links(spark: SparkSession, root: str, base_url: str = DEFAULT_MEDIA_BASE_URL,
                     user: str = DEFAULT_MEDIA_USER) -> DataFrame:
    """One row per usable manifest link, placeholders filled."""
    return media.read_media_links(read_table(spark, root, "media_manifests"), base_url, user)


def best_media(spark: SparkSession, root: str, base_url: str = DEFAULT_MEDIA_BASE_URL,
               user: str = DEFAULT_MEDIA_USER, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Best-size URL per manifest entry and type."""
    best = media.best_media(read_table(spark, root, "media_manifests"), base_url, user, profile)
    return best.dropDuplicates([*media.ENTRY_KEY, "type"])


def media_patched_catalog(catalog: DataFrame, manifests: DataFrame, now, base_url: str, user: str,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    patches = media.media_patches(media.best_media(manifests, base_url, user, profile), profile)
    return media.patch_catalog(catalog, patches, now, profile)


def ingest_media_feed(spark: SparkSession, root: str, base_url: str = DEFAULT_MEDIA_BASE_URL,
                      user: str = DEFAULT_MEDIA_USER, now: dt.datetime | None = None,
                      profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Apply the media manifests to the catalog and publish the patched catalog version."""
    patched = media_patched_catalog(read_table(spark, root, "product_store"),
                                    read_table(spark, root, "media_manifests"), _now(now), base_url, user, profile)
    store = TableStore(spark, new_run_dir(spark, "catalog"))
    published = store.publish("catalog", patched)
    return published.select("record_id", "front_url", "extra_url", "back_url", "changed")


def media_patch_report(spark: SparkSession, root: str, base_url: str = DEFAULT_MEDIA_BASE_URL,
                       user: str = DEFAULT_MEDIA_USER, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Audit of a media import: per manifest docid the URLs it brings and whether they change the catalog.

    Outcomes are ``changed``, ``unchanged`` (the catalog already holds those
    URLs) and ``no_product`` (no catalog row has that record id, so the
    import skips it). Nothing is published.
    """
    manifests = read_table(spark, root, "media_manifests")
    patches = media.media_patches(media.best_media(manifests, base_url, user, profile), profile)
    return media.patch_outcomes(read_table(spark, root, "product_store"), patches, profile)


def ingest_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Store images under EAN-sharded paths (later members win), partitioned by shard; report non-images."""
    files = read_table(spark, root, "image_files")
    store = TableStore(spark, new_run_dir(spark, "images"))
    store.write_side("not_images", images.non_image_members(files))
    published = store.publish("image_files", images.ingest_image_files(files), partition_by=["shard"])
    return published.select("path", "ean", "archive", "member", "size_bytes")


def find_orphan_media(spark: SparkSession, root: str) -> DataFrame:
    """Stored image files whose EAN no listing carries."""
    return images.find_orphan_media(stored_image_paths(spark, root), read_table(spark, root, "listings"))


def resolve_images(spark: SparkSession, root: str, base_url: str | None = None,
                   profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Cover and second image URL per catalog product."""
    catalog = read_table(spark, root, "product_store")
    return enrich.resolve_images(catalog, stored_image_paths(spark, root), base_url, profile).select(
        "record_id", "cover_url", "second_url")


def compact_annotations(spark: SparkSession, root: str) -> DataFrame:
    """One description per EAN from the legacy annotation log."""
    return merge.compact_annotations(read_table(spark, root, "annotation_log"))


def render_content(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """HTML listing body per catalog product, with its cover and second image URL."""
    catalog = read_table(spark, root, "product_store")
    with_text = enrich.attach_descriptions(catalog, stored_descriptions(spark, root))
    with_images = enrich.resolve_images(with_text, stored_image_paths(spark, root), None, profile)
    return render.render_content(with_images, profile).select("record_id", "content", "cover_url", "second_url")


def load_description_csv(spark: SparkSession, store: TableStore, path: str, replace: bool = False) -> DataFrame:
    """Load CSV files of legacy descriptions (ean, text, language) into the stored ones; returns the new table.

    An EAN that is there already, stored or loaded earlier, is refused and
    reported in ``descriptions_rejects``. ``replace`` empties the table first.
    ``loaded`` tells the rows that came from the files.
    """
    held = None if replace else store.read("descriptions")
    schema = spark.createDataFrame([], "ean string, text string, language string").schema
    table = csv_tables.load_table(spark, store, "descriptions", path, schema, "ean", truncate=replace)
    if held is None:
        return table.withColumn("loaded", F.lit(True))
    known = held.select("ean", F.lit(False).alias("loaded"))
    return table.join(known, "ean", "left").select("ean", "text", "language", F.coalesce("loaded", F.lit(True)).alias("loaded"))
