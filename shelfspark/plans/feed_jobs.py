"""Catalog feed jobs: reading parsed ONIX rows, normalizing, validating and merging.

Per-row jobs return one row per distinct feed row (``feed_file``,
``position``). Rows sharing that key are copies of one delivered file, and
every output column is a deterministic function of the row, so the copies
project to equal rows and ``distinct`` collapses them after the projection:
only the output columns are shuffled, as a hash aggregate that Spark skips
map-side when little collapses. (A keyed ``dropDuplicates`` would plan a
sort-based aggregate over the wide string columns.) Merge jobs keep repeats,
because each delivery is a step of the fold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import merge, normalize, prices, rules
from ..operators.normalize import CATALOG_COLUMNS
from ..profile import DEFAULT_PROFILE, Profile
from ..session import new_run_dir
from ..sources.tables import read_table
from ..state import TableStore

ROW_KEY = ["feed_file", "position"]

# Reference SQL (DuckDB) for each feed row's distinctive title.
SELECT_TITLES_SQL = """
SELECT DISTINCT feed_file, position, a001 AS record_id,
       list_filter(title, lambda x: x.b202 = '01')[1].b203 AS title
FROM onix_products
"""

# Reference SQL (DuckDB) for each feed row's own identifier by type priority, ISBN-10s converted.
RESOLVE_IDENTIFIERS_SQL = """
WITH c AS (
  SELECT DISTINCT feed_file, position, a001 AS record_id,
         coalesce(list_filter(productidentifier, lambda x: x.b221 = '15')[1],
                  list_filter(productidentifier, lambda x: x.b221 = '03')[1],
                  list_filter(productidentifier, lambda x: x.b221 = '02')[1]) AS pid
  FROM onix_products
), d AS (
  SELECT *, pid.b244 AS v, '978' || substr(pid.b244, 1, 9) AS t FROM c
)
SELECT feed_file, position, record_id,
       CASE WHEN pid.b221 = '02' AND length(v) = 10 AND regexp_matches(v, '^[0-9]{9}')
            THEN t || CAST((10 - (
                 CAST(substr(t, 1, 1) AS INT) + 3 * CAST(substr(t, 2, 1) AS INT) + CAST(substr(t, 3, 1) AS INT)
               + 3 * CAST(substr(t, 4, 1) AS INT) + CAST(substr(t, 5, 1) AS INT) + 3 * CAST(substr(t, 6, 1) AS INT)
               + CAST(substr(t, 7, 1) AS INT) + 3 * CAST(substr(t, 8, 1) AS INT) + CAST(substr(t, 9, 1) AS INT)
               + 3 * CAST(substr(t, 10, 1) AS INT) + CAST(substr(t, 11, 1) AS INT)
               + 3 * CAST(substr(t, 12, 1) AS INT)) % 10) % 10 AS VARCHAR)
            ELSE v END AS ean,
       pid.b221 AS ean_type
FROM d
"""

# Reference SQL (DuckDB) for required-field validation of feed rows.
VALIDATE_PRODUCTS_SQL = """
WITH r AS (
  SELECT DISTINCT feed_file, position, a001 AS record_id,
         CASE WHEN len(list_filter(productidentifier, lambda x: x.b221 IN ('15', '03', '02'))) = 0
                   OR productidentifier IS NULL THEN 'identifier'
              WHEN a001 IS NULL THEN 'record_id'
              WHEN len(list_filter(title, lambda x: x.b202 = '01')) = 0 OR title IS NULL THEN 'title'
              WHEN b012 IS NULL THEN 'form' END AS reason
  FROM onix_products
)
SELECT feed_file, position, record_id, reason IS NULL AS valid, reason FROM r
"""

# Reference SQL (DuckDB) for weight, width and thickness per feed row.
PIVOT_MEASURES_SQL = """
WITH m AS (
  SELECT DISTINCT feed_file, position, a001 AS record_id,
         list_filter(measure, lambda x: x.c093 = '08')[1].c094 AS w,
         list_filter(measure, lambda x: x.c093 = '02')[1].c094 AS d,
         list_filter(measure, lambda x: x.c093 = '03')[1].c094 AS t
  FROM onix_products
)
SELECT feed_file, position, record_id,
       coalesce(TRY_CAST(nullif(regexp_extract(w, '^[ \\t\\n\\r\\x0B\\f]*([+-]?[0-9]+)', 1), '') AS INTEGER), 0) AS weight,
       coalesce(TRY_CAST(nullif(regexp_extract(d, '^[ \\t\\n\\r\\x0B\\f]*([+-]?[0-9]+)', 1), '') AS INTEGER), 0) AS width,
       coalesce(TRY_CAST(nullif(regexp_extract(t, '^[ \\t\\n\\r\\x0B\\f]*([+-]?[0-9]+)', 1), '') AS INTEGER), 0) AS thickness
FROM m
"""



def _leading_int_sql(expr: str, default: str = "0") -> str:
    """DuckDB expression for the leading integer of ``expr`` (``'312.5'`` gives 312), else ``default``."""
    return (f"coalesce(TRY_CAST(nullif(regexp_extract({expr}, '^[ \\t\\n\\r\\x0B\\f]*([+-]?[0-9]+)', 1), '') "
            f"AS INTEGER), {default})")


# Reference SQL (DuckDB) for every top-level ISBN-10 identifier and its EAN-13.
STANDARDIZE_ISBNS_SQL = """
WITH d AS (SELECT DISTINCT feed_file, position, productidentifier FROM onix_products),
e AS (SELECT feed_file, position, productidentifier,
             UNNEST(generate_series(0, len(productidentifier) - 1)) AS idx
      FROM d WHERE len(productidentifier) > 0),
f AS (SELECT feed_file, position, CAST(idx AS INTEGER) AS idx, productidentifier[idx + 1].b221 AS id_type,
             productidentifier[idx + 1].b244 AS isbn10 FROM e),
g AS (SELECT *, '978' || substr(isbn10, 1, 9) AS stem FROM f WHERE id_type = '02')
SELECT feed_file, position, idx, isbn10,
       CASE WHEN length(isbn10) = 10 AND regexp_matches(isbn10, '^[0-9]{9}')
            THEN stem || CAST((10 - list_sum(list_transform(generate_series(1, 12),
                   lambda k: CAST(substr(stem, k, 1) AS INTEGER) * CASE WHEN k % 2 = 1 THEN 1 ELSE 3 END)) % 10) % 10
                 AS VARCHAR)
            ELSE isbn10 END AS ean
FROM g
"""

# Reference SQL (DuckDB) for each feed row's first usable author.
SELECT_AUTHORS_SQL = """
WITH d AS (SELECT DISTINCT feed_file, position, a001, contributor FROM onix_products),
c AS (
  SELECT feed_file, position, a001,
         list_filter(list_transform(list_filter(contributor, lambda x: x.b035 = 'A01'),
           lambda x: CASE WHEN x.b036 IS NOT NULL THEN x.b036
                          WHEN x.b037 IS NOT NULL
                               AND octet_length(encode(array_to_string(list_reverse(string_split(x.b037, ', ')), ' ')))
                                   < 100
                          THEN array_to_string(list_reverse(string_split(x.b037, ', ')), ' ') END),
           lambda n: n IS NOT NULL) AS names
  FROM d
)
SELECT feed_file, position, a001 AS record_id, coalesce(names[1], '') AS author FROM c
"""

# Reference SQL (DuckDB) for each feed row's numeric scheme-26 subject.
SELECT_SUBJECTS_SQL = f"""
WITH d AS (SELECT DISTINCT feed_file, position, a001, mainsubject, subject FROM onix_products),
c AS (
  SELECT feed_file, position, a001,
         CASE WHEN list_filter(mainsubject, lambda x: x.b191 = '26')[1] IS NOT NULL
              THEN list_filter(mainsubject, lambda x: x.b191 = '26')[1].b069
              ELSE list_filter(subject, lambda x: x.b067 = '26')[1].b069 END AS code
  FROM d
),
s AS (SELECT *, CASE WHEN length(code) = 5 AND suffix(code, '0') THEN substr(code, 1, 4) ELSE code END AS short
      FROM c)
SELECT feed_file, position, a001 AS record_id, {_leading_int_sql('short')} AS subject FROM s
"""

# Reference SQL (DuckDB) for the current German euro price per feed row, as of today.
SELECT_CURRENT_PRICES_SQL = f"""
WITH d AS (SELECT DISTINCT feed_file, position, a001, supplydetail FROM onix_products),
p AS (SELECT feed_file, position, a001,
             flatten(list_transform(coalesce(supplydetail, []), lambda s: coalesce(s.price, []))) AS prices
      FROM d),
q AS (
  SELECT feed_file, position, a001,
         list_filter(list_transform(prices, lambda x, i: {{'dated': x.j161 IS NOT NULL, 'start': x.j161, 'neg': -i,
                       'amount': x.j151, 'type': x.j148, 'discount': x.j267, 'tax': x.j153, 'cur': x.j152,
                       'cty': x.b251, 'until': x.j162}}),
           lambda c: c.type IN ('04', '02') AND c.cur = 'EUR' AND c.cty = 'DE'
                     AND (c.start IS NULL OR c.start <= strftime(current_date, '%Y%m%d'))
                     AND (c."until" IS NULL OR c."until" >= strftime(current_date, '%Y%m%d'))) AS candidates
  FROM p
),
w AS (SELECT feed_file, position, a001, list_sort(candidates, 'DESC')[1] AS win FROM q)
SELECT feed_file, position, a001 AS record_id,
       coalesce(TRY_CAST(win.amount AS DECIMAL(12,4)), CAST(0 AS DECIMAL(12,4))) AS price,
       CASE WHEN win IS NULL THEN 0 ELSE {_leading_int_sql('win.type')} END AS price_type,
       CASE WHEN win IS NULL THEN 0 ELSE {_leading_int_sql('win.discount')} END AS discount,
       coalesce(win.tax, '') AS tax_code
FROM w
"""

# Reference SQL (DuckDB) for order time, stock, availability and supplier message per feed row.
EXTRACT_SUPPLY_SQL = f"""
WITH d AS (SELECT DISTINCT feed_file, position, a001, coalesce(supplydetail, []) AS sd, b394, ms FROM onix_products),
f AS (
  SELECT feed_file, position, a001, b394, ms,
         list_filter(sd, lambda x: x.j144 IS NOT NULL)[1].j144 AS order_time,
         list_filter(flatten(list_transform(sd, lambda x: coalesce(x.stock, []))),
                     lambda x: x.j350 IS NOT NULL)[1].j350 AS on_hand,
         list_filter(sd, lambda x: x.j396 IS NOT NULL)[1].j396 AS status,
         list_filter(sd, lambda x: x.j141 IS NOT NULL)[1].j141 AS code
  FROM d
)
SELECT feed_file, position, a001 AS record_id, {_leading_int_sql('order_time')} AS order_days,
       {_leading_int_sql('on_hand')} AS stock, {_leading_int_sql('status')} AS availability,
       code AS availability_code, b394 AS publishing_status,
       CASE WHEN ms[1].ms01 = '01' THEN {_leading_int_sql('ms[1].ms02', 'NULL')} END AS supplier_message
FROM f
"""

# Reference SQL (DuckDB) for the remaining descriptive fields per feed row.
EXTRACT_ATTRIBUTES_SQL = f"""
WITH d AS (SELECT DISTINCT feed_file, position, a001, a002, b012, b061, b003, audience, language, b059, m184,
                  publisher, mediafile, othertext FROM onix_products)
SELECT feed_file, position, a001 AS record_id, a002 AS notification_type, b012 AS form,
       {_leading_int_sql('b061')} AS pages, coalesce(b003, '') AS publication_date,
       {_leading_int_sql('audience[1].b206')} AS audience,
       coalesce(list_filter(language, lambda x: x.b253 = '01')[1].b252, b059, m184, 'ger') AS language,
       coalesce(list_filter(publisher, lambda x: x.b291 = '01')[1].b081, '') AS publisher,
       coalesce(list_filter(mediafile, lambda x: x.f114 IN ('04', '06'))[1].f117, '') AS cover_link,
       coalesce(list_filter(othertext, lambda x: x.d102 = '18')[1].d104, '') AS blurb
FROM d
"""

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "onix_products")


def _per_row(raw: DataFrame, cols: dict, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    parts = normalize.with_row_parts(raw, profile)
    return (parts.select("feed_file", "position", F.col("a001").alias("record_id"),
                         *[c.alias(n) for n, c in cols.items()])
            .distinct())


def resolve_identifiers(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each feed row's own identifier by type priority, ISBN-10s turned into EANs."""
    return _per_row(_feed(spark, root), normalize.identifier_columns(profile), profile)


def standardize_isbns(spark: SparkSession, root: str) -> DataFrame:
    """Every top-level ISBN-10 identifier with its EAN-13."""
    return (normalize.standardize_isbns(_feed(spark, root))
            .select("feed_file", "position", "idx", "isbn10", "ean")
            .distinct())


def select_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each feed row's distinctive title."""
    return _per_row(_feed(spark, root), {"title": F.col("_title")["b203"]})


def select_authors(spark: SparkSession, root: str) -> DataFrame:
    """Each feed row's first usable author."""
    return _per_row(_feed(spark, root), {"author": normalize.author_column()})


def select_subjects(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each feed row's numeric subject code."""
    return _per_row(_feed(spark, root), {"subject": normalize.subject_column(profile)})


def select_current_prices(spark: SparkSession, root: str, as_of: str | None = None,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The valid price with the latest start date per feed row, as of ``as_of`` (default: today in Berlin)."""
    as_of = as_of or normalize.berlin_today()
    raw = _feed(spark, root).withColumn("_price", normalize.current_price(as_of, profile))
    return _per_row(raw, normalize.price_columns(), profile)


def price_history(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each product's price over time, from every feed file delivered, as periods of equal price."""
    return prices.price_history(_feed(spark, root), profile)


def due_price_changes(spark: SparkSession, root: str, as_of: str = "20250101", profile: Profile = DEFAULT_PROFILE
                      ) -> DataFrame:
    """Products whose imported price is out of date on ``as_of``, because a dated price has begun or ended since."""
    return prices.due_price_changes(_feed(spark, root), as_of, profile)


def pivot_measures(spark: SparkSession, root: str) -> DataFrame:
    """Weight, width and thickness per feed row."""
    return _per_row(_feed(spark, root), normalize.measure_columns())


def extract_supply(spark: SparkSession, root: str) -> DataFrame:
    """Order time, stock, availability and supplier message per feed row."""
    return _per_row(_feed(spark, root), normalize.supply_columns())


def extract_attributes(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The remaining descriptive fields per feed row."""
    return _per_row(_feed(spark, root), normalize.attribute_columns(profile), profile)


def attach_feed_metadata(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Feed id and catalog version per feed row, from its file name and header."""
    meta = normalize.feed_metadata_columns(now or normalize.utc_now())
    return (_feed(spark, root).select("feed_file", "position", F.col("a001").alias("record_id"),
                                      *[c.alias(n) for n, c in meta.items()])
            .select("feed_file", "position", "record_id", "feed_id", "version", "header_missing")
            .distinct())


def normalize_products(spark: SparkSession, root: str, as_of: str | None = None, now: dt.datetime | None = None,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One flat, typed catalog row per distinct feed row, with its validation result."""
    rows = normalize.normalize_products(_feed(spark, root), as_of, now, profile)
    return rows.drop("archive", "created_at", "updated_at").distinct()


def validate_products(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Valid feed rows and rejects with the first failed required field; rejects go to a quarantine."""
    parts = normalize.with_row_parts(_feed(spark, root), profile)
    reason = normalize.rejection_reason()
    checked = (parts.select("feed_file", "position", F.col("a001").alias("record_id"),
                            reason.isNull().alias("valid"), reason.alias("reason"))
               .distinct())
    store = TableStore(spark, new_run_dir(spark, "feed-validation"))
    quarantine = parts.filter(reason.isNotNull()).withColumn("reason", reason).drop("_own_id", "_title")
    store.write_side("quarantine", quarantine.distinct())
    return checked


def _normalized_valid(raw: DataFrame, now: dt.datetime, as_of: str | None, profile: Profile) -> DataFrame:
    return normalize.normalize_products(raw, as_of, now, profile).filter(F.col("valid"))


def upsert_catalog(spark: SparkSession, root: str, now: dt.datetime | None = None, as_of: str | None = None,
                   profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Merge arriving feed rows into the stored catalog and publish the new catalog version.

    Returns per record id the winning version, feed id, the winning feed row
    (NULL when the stored row stays) and whether a feed row replaced it.
    """
    now = now or normalize.utc_now()
    stored = read_table(spark, root, "product_store")
    merged = merge.upsert_catalog(stored, _normalized_valid(_feed(spark, root), now, as_of, profile), now)
    store = TableStore(spark, new_run_dir(spark, "catalog"))
    published = store.publish("catalog", merged)
    return published.select("record_id", "version", "feed_id", "source_file", "source_position", "replaced")


def stale_feed_rows(spark: SparkSession, root: str, now: dt.datetime | None = None,
                    profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Feed rows the versioned merge ignores, with the version they lost to."""
    now = now or normalize.utc_now()
    counting = normalize.counting_rows(_feed(spark, root), now, profile)
    stored = read_table(spark, root, "product_store").select("record_id", "version")
    return merge.stale_feed_rows(stored, counting)


def deletion_notices(spark: SparkSession, root: str, now: dt.datetime | None = None,
                     profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Products whose newest counting feed row is a deletion notice, with their marketplace state."""
    now = now or normalize.utc_now()
    counting = normalize.counting_rows(_feed(spark, root), now, profile)
    return merge.deletion_notices(counting, read_table(spark, root, "listings"), profile.deletion_notification)


def feed_rule_report(spark: SparkSession, root: str, as_of: str | None = None, now: dt.datetime | None = None,
                     profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """How many freshly normalized, valid feed rows pass the listing rules and fail each rule."""
    rows = normalize_products(spark, root, as_of, now, profile).filter(F.col("valid"))
    return rules.rule_failure_counts(rows, profile)


def ingest_catalog_feed(spark: SparkSession, root: str, now: dt.datetime | None = None, as_of: str | None = None,
                        profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Normalize, validate and merge the arriving feed into the stored catalog; publish and return it.

    Rejected feed rows go to a quarantine with their reason.
    """
    now = now or normalize.utc_now()
    rows = normalize.normalize_products(_feed(spark, root), as_of, now, profile)
    store = TableStore(spark, new_run_dir(spark, "catalog"))
    store.write_side("quarantine", rows.filter(~F.col("valid")).distinct())
    merged = merge.upsert_catalog(read_table(spark, root, "product_store"), rows.filter(F.col("valid")), now)
    return store.publish("catalog", merged.select(*CATALOG_COLUMNS))


def initial_catalog_load(spark: SparkSession, root: str, archive: str | None = None, now: dt.datetime | None = None,
                         as_of: str | None = None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Fill an empty catalog from one full-catalogue delivery (all feed rows, or one ``archive``)."""
    now = now or normalize.utc_now()
    raw = _feed(spark, root)
    if archive is not None:
        raw = raw.filter(F.col("archive") == archive)
    rows = normalize.normalize_products(raw, as_of, now, profile)
    empty = rows.filter(F.lit(False)).select(*CATALOG_COLUMNS)
    merged = merge.upsert_catalog(empty, rows.filter(F.col("valid")), now)
    store = TableStore(spark, new_run_dir(spark, "catalog"))
    store.write_side("quarantine", rows.filter(~F.col("valid")).distinct())
    return store.publish("catalog", merged.select(*CATALOG_COLUMNS))

