"""Per-product catalog jobs: classes, rules, categories, labels, text and reports.

All of them are narrow projections over ``product_store`` (no shuffle) except
the reports, which aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_year_label
from ..functions.text import sanitize, truncate_bytes
from ..operators import enrich, render, reports, rules
from ..profile import BLOCKLIST, DEFAULT_PROFILE, FORM_CATEGORIES, Profile
from ..sources.tables import read_table


def _sql_list(values) -> str:
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)


def _blocklist_case() -> str:
    arms = []
    for field in rules.BLOCKLIST_FIELDS:
        terms = BLOCKLIST.get(field, ())
        if terms:
            hits = " OR ".join(f"contains({field}, '{t}')" for t in terms)
            arms.append(f"WHEN coalesce({hits}, false) THEN '{field}'")
    return "CASE " + " ".join(arms) + " END"


HIT_FIELD_SQL = _blocklist_case()
CATEGORY_FORMS_SQL = _sql_list(FORM_CATEGORIES.keys())

# Reference SQL (DuckDB) for the digital, audiobook and print-on-demand flags.
CLASSIFY_PRODUCTS_SQL = """
SELECT record_id,
       coalesce(form IN ('AC', 'DB', 'DA', 'AI', 'VI', 'VO', 'ZE', '00'), false) AS digital,
       coalesce(form IN ('AC', 'DB', 'DA', 'AI') AND subject BETWEEN 5100 AND 5899, false) AS audiobook,
       coalesce(availability = 23, false) AS print_on_demand
FROM product_store
"""

# Reference SQL (DuckDB) for blocklisted products and the first field that hits.
FLAG_BLOCKLISTED_SQL = f"""
SELECT record_id, ({HIT_FIELD_SQL}) IS NOT NULL AS blocklisted, {HIT_FIELD_SQL} AS hit_field
FROM product_store
"""

# Reference SQL (DuckDB) for the failed listing rules per product.
CHECK_RULES_SQL = f"""
WITH r AS (
  SELECT record_id,
         coalesce(subject = 0 AND NOT coalesce(form IN ({CATEGORY_FORMS_SQL}), false), false) AS c,
         ({HIT_FIELD_SQL}) IS NOT NULL AS b
  FROM product_store
)
SELECT record_id,
       CASE WHEN c AND b THEN ['HasCategory', 'NotOnBlacklist'] WHEN c THEN ['HasCategory']
            WHEN b THEN ['NotOnBlacklist'] ELSE CAST([] AS VARCHAR[]) END AS failed,
       NOT (c OR b) AS passes
FROM r
"""

# Reference SQL (DuckDB) for how many products pass and fail each listing rule.
RULE_FAILURE_COUNTS_SQL = f"""
WITH r AS (
  SELECT coalesce(subject = 0 AND NOT coalesce(form IN ({CATEGORY_FORMS_SQL}), false), false) AS c,
         ({HIT_FIELD_SQL}) IS NOT NULL AS b
  FROM product_store
)
SELECT 'passed' AS rule, CAST(count(*) FILTER (WHERE NOT c AND NOT b) AS BIGINT) AS products FROM r
UNION ALL
SELECT 'HasCategory', CAST(count(*) AS BIGINT) FROM r WHERE c HAVING count(*) > 0
UNION ALL
SELECT 'NotOnBlacklist', CAST(count(*) AS BIGINT) FROM r WHERE b HAVING count(*) > 0
"""

# Reference SQL (DuckDB) for marketplace categories per product.
ASSIGN_CATEGORIES_SQL = """
WITH p AS (
  SELECT s.record_id, s.form,
         g.category_id AS gc,
         coalesce(s.form IN ('AC', 'DB', 'DA', 'AI') AND s.subject BETWEEN 5100 AND 5899, false) AS audio,
         CASE s.form WHEN 'BA' THEN 56 WHEN 'BB' THEN 56 WHEN 'BC' THEN 56 WHEN 'BG' THEN 56 WHEN 'BH' THEN 56
                     WHEN 'BI' THEN 56 WHEN 'BP' THEN 56 WHEN 'BZ' THEN 56 WHEN 'AC' THEN 27 WHEN 'DB' THEN 27
                     WHEN 'DA' THEN 27 WHEN 'AI' THEN 28 WHEN 'VI' THEN 24 WHEN 'VO' THEN 25 WHEN 'ZE' THEN 85
                     WHEN 'DG' THEN 116 WHEN 'PC' THEN 1654 WHEN '00' THEN 1122 WHEN 'ZZ' THEN 1122 END AS fc
  FROM product_store s
  LEFT JOIN product_groups g
    ON g.group_id = CASE WHEN s.subject >= 10 THEN TRY_CAST(substr(CAST(s.subject AS VARCHAR), 2) AS BIGINT) END
), h AS (
  SELECT *, CASE WHEN gc IS NOT NULL AND audio THEN [gc, 117] WHEN gc IS NOT NULL THEN [gc]
                 WHEN audio THEN [117] ELSE CAST([] AS INTEGER[]) END AS head
  FROM p
), c AS (
  SELECT record_id, CASE WHEN len(head) <= 1 AND fc IS NOT NULL THEN list_append(head, fc) ELSE head END AS cats
  FROM h
)
SELECT record_id, cats AS categories, array_to_string(cats, ',') AS categories_text FROM c
"""

# Reference SQL (DuckDB) for German form and language labels.
DECODE_LABELS_SQL = """
SELECT record_id,
       coalesce(CASE form WHEN 'BA' THEN 'Buch' WHEN 'BB' THEN 'Gebundenes Buch' WHEN 'BC' THEN 'Taschenbuch'
                WHEN 'BG' THEN 'Ledergebundenes Buch' WHEN 'BH' THEN 'Gebundenes Buch'
                WHEN 'BI' THEN 'Gebundenes Buch' WHEN 'BP' THEN 'Buch' WHEN 'BZ' THEN 'Buch'
                WHEN 'AC' THEN 'Audio CD' WHEN 'DA' THEN 'MP3 CD' WHEN 'AI' THEN 'Audio DVD'
                WHEN 'VI' THEN 'Video DVD' WHEN 'VO' THEN 'Blue Ray' WHEN 'ZE' THEN 'Spiel'
                WHEN 'DG' THEN 'eBook' WHEN 'PC' THEN 'Kalender' END, '') AS form_label,
       coalesce(CASE language WHEN 'ger' THEN 'Deutsch' WHEN 'eng' THEN 'Englisch' WHEN 'fre' THEN 'Französisch'
                WHEN 'spa' THEN 'Spanisch' WHEN 'ita' THEN 'Italienisch' WHEN 'fin' THEN 'Finnisch'
                WHEN 'tur' THEN 'Türkisch' WHEN 'dan' THEN 'Dänisch' END, '') AS language_label
FROM product_store
"""

# Reference SQL (DuckDB) for German month-and-year publication labels.
FORMAT_PUBLICATION_DATES_SQL = """
WITH d AS (
  SELECT record_id, publication_date AS p,
         CASE WHEN regexp_full_match(publication_date, '[0-9]{6}')
                   AND CAST(substr(publication_date, 5, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(substr(publication_date, 5, 2) AS INTEGER)
              WHEN regexp_full_match(publication_date, '[0-9]{8}')
              THEN month(try_strptime(publication_date, '%Y%m%d')) END AS m
  FROM product_store
)
SELECT record_id,
       CASE WHEN m IS NULL THEN ''
            ELSE ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September',
                  'Oktober', 'November', 'Dezember'][m] || ' ' || substr(p, 1, 4) END AS publication_label
FROM d
"""

# Reference SQL (DuckDB) for export-safe text fields.
SANITIZE_TEXT_SQL = """
SELECT record_id,
       replace(replace(replace(replace(title, '"', '´'), ';', ''), '<', ''), '>', '') AS title,
       replace(replace(replace(replace(author, '"', '´'), ';', ''), '<', ''), '>', '') AS author,
       replace(replace(replace(replace(publisher, '"', '´'), ';', ''), '<', ''), '>', '') AS publisher,
       replace(replace(replace(replace(blurb, '"', '´'), ';', ''), '<', ''), '>', '') AS blurb
FROM product_store
"""

# Reference SQL (DuckDB) for products per availability status.
AVAILABILITY_HISTOGRAM_SQL = """
SELECT availability, count(*) AS products FROM product_store GROUP BY availability
"""

# Reference SQL (DuckDB) for products per availability code.
AVAILABILITY_CODE_HISTOGRAM_SQL = """
SELECT availability_code, count(*) AS products FROM product_store GROUP BY availability_code
"""

# Reference SQL (DuckDB) for EANs carried by more than one record.
SHARED_EAN_REPORT_SQL = """
SELECT ean, count(*) AS records, list_sort(list(record_id)) AS record_ids
FROM product_store GROUP BY ean HAVING count(*) > 1
"""

# Reference SQL (DuckDB) for listings without a catalog product.
UNMATCHED_LISTINGS_SQL = """
SELECT l.custom_seller_identifier, l.action, coalesce(l.action <> 'delete', false) AS live
FROM listings l WHERE NOT EXISTS (SELECT 1 FROM product_store p WHERE p.record_id = l.custom_seller_identifier)
"""

# Reference SQL (DuckDB) for the dashboard counts.
CATALOG_STATS_SQL = """
SELECT (SELECT count(*) FROM product_store) AS catalog_rows,
       (SELECT count(*) FROM listings) AS listing_rows,
       (SELECT count(*) FROM annotation_log) AS annotation_rows,
       (SELECT count(*) FROM download_ledger) AS ledger_rows,
       (SELECT path FROM download_ledger ORDER BY created_at DESC, path DESC LIMIT 1) AS last_download_path,
       (SELECT created_at FROM download_ledger ORDER BY created_at DESC, path DESC LIMIT 1) AS last_download_at
"""

# Reference SQL (DuckDB) for quantity, cents, VAT and delivery time per product.
DERIVE_OFFER_TERMS_SQL = """
SELECT record_id, stock AS quantity, CAST(trunc(price * 100) AS BIGINT) AS price_cents,
       CASE tax_code WHEN 'R' THEN 7 WHEN 'S' THEN 19 ELSE 0 END AS vat,
       CASE WHEN order_days <= 4 THEN '1-4' WHEN order_days <= 10 THEN '5-10'
            ELSE CAST(order_days + 1 AS VARCHAR) END AS transport_time
FROM product_store
"""


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_store")


def classify_products(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Digital, audiobook and print-on-demand flags per product."""
    return rules.classify_products(_catalog(spark, root), profile).select(
        "record_id", "digital", "audiobook", "print_on_demand")


def flag_blocklisted(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Products holding a blocked term, with the first field that holds one."""
    return rules.flag_blocklisted(_catalog(spark, root), profile).select("record_id", "blocklisted", "hit_field")


def check_rules(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Failed listing rules per product, in rule order."""
    return rules.check_rules(_catalog(spark, root), profile).select("record_id", "failed", "passes")


def rule_failure_counts(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Products passing all listing rules and products failing each rule."""
    return rules.rule_failure_counts(_catalog(spark, root), profile)


def assign_categories(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Marketplace category ids per product."""
    out = enrich.assign_categories(_catalog(spark, root), read_table(spark, root, "product_groups"), profile)
    return out.select("record_id", "categories", "categories_text")


def decode_labels(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """German form and language labels per product."""
    return rules.decode_labels(_catalog(spark, root), profile).select("record_id", "form_label", "language_label")


def format_publication_dates(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """German month and year of each publication date, ``''`` when it has no month."""
    return _catalog(spark, root).select(
        "record_id", month_year_label(F.col("publication_date"), profile.month_names).alias("publication_label"))


def sanitize_text(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Title, author, publisher and blurb made safe for the semicolon-separated file."""
    return _catalog(spark, root).select(
        "record_id", *[sanitize(F.col(c), profile.forbidden_characters).alias(c)
                       for c in ("title", "author", "publisher", "blurb")])


def truncate_text(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """Titles shortened to ``n`` bytes at a word boundary; ``cut`` marks the shortened ones."""
    n = max(n, 3)
    return _catalog(spark, root).select(
        "record_id", truncate_bytes(F.col("title"), n).alias("title"),
        F.coalesce(F.octet_length("title") >= n, F.lit(False)).alias("cut"))


def render_titles(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Marketplace listing title per product."""
    return render.render_titles(_catalog(spark, root), profile).select("record_id", "listing_title")


def derive_offer_terms(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, price in cents, VAT rate and delivery time per product."""
    return render.derive_offer_terms(_catalog(spark, root)).select(
        "record_id", "quantity", "price_cents", "vat", "transport_time")


def availability_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Products per availability status."""
    return reports.value_histogram(_catalog(spark, root), "availability")


def availability_code_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Products per availability code."""
    return reports.value_histogram(_catalog(spark, root), "availability_code")


def shared_ean_report(spark: SparkSession, root: str) -> DataFrame:
    """EANs that more than one catalog record carries."""
    return reports.shared_ean_report(_catalog(spark, root))


def unmatched_listings(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace listings with no catalog product behind them."""
    return reports.unmatched_listings(read_table(spark, root, "listings"), _catalog(spark, root))


def catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard counts of the stored tables and the last download."""
    return reports.catalog_stats(_catalog(spark, root), read_table(spark, root, "listings"),
                                 read_table(spark, root, "annotation_log"),
                                 read_table(spark, root, "download_ledger"))
