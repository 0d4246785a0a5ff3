"""Jobs that decide what the next export changes on the marketplace.

Each job takes a session and the folder holding the stored tables and
returns a DataFrame. ``since`` defaults to the export watermark read from
``export_runs`` (one scalar), so the change filter is pushed to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delta, render, rules
from ..profile import DEFAULT_PROFILE, Profile
from ..sources.tables import read_table
from .catalog_jobs import CHECK_RULES_SQL

ELIGIBLE_FORMS_SQL = "'BA','BB','BC','BG','BH','BI','BP','BZ','AC','DA','AI','VI','VO','ZE','DG','PC'"

# Reference SQL (DuckDB) for the staged actions with offer terms of the next export.
EXPORT_DELTA_ACTIONS_SQL = f"""
WITH w AS (
  SELECT coalesce(max(created_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS since
  FROM export_runs WHERE number_of_products IS NOT NULL
), c AS (
  SELECT p.*, coalesce(availability IN (20, 21, 23) AND form IN ({ELIGIBLE_FORMS_SQL})
         AND notification_type IN ('03', '05') AND audience IS NOT NULL AND audience NOT IN (16, 17, 18)
         AND price BETWEEN 0.99 AND 10000.00, false) AS elig
  FROM product_store p, w WHERE p.updated_at > w.since
), j AS (
  SELECT c.*, coalesce(l.action <> 'delete', false) AS live
  FROM c LEFT JOIN listings l ON l.custom_seller_identifier = c.record_id
)
SELECT record_id AS custom_seller_identifier, ean AS gtin,
       CASE WHEN notification_type = '05' OR NOT elig THEN 'delete' WHEN live THEN '' ELSE 'create' END AS action,
       stock AS quantity, CAST(trunc(price * 100) AS BIGINT) AS price_cents,
       CASE tax_code WHEN 'R' THEN 7 WHEN 'S' THEN 19 ELSE 0 END AS vat,
       CASE WHEN order_days <= 4 THEN '1-4' WHEN order_days <= 10 THEN '5-10'
            ELSE CAST(order_days + 1 AS VARCHAR) END AS transport_time
FROM j WHERE elig OR live
"""

# Reference SQL (DuckDB) for staging changed products since the watermark.
SELECT_DELTA_SQL = f"""
WITH w AS (
  SELECT coalesce(max(created_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS since
  FROM export_runs WHERE number_of_products IS NOT NULL
), c AS (
  SELECT p.*, coalesce(availability IN (20, 21, 23) AND form IN ({ELIGIBLE_FORMS_SQL})
         AND notification_type IN ('03', '05') AND audience IS NOT NULL AND audience NOT IN (16, 17, 18)
         AND price BETWEEN 0.99 AND 10000.00, false) AS elig
  FROM product_store p, w WHERE p.updated_at > w.since
), j AS (
  SELECT c.*, l.custom_seller_identifier IS NOT NULL AS listed, coalesce(l.action <> 'delete', false) AS live
  FROM c LEFT JOIN listings l ON l.custom_seller_identifier = c.record_id
)
SELECT record_id, ean,
       CASE WHEN elig AND NOT listed THEN 'create' WHEN elig THEN 'update' ELSE 'delete' END AS staged_action
FROM j WHERE elig OR live
"""

# Reference SQL (DuckDB) for the final action of each staged product.
RESOLVE_ACTIONS_SQL = f"""
WITH w AS (
  SELECT coalesce(max(created_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS since
  FROM export_runs WHERE number_of_products IS NOT NULL
), c AS (
  SELECT p.*, coalesce(availability IN (20, 21, 23) AND form IN ({ELIGIBLE_FORMS_SQL})
         AND notification_type IN ('03', '05') AND audience IS NOT NULL AND audience NOT IN (16, 17, 18)
         AND price BETWEEN 0.99 AND 10000.00, false) AS elig
  FROM product_store p, w WHERE p.updated_at > w.since
), j AS (
  SELECT c.*, coalesce(l.action <> 'delete', false) AS live
  FROM c LEFT JOIN listings l ON l.custom_seller_identifier = c.record_id
)
SELECT record_id,
       CASE WHEN notification_type = '05' OR NOT elig THEN 'delete' WHEN live THEN '' ELSE 'create' END AS action
FROM j WHERE elig OR live
"""

# Reference SQL (DuckDB) for products that may be offered on the marketplace.
FILTER_ELIGIBLE_SQL = f"""
SELECT record_id, ean FROM product_store
WHERE availability IN (20, 21, 23) AND form IN ({ELIGIBLE_FORMS_SQL})
  AND notification_type IN ('03', '05') AND audience IS NOT NULL AND audience NOT IN (16, 17, 18)
  AND price BETWEEN 0.99 AND 10000.00
"""

# Reference SQL (DuckDB) for products changed after the export watermark.
CHANGED_SINCE_SQL = """
SELECT record_id, updated_at FROM product_store
WHERE updated_at > (SELECT coalesce(max(created_at), TIMESTAMPTZ '1970-01-01 00:00:00+00')
                    FROM export_runs WHERE number_of_products IS NOT NULL)
"""

# Reference SQL (DuckDB) for the export watermark.
EXPORT_WATERMARK_SQL = """
WITH r AS (
  SELECT created_at, id FROM export_runs WHERE number_of_products IS NOT NULL
  ORDER BY created_at DESC, id DESC LIMIT 1
)
SELECT coalesce((SELECT created_at FROM r), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS since,
       (SELECT id FROM r) AS run_id
"""

# Reference SQL (DuckDB) for the status and duration of every export run.
EXPORT_RUN_REPORT_SQL = """
SELECT id,
       CASE WHEN finished_at IS NULL THEN 'in progress' WHEN number_of_products = 0 THEN 'empty'
            WHEN number_of_products IS NULL THEN 'failed' ELSE 'complete' END AS status,
       number_of_products, export_file,
       CASE WHEN finished_at IS NOT NULL AND number_of_products IS NOT NULL AND number_of_products <> 0
            THEN CAST(trunc(epoch(finished_at) - epoch(created_at)) AS BIGINT) END AS duration_seconds
FROM export_runs
"""

# Reference SQL (DuckDB) for the short preview page of the next export.
EXPORT_PREVIEW_SQL = f"""
WITH w AS (
  SELECT coalesce(max(created_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS since
  FROM export_runs WHERE number_of_products IS NOT NULL
), c AS (
  SELECT p.*, coalesce(availability IN (20, 21, 23) AND form IN ({ELIGIBLE_FORMS_SQL})
         AND notification_type IN ('03', '05') AND audience IS NOT NULL AND audience NOT IN (16, 17, 18)
         AND price BETWEEN 0.99 AND 10000.00, false) AS elig
  FROM product_store p, w WHERE p.updated_at > w.since
), j AS (
  SELECT c.record_id FROM c LEFT JOIN listings l ON l.custom_seller_identifier = c.record_id
  WHERE elig OR coalesce(l.action <> 'delete', false)
)
SELECT record_id, CAST(row_number() OVER (ORDER BY record_id) AS INTEGER) AS rank
FROM j ORDER BY record_id LIMIT 5
"""


# Reference SQL (DuckDB) for staged products the next export skips because they fail a listing rule.
EXPORT_REJECTS_SQL = f"""
WITH staged AS ({RESOLVE_ACTIONS_SQL}),
checked AS ({CHECK_RULES_SQL})
SELECT s.record_id, s.action, coalesce(l.action <> 'delete', false) AS live, c.failed
FROM staged s
JOIN checked c ON c.record_id = s.record_id
LEFT JOIN listings l ON l.custom_seller_identifier = s.record_id
WHERE NOT c.passes
"""

def _since(spark: SparkSession, root: str, since) -> dt.datetime:
    if since is not None:
        return since
    return delta.watermark_value(read_table(spark, root, "export_runs"))


def staged_products(spark: SparkSession, root: str, since=None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Changed catalog rows staged against the listings, with the final ``action``."""
    catalog = read_table(spark, root, "product_store")
    listings = read_table(spark, root, "listings")
    staged = delta.select_delta(catalog, listings, _since(spark, root, since), profile)
    return delta.resolve_actions(staged, profile)


def export_delta_actions(spark: SparkSession, root: str, since=None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """What the next export creates, updates or deletes, with its offer terms."""
    staged = staged_products(spark, root, since, profile)
    return render.derive_offer_terms(staged).select(
        F.col("record_id").alias("custom_seller_identifier"), F.col("ean").alias("gtin"), "action",
        "quantity", "price_cents", "vat", "transport_time")


def export_rejects(spark: SparkSession, root: str, since=None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Staged products that the next export skips because they fail a listing rule.

    Such a product is neither sent nor withdrawn: a live listing (``live``)
    stays on the marketplace unchanged even when the staged action is a
    delete. ``failed`` names the rules in rule order.
    """
    checked = rules.check_rules(staged_products(spark, root, since, profile), profile)
    return checked.filter(~F.col("passes")).select("record_id", "action", "live", "failed")

def select_delta(spark: SparkSession, root: str, since=None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Changed products staged as create, update or delete (``since`` defaults to the watermark)."""
    return staged_products(spark, root, since, profile).select("record_id", "ean", "staged_action")


def resolve_actions(spark: SparkSession, root: str, since=None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Final marketplace action per staged product."""
    return staged_products(spark, root, since, profile).select("record_id", "action")


def filter_eligible(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Catalog products that may be offered under the profile's rules."""
    return rules.filter_eligible(read_table(spark, root, "product_store"), profile).select("record_id", "ean")


def changed_since(spark: SparkSession, root: str, since=None) -> DataFrame:
    """Catalog products updated strictly after ``since`` (default: the export watermark)."""
    catalog = read_table(spark, root, "product_store")
    return delta.changed_since(catalog, _since(spark, root, since)).select("record_id", "updated_at")


def export_watermark(spark: SparkSession, root: str) -> DataFrame:
    """The time from which the next export looks for changes, and the run it comes from."""
    return delta.export_watermark(read_table(spark, root, "export_runs"))


def export_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Status and duration of every export run."""
    from ..operators.reports import export_run_report as report
    return report(read_table(spark, root, "export_runs"))


def export_preview(spark: SparkSession, root: str, since=None, skip: int = 0, limit: int = 5,
                   profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """A short page of the products the next export would stage, ordered by record id."""
    staged = staged_products(spark, root, since, profile)
    return delta.export_preview(staged, skip, limit)
