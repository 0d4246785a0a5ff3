"""Dashboard and data-quality reports over the stored tables.

All are aggregations with map-side partial aggregation, so even a group that
holds most rows (availability 23 holds about two thirds of the catalog) is
reduced inside each map task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_run_report(runs: DataFrame) -> DataFrame:
    """Status per run (in progress, empty, failed, complete) and whole-second duration of complete runs."""
    n = F.col("number_of_products")
    status = (F.when(F.col("finished_at").isNull(), F.lit("in progress"))
              .when(n == 0, F.lit("empty"))
              .when(n.isNull(), F.lit("failed"))
              .otherwise(F.lit("complete")))
    seconds = F.timestamp_diff("SECOND", F.col("created_at"), F.col("finished_at")).cast("bigint")
    return (runs.withColumn("status", status)
            .select("id", "status", "number_of_products", "export_file",
                    F.when(F.col("status") == "complete", seconds).alias("duration_seconds")))


def value_histogram(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct value of ``col``, NULL forming its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("products"))


def shared_ean_report(catalog: DataFrame) -> DataFrame:
    """EANs held by two or more records, with the sorted record ids.

    Record ids are gathered only for EANs that a first count shows to be
    shared; the count is partially aggregated, and the gathering shuffles
    just the rows of shared EANs.
    """
    counts = (catalog.groupBy("ean").agg(F.count(F.lit(1)).alias("records"))
              .filter(F.col("records") > 1))
    shared = catalog.select("ean", "record_id").join(counts, "ean", "left_semi")
    ids = shared.groupBy("ean").agg(F.array_sort(F.collect_list("record_id")).alias("record_ids"))
    return ids.join(counts, "ean").select("ean", "records", "record_ids")


def unmatched_listings(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listings whose id is no catalog record id, with ``live`` (not a delete tombstone)."""
    keys = catalog.select(F.col("record_id").alias("custom_seller_identifier"))
    return (listings.join(keys, "custom_seller_identifier", "left_anti")
            .select("custom_seller_identifier", "action",
                    F.coalesce(F.col("action") != "delete", F.lit(False)).alias("live")))


def catalog_stats(catalog: DataFrame, listings: DataFrame, annotations: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row of table counts and the newest download (greatest created_at, ties by path).

    The four tables are narrowed to a tag (plus the ledger's path and time),
    unioned and reduced by one global aggregate with partial sums.
    """
    none_path = F.lit(None).cast("string")
    none_time = F.lit(None).cast("timestamp")
    tagged = (catalog.select(F.lit(0).alias("t"), none_path.alias("path"), none_time.alias("created_at"))
              .unionByName(listings.select(F.lit(1).alias("t"), none_path.alias("path"),
                                           none_time.alias("created_at")))
              .unionByName(annotations.select(F.lit(2).alias("t"), none_path.alias("path"),
                                              none_time.alias("created_at")))
              .unionByName(ledger.select(F.lit(3).alias("t"), "path", "created_at")))

    def count_tag(tag: int, name: str):
        return F.count(F.when(F.col("t") == tag, 1)).cast("bigint").alias(name)

    last = F.max(F.when(F.col("t") == 3, F.struct("created_at", "path"))).alias("last")
    return (tagged.agg(count_tag(0, "catalog_rows"), count_tag(1, "listing_rows"),
                       count_tag(2, "annotation_rows"), count_tag(3, "ledger_rows"), last)
            .select("catalog_rows", "listing_rows", "annotation_rows", "ledger_rows",
                    F.col("last.path").alias("last_download_path"),
                    F.col("last.created_at").alias("last_download_at")))
