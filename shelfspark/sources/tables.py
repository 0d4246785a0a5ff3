"""Named catalogue tables stored as Parquet under one root folder.

``read_table(spark, root, "product_store")`` reads ``<root>/product_store.parquet``.
Parquet keeps column pruning and filter pushdown available to every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Stored tables and their roles.
TABLES = {
    "onix_products": "parsed feed rows, one per <product> element",
    "product_store": "the catalog: newest known version per record id",
    "listings": "what the marketplace holds, tombstones included",
    "description_pages": "raw HTML description documents",
    "media_manifests": "media manifest entries with their links",
    "image_files": "members of image archives",
    "landing_files": "archives in the landing directory",
    "download_ledger": "processing ledger per archive path",
    "annotation_log": "legacy typed annotations",
    "id_requests": "lines of re-export id lists",
    "product_groups": "subject group to marketplace category",
    "export_runs": "export run log",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(root, name))
