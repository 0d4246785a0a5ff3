"""Versioned state tables on a shared filesystem.

Each write of a state table (catalog, listings, ledger, descriptions, export
runs) goes to a new version folder; the version becomes current only when a
row naming it is appended to the store's log. A job that fails half way
leaves an unpublished folder behind and the previous version stays current,
so a retried run is safe. Readers never see a partly written table.

A job that brings many small batches adds each one to the current version
instead of writing the whole table again. Readers get the merged rows, and
``merge`` writes them as one new version when the job is done.

The log is a folder of small JSON files written through Spark, so the store
works on any filesystem Spark can write (HDFS, S3, local in tests).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: ``added`` is set for rows added to a version and says how they merge with it.
LOG_SCHEMA = ("table string, path string, tag string, published_at timestamp, "
              "added struct<key: array<string>, latest_by: array<string>>")


class TableStore:
    """State tables under ``root``: ``<root>/<table>/<version>/`` plus ``<root>/_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _current(self, table: str) -> list[Row]:
        """Log rows of the current version of ``table``: the last whole one, if any, and what was added since."""
        log = self._log()
        if log is None:
            return []
        rows = sorted(log.filter(F.col("table") == table).collect(), key=lambda r: (r["published_at"], r["path"]))
        whole = [at for at, row in enumerate(rows) if row["added"] is None]
        return rows[whole[-1]:] if whole else rows

    def current_path(self, table: str) -> str | None:
        """Folder of the last whole version of ``table``, or None."""
        return next((row["path"] for row in self._current(table) if row["added"] is None), None)

    def tags(self, table: str) -> set[str]:
        """Tags of everything published in or added to ``table`` so far, to know replayed batches."""
        log = self._log()
        return set() if log is None else {row["tag"] for row in log.filter(F.col("table") == table).select("tag").collect()}

    def read(self, table: str) -> DataFrame | None:
        current = self._current(table)
        added = [row for row in current if row["added"] is not None]
        whole = [self.spark.read.parquet(row["path"]) for row in current if row["added"] is None]
        if not added:
            return whole[0] if whole else None
        rows = self.spark.read.parquet(*[row["path"] for row in added])
        rows = whole[0].unionByName(rows) if whole else rows
        key, latest_by = added[-1]["added"]
        if not key:
            return rows
        rest = [c for c in rows.columns if c not in (*key, *latest_by)]
        best = rows.groupBy(*key).agg(F.max(F.struct(*latest_by, *rest)).alias("w"))
        return best.select(*[F.col(c if c in key else f"w.{c}").alias(c) for c in rows.columns])

    def has_added(self, table: str) -> bool:
        """True when rows were added to ``table`` since its last whole version."""
        return any(row["added"] is not None for row in self._current(table))

    def add(self, table: str, df: DataFrame, tag: str, key: tuple[str, ...] = (), latest_by: tuple[str, ...] = ()) -> None:
        """Add rows to the current version of ``table`` without writing that again.

        Of the rows that share ``key``, readers get the one with the greatest ``latest_by``; without a key they get all.
        """
        path = f"{self.root}/{table}/v-{tag}"
        df.write.mode("overwrite").parquet(path)
        self._append_log([(table, path, tag, dt.datetime.now(dt.timezone.utc), (list(key), list(latest_by)))])

    def merge(self, table: str) -> DataFrame | None:
        """Write what was added to ``table`` and its last whole version as one new version; returns the table."""
        return self.publish(table, self.read(table)) if self.has_added(table) else self.read(table)

    def _append_log(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_log")

    def publish(self, table: str, df: DataFrame, tag: str | None = None, partition_by: list[str] | None = None
                ) -> DataFrame:
        """Write ``df`` as a new version of ``table``, make it current, and return it read back."""
        return self.publish_together({table: df}, tag, partition_by)[table]

    def publish_together(self, tables: dict[str, DataFrame], tag: str | None = None,
                         partition_by: list[str] | None = None) -> dict[str, DataFrame]:
        """Write new versions of several tables and make them current in one step, or none of them."""
        tag = tag or uuid.uuid4().hex
        paths = {table: f"{self.root}/{table}/v-{tag}" for table in tables}
        for table, df in tables.items():
            writer = df.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(paths[table])
        now = dt.datetime.now(dt.timezone.utc)
        self._append_log([(table, path, tag, now, None) for table, path in paths.items()])
        return {table: self.spark.read.parquet(path) for table, path in paths.items()}

    def write_side(self, name: str, df: DataFrame, fmt: str = "parquet") -> str:
        """Write a side output (quarantine, report) once, to a fresh folder; returns its path."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.mode("overwrite").format(fmt).save(path)
        return path
