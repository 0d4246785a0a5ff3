"""Landing-directory jobs: which archives belong to which feed and which are still to process."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ledger
from ..profile import DEFAULT_PROFILE, Profile
from ..session import new_run_dir
from ..sources.tables import read_table
from ..state import TableStore

# Reference SQL (DuckDB) for the feed of each landed archive.
ROUTE_FILES_SQL = """
WITH n AS (SELECT path, regexp_extract(path, '[^/]*$') AS b FROM landing_files)
SELECT path, CASE WHEN starts_with(b, 'GKTEXT') THEN 'text' WHEN contains(b, 'lib_gesamt_') THEN 'media'
                  WHEN starts_with(b, 'CBILD') THEN 'images' WHEN contains(b, 'TTUPD') THEN 'skip'
                  ELSE 'catalog' END AS feed
FROM n
"""

# Reference SQL (DuckDB) for the kind of each annotation archive member.
ROUTE_ANNOTATION_MEMBERS_SQL = """
WITH m AS (
  SELECT archive, member FROM description_pages UNION
  SELECT archive, member FROM media_manifests UNION
  SELECT archive, member FROM image_files
)
SELECT archive, member, CASE WHEN suffix(member, 'xml') THEN 'media' WHEN suffix(member, 'HTM') THEN 'text'
                             WHEN suffix(member, 'JPG') THEN 'image' ELSE 'error' END AS kind
FROM m
"""


# Reference SQL (DuckDB) for the landed archives still to process, as of now, first 5,000 by path.
PENDING_FILES_SQL = """
WITH l AS (
  SELECT f.path, d.success, d.attempts, d.updated_at
  FROM landing_files f LEFT JOIN download_ledger d ON d.path = f.path
), p AS (
  SELECT path, attempts FROM l
  WHERE NOT coalesce(success, false)
    AND NOT contains(regexp_extract(path, '[^/]*$'), 'TTUPD')
    AND NOT coalesce(attempts >= 3 AND updated_at > now() - INTERVAL 20 HOUR, false)
)
SELECT path, CAST(row_number() OVER (ORDER BY path) AS INTEGER) AS rank, attempts FROM p
QUALIFY rank <= 5000
"""

def _now(now):
    return now or dt.datetime.now(dt.timezone.utc)


def route_files(spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Feed label per landed archive."""
    return ledger.route_files(read_table(spark, root, "landing_files"), profile)


def route_annotation_members(spark: SparkSession, root: str) -> DataFrame:
    """Kind (text, media, image, error) of each annotation archive member."""
    return ledger.route_annotation_members(read_table(spark, root, "description_pages"),
                                           read_table(spark, root, "media_manifests"),
                                           read_table(spark, root, "image_files"))


def pending_files(spark: SparkSession, root: str, now: dt.datetime | None = None, reverse: bool = False,
                  limit: int = 5000, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Landed archives still to process, after the ledger, test-file and retry rules."""
    return ledger.pending_files(read_table(spark, root, "landing_files"), read_table(spark, root, "download_ledger"),
                                _now(now), reverse, limit, profile)


def update_ledger(spark: SparkSession, root: str, now: dt.datetime | None = None,
                  profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Record that every landed zip archive (test files aside) was processed; publish the new ledger."""
    landing = read_table(spark, root, "landing_files")
    processed = landing.filter(F.col("path").endswith(".zip") & ~F.col("path").contains(profile.test_file_marker))
    result = ledger.update_ledger(read_table(spark, root, "download_ledger"), processed, _now(now), profile)
    store = TableStore(spark, new_run_dir(spark, "ledger"))
    return store.publish("download_ledger", result).select("path", "success", "attempts", "updated_at")
