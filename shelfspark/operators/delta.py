"""Delta staging: which catalog changes become marketplace creates, updates and deletes.

The export watermark is the start of the newest counted export run. It is a
single timestamp, so it is read once and applied as a literal: the
``updated_at > since`` filter then reaches the Parquet scan and prunes row
groups by their statistics instead of joining against a one-row table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..profile import DEFAULT_PROFILE, Profile
from .rules import is_eligible

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ACTION_CREATE = "create"
ACTION_UPDATE = ""
ACTION_DELETE = "delete"
STAGED_UPDATE = "update"


def changed_since(catalog: DataFrame, since) -> DataFrame:
    """Catalog rows with ``updated_at`` strictly after ``since``."""
    return catalog.filter(F.col("updated_at") > F.lit(since))


def export_watermark(runs: DataFrame) -> DataFrame:
    """One row: ``since`` (start of the newest run with a product count, 0 included) and ``run_id``.

    No counted run gives the epoch and a NULL id. Ties on start time go to the
    greatest id.
    """
    newest = (runs.filter(F.col("number_of_products").isNotNull())
              .agg(F.max(F.struct("created_at", "id")).alias("w")))
    return newest.select(
        F.coalesce(F.col("w.created_at"), F.lit(EPOCH)).alias("since"),
        F.col("w.id").cast("bigint").alias("run_id"),
    )


def watermark_value(runs: DataFrame) -> dt.datetime:
    """The watermark as a driver-side scalar (one aggregated row, never product rows)."""
    return export_watermark(runs).first()["since"]


def live_listing(action: Column) -> Column:
    """A listing that is not a delete tombstone."""
    return F.coalesce(action != ACTION_DELETE, F.lit(False))


def listing_keys(listings: DataFrame) -> DataFrame:
    """Listing key and state, narrowed before any join so the shuffle stays small."""
    return listings.select(
        F.col("custom_seller_identifier").alias("_listing_id"),
        F.col("action").alias("listing_action"),
        F.col("created_at").alias("listing_created_at"),
        F.lit(True).alias("listed"),
    )


def select_delta(catalog: DataFrame, listings: DataFrame, since, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Stage changed products against the marketplace.

    Eligible and unlisted is ``create``; eligible and listed (tombstones too)
    is ``update``; ineligible with a live listing is ``delete``; other changed
    products drop out. Returns the catalog columns plus ``staged_action``,
    ``listed`` and ``live``.

    In as-written mode a delete is staged only when both the product and its
    listing were created after ``since``.
    """
    changed = changed_since(catalog, since).withColumn("_eligible", is_eligible(profile))
    joined = changed.join(listing_keys(listings), changed["record_id"] == F.col("_listing_id"), "left")
    listed = F.coalesce(F.col("listed"), F.lit(False))
    live = live_listing(F.col("listing_action"))
    deletable = live
    if profile.literal:
        deletable = live & F.coalesce((changed["created_at"] > F.lit(since))
                                      & (F.col("listing_created_at") > F.lit(since)), F.lit(False))
    staged = (F.when(F.col("_eligible") & ~listed, F.lit(ACTION_CREATE))
              .when(F.col("_eligible"), F.lit(STAGED_UPDATE))
              .when(deletable, F.lit(ACTION_DELETE)))
    return (joined.withColumn("staged_action", staged)
            .withColumn("listed", listed)
            .withColumn("live", live)
            .filter(F.col("staged_action").isNotNull())
            .drop("_eligible", "_listing_id", "listing_created_at"))


def resolve_action(profile: Profile = DEFAULT_PROFILE) -> Column:
    """Final action of a staged row: deletion notices and staged deletes win, then live listings.

    In as-written mode the staged action is ignored, so a staged delete of a
    live listing goes out as an update.
    """
    deletion = F.col("notification_type") == profile.deletion_notification
    if not profile.literal:
        deletion = deletion | (F.col("staged_action") == ACTION_DELETE)
    return (F.when(deletion, F.lit(ACTION_DELETE))
            .when(F.col("live"), F.lit(ACTION_UPDATE))
            .otherwise(F.lit(ACTION_CREATE)))


def resolve_actions(staged: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Adds ``action`` to rows from ``select_delta``."""
    return staged.withColumn("action", resolve_action(profile))


def export_preview(staged: DataFrame, skip: int = 0, limit: int = 5) -> DataFrame:
    """Rows ``skip+1`` to ``skip+limit`` of the staged products ordered by record id, with ``rank``.

    The limit is the feature: a short page for a person to read. Spark plans
    it as a top-k, so only ``skip + limit`` rows per partition are kept.
    """
    top = staged.select("record_id").orderBy("record_id").limit(skip + limit)
    ranked = top.withColumn("rank", F.row_number().over(_single_order("record_id")).cast("int"))
    return ranked.filter(F.col("rank") > skip)


def _single_order(col: str):
    from pyspark.sql import Window
    return Window.orderBy(col)
