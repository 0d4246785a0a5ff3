"""Listing rules over catalog rows: eligibility, blocklist, rule checks, classes.

Each operator is a narrow projection or filter (no shuffle) and takes the
``Profile`` whose values it applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import contains_any
from ..profile import DEFAULT_PROFILE, Profile

BLOCKLIST_FIELDS = ("title", "author", "publisher", "blurb", "ean")
RULE_HAS_CATEGORY = "HasCategory"
RULE_NOT_BLOCKLISTED = "NotOnBlacklist"


def _true(col: Column) -> Column:
    return F.coalesce(col, F.lit(False))


def is_eligible(profile: Profile = DEFAULT_PROFILE) -> Column:
    """Marketplace eligibility of a catalog row; NULL inputs fail."""
    cond = (F.col("availability").isin(list(profile.availability_statuses))
            & F.col("form").isin(list(profile.eligible_forms))
            & F.col("notification_type").isin(list(profile.notification_types))
            & F.col("audience").isNotNull()
            & ~F.col("audience").isin(list(profile.banned_audiences))
            & F.col("price").between(F.lit(profile.min_price), F.lit(profile.max_price)))
    return _true(cond)


def filter_eligible(catalog: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Catalog rows that may be offered; zero stock passes. Pushed down to the scan."""
    return catalog.filter(is_eligible(profile))


def is_digital(profile: Profile = DEFAULT_PROFILE) -> Column:
    return _true(F.col("form").isin(list(profile.digital_forms)))


def is_audiobook(profile: Profile = DEFAULT_PROFILE) -> Column:
    low, high = profile.audiobook_subjects
    return _true(F.col("form").isin(list(profile.audiobook_forms)) & F.col("subject").between(low, high))


def is_print_on_demand(profile: Profile = DEFAULT_PROFILE) -> Column:
    return _true(F.col("availability") == profile.print_on_demand_status)


def classify_products(catalog: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Adds ``digital``, ``audiobook`` and ``print_on_demand`` flags."""
    return catalog.withColumns({
        "digital": is_digital(profile),
        "audiobook": is_audiobook(profile),
        "print_on_demand": is_print_on_demand(profile),
    })


def blocklist_hit(profile: Profile = DEFAULT_PROFILE) -> Column:
    """Name of the first field holding a blocked term, in field order, else NULL."""
    out = None
    for name in reversed(BLOCKLIST_FIELDS):
        terms = profile.blocklist.get(name, ())
        out = F.when(contains_any(F.col(name), terms), F.lit(name)).otherwise(out if out is not None else F.lit(None))
    return out.cast("string")


def flag_blocklisted(catalog: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Adds ``hit_field`` and ``blocklisted``; descriptions are not searched."""
    return (catalog.withColumn("hit_field", blocklist_hit(profile))
            .withColumn("blocklisted", F.col("hit_field").isNotNull()))


def has_category_fails(profile: Profile = DEFAULT_PROFILE) -> Column:
    """No category can be found: subject 0 and a form without a category. NULL subject passes."""
    form_has_category = _true(F.col("form").isin(list(profile.form_categories.keys())))
    return _true((F.col("subject") == 0) & ~form_has_category)


def check_rules(catalog: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Adds ``failed`` (rule names in rule order) and ``passes``."""
    failed = F.array_compact(F.array(
        F.when(has_category_fails(profile), F.lit(RULE_HAS_CATEGORY)),
        F.when(blocklist_hit(profile).isNotNull(), F.lit(RULE_NOT_BLOCKLISTED)),
    ))
    return catalog.withColumn("failed", failed).withColumn("passes", F.size("failed") == 0)


def rule_failure_counts(catalog: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """``passed`` (always present) and one row per rule that some product fails.

    One global aggregate with map-side partial sums, so the shuffle moves one
    row per input partition regardless of catalog size.
    """
    checked = catalog.select(has_category_fails(profile).alias("c"), blocklist_hit(profile).isNotNull().alias("b"))
    totals = checked.agg(
        F.sum(F.when(~F.col("c") & ~F.col("b"), 1).otherwise(0)).cast("bigint").alias("passed"),
        F.sum(F.col("c").cast("int")).cast("bigint").alias("c"),
        F.sum(F.col("b").cast("int")).cast("bigint").alias("b"),
    )
    rows = totals.select(F.explode(F.array(
        F.struct(F.lit("passed").alias("rule"), F.coalesce("passed", F.lit(0)).cast("bigint").alias("products"),
                 F.lit(0).alias("ord")),
        F.struct(F.lit(RULE_HAS_CATEGORY).alias("rule"), F.coalesce("c", F.lit(0)).cast("bigint").alias("products"),
                 F.lit(1).alias("ord")),
        F.struct(F.lit(RULE_NOT_BLOCKLISTED).alias("rule"), F.coalesce("b", F.lit(0)).cast("bigint").alias("products"),
                 F.lit(2).alias("ord")),
    )).alias("r")).select("r.*")
    return rows.filter((F.col("rule") == "passed") | (F.col("products") > 0)).orderBy("ord").drop("ord")


def form_label(profile: Profile = DEFAULT_PROFILE) -> Column:
    return _label(F.col("form"), profile.form_labels)


def language_label(profile: Profile = DEFAULT_PROFILE) -> Column:
    return _label(F.col("language"), profile.language_labels)


def _label(col: Column, mapping) -> Column:
    literal = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.when(col.isNotNull(), F.try_element_at(literal, col)), F.lit(""))


def decode_labels(catalog: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Adds German ``form_label`` and ``language_label``; unknown codes give ``''``."""
    return catalog.withColumns({"form_label": form_label(profile), "language_label": language_label(profile)})
