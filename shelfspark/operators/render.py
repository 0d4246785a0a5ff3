"""Rendering catalog rows into marketplace listing rows.

Templates from the profile are compiled once, on the driver, into a single
``concat`` of literals and column expressions. Data is never re-scanned for
placeholders, so text containing ``%Author`` stays literal, and the whole
rendering stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_year_label
from ..functions.text import lpad_to, php_trim, sanitize, truncate_bytes
from ..profile import DEFAULT_PROFILE, Profile
from .delta import ACTION_CREATE, ACTION_DELETE
from .rules import form_label, is_audiobook, is_digital, is_print_on_demand, language_label

PLACEHOLDER = re.compile(r"%([A-Za-z]+)")


def compile_template(template: str, values: dict[str, Column]) -> list[Column]:
    """Split a template into literal and placeholder parts, in order."""
    parts: list[Column] = []
    pos = 0
    for match in PLACEHOLDER.finditer(template):
        if match.start() > pos:
            parts.append(F.lit(template[pos:match.start()]))
        name = match.group(1)
        parts.append(values[name] if name in values else F.lit(match.group(0)))
        pos = match.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return parts


def _concat(parts: list[Column]) -> Column:
    return F.concat(*parts) if parts else F.lit("")


# ---------------------------------------------------------------- offer terms

def quantity() -> Column:
    return F.col("stock").cast("int")


def price_cents() -> Column:
    """Price x 100, truncated toward zero, computed on the decimal (19.99 gives 1999)."""
    return (F.col("price").cast("decimal(20,4)") * F.lit(100)).cast("bigint")


def vat() -> Column:
    return (F.when(F.col("tax_code") == "R", F.lit(7))
            .when(F.col("tax_code") == "S", F.lit(19))
            .otherwise(F.lit(0)))


def transport_time() -> Column:
    days = F.col("order_days")
    return (F.when(days <= 4, F.lit("1-4"))
            .when(days <= 10, F.lit("5-10"))
            .otherwise((days + 1).cast("string")))


def derive_offer_terms(catalog: DataFrame) -> DataFrame:
    """Adds ``quantity``, ``price_cents``, ``vat`` and ``transport_time``."""
    return catalog.withColumns({
        "quantity": quantity(), "price_cents": price_cents(), "vat": vat(), "transport_time": transport_time()})


# ---------------------------------------------------------------- titles

def listing_title(profile: Profile = DEFAULT_PROFILE) -> Column:
    """``[Author: ]Title (Form, [Hörbuch, ]EAN <13>)`` within the byte budget, then sanitized.

    Only the title part is shortened, to the bytes the other parts leave; the
    forbidden characters are removed last, so a result can exceed the budget.
    """
    author = F.col("author")
    values = {
        "Author": F.when(author.isNotNull() & (author != ""), F.concat(author, F.lit(": "))).otherwise(F.lit("")),
        "ProductForm": F.concat(form_label(profile), F.lit(", ")),
        "AudioBook": F.when(is_audiobook(profile), F.lit(profile.audiobook_label + ", ")).otherwise(F.lit("")),
        "ProductReference": F.concat(F.lit("EAN "), lpad_to(F.coalesce(F.col("ean"), F.lit("")), 13)),
    }
    head, _, tail = profile.title_template.partition("%Title")
    prefix = _concat(compile_template(head, values))
    suffix = _concat(compile_template(tail, values))
    title = F.coalesce(F.col("title"), F.lit(""))
    fixed = F.octet_length(prefix) + F.octet_length(suffix)
    fitted = F.when(fixed + F.octet_length(title) > profile.title_max_bytes,
                    truncate_bytes(title, F.lit(profile.title_max_bytes) - fixed)).otherwise(title)
    return sanitize(F.concat(prefix, fitted, suffix), profile.forbidden_characters)


def render_titles(catalog: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return catalog.withColumn("listing_title", listing_title(profile))


# ---------------------------------------------------------------- content

def _filled(value: Column) -> Column:
    """A template value counts unless NULL, empty or ``'0'``."""
    return value.isNotNull() & (value != "") & (value != "0")


def listing_content(profile: Profile = DEFAULT_PROFILE, description_col: str = "description") -> Column:
    """HTML body from the profile's templates; digital products use the short layout.

    Every value is sanitized, empty values drop their fragment, the long
    description is first cut to the byte budget, runs of two or more white
    space characters become one space and the ends are trimmed.
    """
    def clean(col: Column) -> Column:
        return sanitize(col, profile.forbidden_characters)

    raw = {
        "DistinctiveTitle": clean(F.col("title")),
        "Author": clean(F.col("author")),
        "ProductLanguage": language_label(profile),
        "NumberOfPages": F.col("pages").cast("string"),
        "PublicationDate": month_year_label(F.col("publication_date"), profile.month_names),
        "PublisherName": clean(F.col("publisher")),
        "ProductForm": form_label(profile),
        "ProductReference": clean(F.col("ean")),
        "Blurb": clean(truncate_bytes(F.col(description_col), profile.description_max_bytes)),
    }
    flags = {"AudioBook": is_audiobook(profile), "PrintOnDemand": is_print_on_demand(profile)}
    fragments: dict[str, Column] = {}
    for name, template in profile.fragment_templates.items():
        if name in flags:
            rendered = F.when(flags[name], F.lit(template.replace("%s", "1")))
        else:
            value = raw[name]
            head, _, tail = template.partition("%s")
            rendered = F.when(_filled(value), F.concat(F.lit(head), value, F.lit(tail)))
        fragments[name] = F.coalesce(rendered, F.lit(""))
    physical = _concat(compile_template(profile.content_template, fragments))
    digital = _concat(compile_template(profile.digital_template, fragments))
    body = F.when(is_digital(profile), digital).otherwise(physical)
    return php_trim(F.regexp_replace(body, r"\s\s+", " "))


def render_content(catalog: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return catalog.withColumn("content", listing_content(profile))


# ---------------------------------------------------------------- listing rows

def build_listings(enriched: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The 24 listing fields per staged, enriched row.

    ``enriched`` carries catalog columns plus ``action``, ``categories``,
    ``description``, ``cover_url`` and ``second_url``. A row with no category
    is dropped when it is a create and otherwise becomes a delete that holds
    only the constants, the title and the ids.
    """
    has_category = F.size(F.col("categories")) > 0
    keep_full = has_category
    action = F.when(has_category, F.col("action")).otherwise(F.lit(ACTION_DELETE))

    def full(col: Column) -> Column:
        return F.when(keep_full, col)

    fields = {
        "title": listing_title(profile),
        "categories": full(F.col("categories_text")),
        "content": full(listing_content(profile)),
        "quantity": full(quantity()),
        "price_cents": full(price_cents()),
        "vat": full(vat()),
        "external_title_image_url": full(F.col("cover_url")),
        "external_image_2_url": full(F.col("second_url")),
        "transport_time": full(transport_time()),
        "gtin": F.col("ean"),
        "custom_seller_identifier": F.col("record_id"),
        "action": action,
    }
    for name, value in profile.listing_constants.items():
        fields[name] = F.lit(value)
    kept = enriched.filter(has_category | (F.col("action") != ACTION_CREATE))
    return kept.select(*[fields[name].alias(name) for name in profile.listing_fields])


#: Spark types of the listing fields, for empty frames and casts.
LISTING_TYPES = {
    "title": "string", "categories": "string", "condition": "string", "content": "string", "quantity": "int",
    "price_cents": "bigint", "vat": "int", "external_title_image_url": "string", "external_image_2_url": "string",
    "transport_type1": "boolean", "transport_type1_provider": "string", "transport_type1_price_cents": "int",
    "transport_type1_number": "int", "transport_details": "string", "transport_time": "string",
    "unified_transport": "boolean", "payment_bank_transfer": "boolean", "payment_paypal": "boolean",
    "payment_invoice": "boolean", "payment_voucher": "boolean", "payment_details": "string", "gtin": "string",
    "custom_seller_identifier": "string", "action": "string",
}


def cast_listing_types(df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return df.select(*[F.col(n).cast(LISTING_TYPES[n]).alias(n) for n in profile.listing_fields],
                     *[c for c in df.columns if c not in profile.listing_fields])
