"""Flattening parsed ONIX product rows into typed catalog rows.

Input rows follow the ONIX 2.1 short-tag layout (see ``sources.onix``): one
row per ``<product>`` with repeated composites as arrays of structs. Every
operator here is a narrow projection: no shuffle, and each first-match
struct is computed once per row.

"First" always means document order: the first matching array entry.
Identifiers inside ``containeditem`` and ``relatedproduct`` belong to other
products and are never read.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import compact_midnight_or, utc_timestamp_ntz
from ..functions.isbn import isbn10_to_ean
from ..functions.text import before_first, leading_int
from ..profile import DEFAULT_PROFILE, Profile

#: Columns that place a feed row in arrival order.
ARRIVAL_COLUMNS = ("archive", "feed_file", "position")
#: Catalog columns in stored order.
CATALOG_COLUMNS = (
    "record_id", "ean", "ean_type", "form", "title", "notification_type", "author", "publisher", "language",
    "publication_date", "blurb", "cover_link", "tax_code", "subject", "audience", "pages", "weight", "width",
    "thickness", "order_days", "stock", "availability", "price", "price_type", "discount", "availability_code",
    "publishing_status", "supplier_message", "front_url", "extra_url", "back_url", "version", "feed_id",
    "created_at", "updated_at",
)


def berlin_today() -> str:
    """Today's date in Berlin as ``yyyyMMdd``, the default as-of date for prices."""
    return dt.datetime.now(ZoneInfo("Europe/Berlin")).strftime("%Y%m%d")


def utc_now() -> dt.datetime:
    """The current UTC wall time without zone, for TIMESTAMP_NTZ versions."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def first_with(array: Column, field: str, *values: str) -> Column:
    """The first entry of ``array`` whose ``field`` is one of ``values`` (NULL if none or if the array is NULL).

    ``array_position`` over the extracted field runs in generated code, where a
    lambda ``filter`` would be interpreted entry by entry.
    """
    keys = array[field]
    positions = [F.array_position(keys, F.lit(v)) for v in values]
    found = [F.when(p > 0, p) for p in positions]
    position = found[0] if len(found) == 1 else F.least(*found)
    return F.get(array, (position - 1).cast("int"))


def first_present(values: Column) -> Column:
    """The first non-NULL entry of an array of scalars (NULL if none or if the array is NULL)."""
    return F.get(F.array_compact(values), 0)


# ---------------------------------------------------------------- identifiers

def own_identifier(profile: Profile = DEFAULT_PROFILE) -> Column:
    """First top-level identifier of the highest-priority type present."""
    ids = F.col("productidentifier")
    return F.coalesce(*[first_with(ids, "b221", t) for t in profile.identifier_priority])


def identifier_columns(profile: Profile = DEFAULT_PROFILE) -> dict[str, Column]:
    """``ean`` and ``ean_type`` from the own identifier; ISBN-10 values become EANs, the type stays.

    In as-written mode ISBN-10 values are kept unconverted.
    """
    chosen = F.col("_own_id")
    raw = chosen["b244"]
    ean = raw if profile.literal else F.when(chosen["b221"] == "02", isbn10_to_ean(raw)).otherwise(raw)
    return {"ean": ean, "ean_type": chosen["b221"]}


def standardize_isbns(raw: DataFrame) -> DataFrame:
    """One row per top-level ISBN-10 identifier entry with its index, value and EAN-13."""
    exploded = raw.select(*ARRIVAL_COLUMNS, F.posexplode("productidentifier").alias("idx", "pid"))
    return (exploded.filter(F.col("pid.b221") == "02")
            .select(*ARRIVAL_COLUMNS, F.col("idx").cast("int").alias("idx"),
                    F.col("pid.b244").alias("isbn10"), isbn10_to_ean(F.col("pid.b244")).alias("ean")))


# ---------------------------------------------------------------- descriptive fields

def author_column() -> Column:
    """First usable A01 contributor: a plain name at any length, or an inverted name under 100 bytes."""
    authors = F.filter(F.col("contributor"), lambda x: x["b035"] == F.lit("A01"))

    def candidate(x: Column) -> Column:
        turned = F.array_join(F.reverse(F.split(x["b037"], ", ")), " ")
        return (F.when(x["b036"].isNotNull(), x["b036"])
                .when(x["b037"].isNotNull() & (F.octet_length(turned) < 100), turned))

    names = F.filter(F.transform(authors, candidate), lambda n: n.isNotNull())
    return F.coalesce(F.get(names, 0), F.lit(""))


def subject_column(profile: Profile = DEFAULT_PROFILE) -> Column:
    """Numeric subject from the first scheme-26 main subject, else the first scheme-26 subject.

    A five-character code ending in 0 loses that digit; missing or non-numeric gives 0.
    In as-written mode there is no fallback to the secondary subjects.
    """
    main = first_with(F.col("mainsubject"), "b191", profile.subject_scheme)
    if profile.literal:
        code = main["b069"]
    else:
        other = first_with(F.col("subject"), "b067", profile.subject_scheme)
        code = F.when(main.isNotNull(), main["b069"]).otherwise(other["b069"])
    short = F.when((F.char_length(code) == 5) & code.endswith("0"), F.substring(code, 1, 4)).otherwise(code)
    return leading_int(short)


def measure_columns() -> dict[str, Column]:
    """Weight (08), width (02) and thickness (03) as leading integers; units are ignored."""
    def measure(code: str) -> Column:
        return leading_int(first_with(F.col("measure"), "c093", code)["c094"])
    return {"weight": measure("08"), "width": measure("02"), "thickness": measure("03")}


def attribute_columns(profile: Profile = DEFAULT_PROFILE) -> dict[str, Column]:
    """Notification, form, pages, date, audience, language, publisher, cover link and blurb.

    Language falls back to the text language, the file's default and then the
    profile's default; in as-written mode a missing language is ``''``.
    """
    language = first_with(F.col("language"), "b253", "01")["b252"]
    publisher = first_with(F.col("publisher"), "b291", "01")["b081"]
    cover = first_with(F.col("mediafile"), "f114", "04", "06")["f117"]
    blurb = first_with(F.col("othertext"), "d102", "18")["d104"]
    return {
        "notification_type": F.col("a002"),
        "form": F.col("b012"),
        "pages": leading_int(F.col("b061")),
        "publication_date": F.coalesce(F.col("b003"), F.lit("")),
        "audience": leading_int(F.get(F.col("audience"), 0)["b206"]),
        "language": (F.coalesce(language, F.lit("")) if profile.literal else
                     F.coalesce(language, F.col("b059"), F.col("m184"), F.lit(profile.default_language))),
        "publisher": F.coalesce(publisher, F.lit("")),
        "cover_link": F.coalesce(cover, F.lit("")),
        "blurb": F.coalesce(blurb, F.lit("")),
    }


# ---------------------------------------------------------------- supply and prices

def _supply_entries() -> Column:
    return F.coalesce(F.col("supplydetail"), F.array())


def supply_columns() -> dict[str, Column]:
    """Order time, stock, availability, codes and supplier message; first present value in document order."""
    details = _supply_entries()
    stocks = F.flatten(F.array_compact(details["stock"]))
    order_days = first_present(details["j144"])
    stock = first_present(stocks["j350"])
    availability = first_present(details["j396"])
    code = first_present(details["j141"])
    message = F.get(F.col("ms"), 0)
    return {
        "order_days": leading_int(order_days),
        "stock": leading_int(stock),
        "availability": leading_int(availability),
        "availability_code": code,
        "publishing_status": F.col("b394"),
        "supplier_message": F.when(message["ms01"] == "01", leading_int(message["ms02"], default=None)),
    }


def feed_prices() -> Column:
    """Every price of every supply detail, in document order."""
    return F.flatten(F.array_compact(_supply_entries()["price"]))


def current_price(as_of: str | Column, profile: Profile = DEFAULT_PROFILE, prices: Column | None = None) -> Column:
    """As-of selection over ``prices`` (by default those of the feed row); ``as_of`` may differ from row to row.

    Candidates have an allowed type, the wanted currency and country, a start
    date that is absent or not after ``as_of`` and an end date that is absent
    or not before it; dates compare as strings. The latest start wins, absent
    starts rank last, and ties go to document order.
    """
    prices = feed_prices() if prices is None else prices
    day = F.lit(as_of)
    candidates = F.filter(prices, lambda p: (p["j148"].isin(*profile.price_types)
                                             & (p["j152"] == F.lit(profile.currency))
                                             & (p["b251"] == F.lit(profile.country))
                                             & (p["j161"].isNull() | (p["j161"] <= day))
                                             & (p["j162"].isNull() | (p["j162"] >= day))))
    # Filtering keeps document order, so the index within the candidates still breaks ties by it.
    ranked = F.transform(candidates, lambda p, i: F.struct(
        p["j161"].isNotNull().alias("dated"), p["j161"].alias("start"), (-i).alias("neg_pos"),
        p["j151"].alias("amount"), p["j148"].alias("type"), p["j267"].alias("discount"), p["j153"].alias("tax")))
    return F.array_max(ranked)


def price_columns(won: Column | None = None) -> dict[str, Column]:
    """Amount, type, discount and tax code of the selected price (by default ``_price``), or ``0, 0, 0, ''``."""
    won = F.col("_price") if won is None else won
    return {
        "price": F.coalesce(won["amount"].try_cast("decimal(12,4)"), F.lit(0).cast("decimal(12,4)")),
        "price_type": F.when(won.isNotNull(), leading_int(won["type"])).otherwise(F.lit(0)),
        "discount": F.when(won.isNotNull(), leading_int(won["discount"])).otherwise(F.lit(0)),
        "tax_code": F.coalesce(won["tax"], F.lit("")),
    }


# ---------------------------------------------------------------- metadata and validation

def feed_metadata_columns(now: dt.datetime) -> dict[str, Column]:
    """``feed_id`` (file name up to the first dot), ``version`` (header date at midnight, else ``now``)."""
    return {
        "feed_id": before_first(F.col("feed_file"), "."),
        "version": compact_midnight_or(F.col("m182"), utc_timestamp_ntz(now)),
        "header_missing": F.col("m182").isNull(),
    }


def rejection_reason() -> Column:
    """First failed required field: identifier, record id, title, form; NULL when valid.

    Only an absent title or form fails; empty strings pass.
    """
    return (F.when(F.col("_own_id").isNull(), F.lit("identifier"))
            .when(F.col("a001").isNull(), F.lit("record_id"))
            .when(F.col("_title").isNull(), F.lit("title"))
            .when(F.col("b012").isNull(), F.lit("form")))


def with_row_parts(raw: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Adds the shared first-match structs once, so later projections reuse them."""
    return raw.withColumns({"_own_id": own_identifier(profile),
                            "_title": first_with(F.col("title"), "b202", "01")})


def normalize_products(raw: DataFrame, as_of: str | None = None, now: dt.datetime | None = None,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One flat, typed catalog row per feed row, with ``valid`` and ``reason``.

    Keeps the arrival columns so merges can order rows. Media URLs start NULL;
    ``created_at`` and ``updated_at`` are set when a row is merged.
    """
    as_of = as_of or berlin_today()
    now = now or utc_now()
    parts = with_row_parts(raw, profile).withColumn("_price", current_price(as_of, profile))
    meta = feed_metadata_columns(now)
    cols = {
        "record_id": F.col("a001"),
        **identifier_columns(profile),
        "title": F.col("_title")["b203"],
        "author": author_column(),
        "subject": subject_column(profile),
        **attribute_columns(profile),
        **measure_columns(),
        **supply_columns(),
        **price_columns(),
        "front_url": F.lit(None).cast("string"),
        "extra_url": F.lit(None).cast("string"),
        "back_url": F.lit(None).cast("string"),
        "version": meta["version"],
        "feed_id": meta["feed_id"],
        "created_at": F.lit(None).cast("timestamp"),
        "updated_at": F.lit(None).cast("timestamp"),
    }
    reason = rejection_reason()
    return parts.select(
        *ARRIVAL_COLUMNS,
        *[cols[c].alias(c) for c in CATALOG_COLUMNS],
        reason.alias("reason"),
        reason.isNull().alias("valid"),
    )


def counting_rows(raw: DataFrame, now: dt.datetime, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Feed rows that take part in merges (valid ones), narrowed to key, version and arrival order."""
    parts = with_row_parts(raw, profile)
    return (parts.filter(rejection_reason().isNull())
            .select(*ARRIVAL_COLUMNS, F.col("a001").alias("record_id"), F.col("a002").alias("notification_type"),
                    feed_metadata_columns(now)["version"].alias("version")))
