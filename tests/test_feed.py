"""Feed normalization and merges against reference SQL and plain-Python models."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from shelfspark.plans import feed_jobs as jobs

from .conftest import assert_matches_sql, sf_dir

NOW = dt.datetime(2030, 5, 17, 8, 30)
AS_OF = "20240615"

SQL_CASES = [
    ("select_titles", jobs.select_titles, jobs.SELECT_TITLES_SQL),
    ("resolve_identifiers", jobs.resolve_identifiers, jobs.RESOLVE_IDENTIFIERS_SQL),
    ("validate_products", jobs.validate_products, jobs.VALIDATE_PRODUCTS_SQL),
    ("pivot_measures", jobs.pivot_measures, jobs.PIVOT_MEASURES_SQL),
    ("standardize_isbns", jobs.standardize_isbns, jobs.STANDARDIZE_ISBNS_SQL),
    ("select_authors", jobs.select_authors, jobs.SELECT_AUTHORS_SQL),
    ("select_subjects", jobs.select_subjects, jobs.SELECT_SUBJECTS_SQL),
    ("select_current_prices", jobs.select_current_prices, jobs.SELECT_CURRENT_PRICES_SQL),
    ("extract_supply", jobs.extract_supply, jobs.EXTRACT_SUPPLY_SQL),
    ("extract_attributes", jobs.extract_attributes, jobs.EXTRACT_ATTRIBUTES_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    folder = sf_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


# ---------------------------------------------------------------- python models

def feed_rows(folder):
    return pq.read_table(f"{folder}/onix_products.parquet").to_pylist()


def stored_rows(folder):
    return pq.read_table(f"{folder}/product_store.parquet").to_pylist()


def first(items, pred):
    for item in items or []:
        if pred(item):
            return item
    return None


def lead_int(value, default=0):
    m = re.match(r"^[ \t\n\r\x0b\f]*([+-]?[0-9]+)", value or "")
    if not m:
        return default
    n = int(m.group(1))
    return n if -2**31 <= n < 2**31 else default


def model_author(row):
    for c in row["contributor"] or []:
        if c["b035"] != "A01":
            continue
        if c["b036"] is not None:
            return c["b036"]
        if c["b037"] is not None:
            name = " ".join(reversed(c["b037"].split(", ")))
            if len(name.encode()) < 100:
                return name
    return ""


def model_subject(row):
    main = first(row["mainsubject"], lambda x: x["b191"] == "26")
    code = main["b069"] if main else (first(row["subject"], lambda x: x["b067"] == "26") or {}).get("b069")
    if code is not None and len(code) == 5 and code.endswith("0"):
        code = code[:4]
    return lead_int(code)


def model_price(row, as_of=AS_OF):
    prices = [p for d in row["supplydetail"] or [] for p in (d["price"] or [])]
    best, best_key = None, None
    for i, p in enumerate(prices):
        if p["j148"] not in ("04", "02") or p["j152"] != "EUR" or p["b251"] != "DE":
            continue
        if p["j161"] is not None and p["j161"] > as_of:
            continue
        if p["j162"] is not None and p["j162"] < as_of:
            continue
        key = (p["j161"] is not None, p["j161"] or "", -i)
        if best_key is None or key > best_key:
            best, best_key = p, key
    if best is None:
        return (Decimal(0), 0, 0, "")
    try:
        amount = Decimal(best["j151"]).quantize(Decimal("0.0001"))
    except (InvalidOperation, TypeError):
        amount = Decimal(0)
    return (amount, lead_int(best["j148"]), lead_int(best["j267"]), best["j153"] or "")


def model_supply(row):
    details = row["supplydetail"] or []
    stocks = [s for d in details for s in (d["stock"] or [])]
    ms = (row["ms"] or [None])[0]
    return (
        lead_int((first(details, lambda d: d["j144"] is not None) or {}).get("j144")),
        lead_int((first(stocks, lambda s: s["j350"] is not None) or {}).get("j350")),
        lead_int((first(details, lambda d: d["j396"] is not None) or {}).get("j396")),
        (first(details, lambda d: d["j141"] is not None) or {}).get("j141"),
        row["b394"],
        lead_int(ms["ms02"], None) if ms and ms["ms01"] == "01" else None,
    )


def model_attributes(row):
    lang = (first(row["language"], lambda x: x["b253"] == "01") or {}).get("b252")
    aud = (row["audience"] or [None])[0]
    return (
        row["a002"], row["b012"], lead_int(row["b061"]), row["b003"] if row["b003"] is not None else "",
        lead_int(aud["b206"]) if aud else 0,
        next(v for v in (lang, row["b059"], row["m184"], "ger") if v is not None),
        (first(row["publisher"], lambda x: x["b291"] == "01") or {}).get("b081") or "",
        (first(row["mediafile"], lambda x: x["f114"] in ("04", "06")) or {}).get("f117") or "",
        (first(row["othertext"], lambda x: x["d102"] == "18") or {}).get("d104") or "",
    )


def by_row(df, cols):
    return {(r["feed_file"], r["position"]): tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_per_row_fields_match_models(spark, scale):
    folder = sf_dir(scale)
    rows = {(r["feed_file"], r["position"]): r for r in feed_rows(folder)}
    authors = by_row(jobs.select_authors(spark, folder), ["author"])
    subjects = by_row(jobs.select_subjects(spark, folder), ["subject"])
    prices = by_row(jobs.select_current_prices(spark, folder, as_of=AS_OF),
                    ["price", "price_type", "discount", "tax_code"])
    supply = by_row(jobs.extract_supply(spark, folder), [
        "order_days", "stock", "availability", "availability_code", "publishing_status", "supplier_message"])
    attrs = by_row(jobs.extract_attributes(spark, folder), [
        "notification_type", "form", "pages", "publication_date", "audience", "language", "publisher",
        "cover_link", "blurb"])
    for table in (authors, subjects, prices, supply, attrs):
        assert set(table) == set(rows)
    for key, row in rows.items():
        assert authors[key] == (model_author(row),), key
        assert subjects[key] == (model_subject(row),), key
        got = prices[key]
        assert (got[0].normalize(), *got[1:]) == (model_price(row)[0].normalize(), *model_price(row)[1:]), key
        assert supply[key] == model_supply(row), key
        assert attrs[key] == model_attributes(row), key


def model_version(row):
    m = row["m182"]
    if m and re.fullmatch(r"[0-9]{8}", m):
        try:
            return dt.datetime.strptime(m, "%Y%m%d")
        except ValueError:
            pass
    return NOW


def counts(row):
    ids = row["productidentifier"] or []
    return (row["a001"] is not None and any(i["b221"] in ("15", "03", "02") for i in ids)
            and any(t["b202"] == "01" for t in row["title"] or []) and row["b012"] is not None)


def arrival_sorted(rows):
    return sorted((r for r in rows if counts(r)), key=lambda r: (r["archive"], r["feed_file"], r["position"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_and_stale_rows_match_sequential_fold(spark, scale):
    folder = sf_dir(scale)
    state = {r["record_id"]: {"version": r["version"], "feed_id": r["feed_id"], "src": None}
             for r in stored_rows(folder)}
    stale = []
    for row in arrival_sorted(feed_rows(folder)):
        rid, version = row["a001"], model_version(row)
        cur = state.get(rid)
        if cur is None or cur["version"] is None or version > cur["version"]:
            state[rid] = {"version": version, "feed_id": row["feed_file"].split(".")[0],
                          "src": (row["feed_file"], row["position"])}
        else:
            stale.append((row["feed_file"], row["position"], rid, version, cur["version"]))
    got = {r["record_id"]: r for r in jobs.upsert_catalog(spark, folder, now=NOW, as_of=AS_OF).collect()}
    assert set(got) == set(state)
    for rid, want in state.items():
        r = got[rid]
        assert r["version"] == want["version"], rid
        assert r["feed_id"] == want["feed_id"], rid
        assert r["replaced"] == (want["src"] is not None), rid
        assert (r["source_file"], r["source_position"]) == (want["src"] or (None, None)), rid
    got_stale = sorted(tuple(r) for r in jobs.stale_feed_rows(spark, folder, now=NOW).collect())
    assert got_stale == sorted(stale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deletion_notices_match_model(spark, scale):
    folder = sf_dir(scale)
    newest = {}
    for row in arrival_sorted(feed_rows(folder)):
        rid, version = row["a001"], model_version(row)
        if rid not in newest or version > newest[rid][0]:
            newest[rid] = (version, row["a002"])
    listings = {r["custom_seller_identifier"]: r["action"]
                for r in pq.read_table(f"{folder}/listings.parquet").to_pylist()}
    want = sorted((rid, v, rid in listings, rid in listings and listings[rid] != "delete")
                  for rid, (v, a) in newest.items() if a == "05")
    got = sorted(tuple(r) for r in jobs.deletion_notices(spark, folder, now=NOW).collect())
    assert got == want


def test_metadata_and_isbn_conversion(spark):
    folder = sf_dir("odd")
    rows = {(r["feed_file"], r["position"]): r for r in feed_rows(folder)}
    for r in jobs.attach_feed_metadata(spark, folder, now=NOW).collect():
        src = rows[(r["feed_file"], r["position"])]
        assert r["feed_id"] == src["feed_file"].split(".")[0]
        assert r["version"] == model_version(src)
        assert r["header_missing"] == (src["m182"] is None)
    for r in jobs.standardize_isbns(spark, folder).collect():
        isbn = r["isbn10"]
        if isbn and len(isbn) == 10 and isbn[:9].isdigit() and isbn[:9].isascii():
            digits = "978" + isbn[:9]
            check = (10 - sum(int(d) * (1 if i % 2 == 0 else 3) for i, d in enumerate(digits)) % 10) % 10
            assert r["ean"] == digits + str(check)
        else:
            assert r["ean"] == isbn


def test_normalize_and_rule_report_run(spark):
    folder = sf_dir("sf0.001")
    rows = jobs.normalize_products(spark, folder, as_of=AS_OF, now=NOW)
    assert rows.count() == rows.select("feed_file", "position").distinct().count()
    report = {r["rule"]: r["products"] for r in jobs.feed_rule_report(spark, folder, as_of=AS_OF, now=NOW).collect()}
    assert "passed" in report
    catalog = jobs.ingest_catalog_feed(spark, folder, now=NOW, as_of=AS_OF)
    assert catalog.count() == catalog.select("record_id").distinct().count()
    initial = jobs.initial_catalog_load(spark, folder, now=NOW, as_of=AS_OF)
    assert initial.filter("created_at IS NULL").count() == 0


def test_as_written_mode_skips_conversion_and_fallbacks(spark):
    from shelfspark.profile import Profile

    folder = sf_dir("odd")
    rows = {(r["feed_file"], r["position"]): r for r in feed_rows(folder)}
    literal = jobs.normalize_products(spark, folder, as_of=AS_OF, now=NOW, profile=Profile(literal=True))
    for r in literal.select("feed_file", "position", "ean", "ean_type", "language", "subject").collect():
        src = rows[(r["feed_file"], r["position"])]
        own = None
        for kind in ("15", "03", "02"):
            own = first(src["productidentifier"], lambda x, k=kind: x["b221"] == k)
            if own:
                break
        if own is not None:
            assert (r["ean"], r["ean_type"]) == (own["b244"], own["b221"])
        lang = first(src["language"], lambda x: x["b253"] == "01")
        assert r["language"] == (lang["b252"] if lang and lang["b252"] is not None else "")
        main = first(src["mainsubject"], lambda x: x["b191"] == "26")
        code = main["b069"] if main else None
        if code and len(code) == 5 and code.endswith("0"):
            code = code[:4]
        assert r["subject"] == lead_int(code)
