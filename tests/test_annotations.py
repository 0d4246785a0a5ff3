"""Description, media and image jobs against reference SQL, models and made-up documents."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from shelfspark.plans import annotation_jobs as jobs
from shelfspark.sources.html import extract_descriptions, parse_description

from .conftest import assert_matches_sql, sf_dir

SQL_CASES = [
    ("compact_annotations", jobs.compact_annotations, jobs.COMPACT_ANNOTATIONS_SQL),
    ("read_media_links", jobs.read_media_links, jobs.READ_MEDIA_LINKS_SQL),
    ("best_media", jobs.best_media, jobs.BEST_MEDIA_SQL),
    ("ingest_image_files", jobs.ingest_image_files, jobs.INGEST_IMAGE_FILES_SQL),
    ("resolve_images", jobs.resolve_images, jobs.RESOLVE_IMAGES_SQL),
    ("find_orphan_media", jobs.find_orphan_media, jobs.FIND_ORPHAN_MEDIA_SQL),
    ("ingest_media_feed", jobs.ingest_media_feed, jobs.INGEST_MEDIA_FEED_SQL),
    ("media_patch_report", jobs.media_patch_report, jobs.MEDIA_PATCH_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    folder = sf_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_parse_description_cases():
    # made-up description documents in the feed's loose HTML style
    doc = ('<HTML><HEAD><META NAME="TYPE" CONTENT="KTEXT"><meta name="EAN" content="111">'
           '<META NAME="EAN" CONTENT="9783406451522"></HEAD>\n<BODY>\n  <P>Erste &auml;  Zeile &quot;q&quot;'
           '\n<P>&lt;p&gt;zwei</BODY></HTML>')
    assert parse_description(doc) == ("ok", "9783406451522", 'Erste ä  Zeile "q"\n<p>zwei')
    assert parse_description('<HTML><META NAME="LIBRI" CONTENT="x"><META NAME="EAN" CONTENT="1"><BODY>t</BODY>')[0] \
        == "dropped"
    assert parse_description("<HTML><BODY>no ean</BODY></HTML>") == ("quarantine", None, None)
    assert parse_description('<META NAME="ean" CONTENT="1"><BODY>x</BODY>')[0] == "quarantine"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_description_feed_keeps_last_document_per_ean(spark, scale):
    folder = sf_dir(scale)
    pages = pq.read_table(f"{folder}/description_pages.parquet").to_pylist()
    latest = {}
    for page in sorted(pages, key=lambda p: (p["archive"], p["position"])):
        status, ean, text = parse_description(page["html"])
        if status == "ok":
            latest[ean] = (text, page["member"], page["archive"])
    got = {r["ean"]: (r["text"], r["member"], r["archive"]) for r in jobs.ingest_description_feed(spark, folder).collect()}
    assert got == latest
    extracted = jobs.extract_descriptions(spark, folder)
    assert extracted.count() == len({(p["archive"], p["position"]) for p in pages})
    attached = {r["record_id"]: r["description"] for r in jobs.attach_descriptions(spark, folder).collect()}
    for row in pq.read_table(f"{folder}/product_store.parquet").to_pylist():
        want = latest.get(row["ean"])
        assert attached[row["record_id"]] == (want[0] if want else None)


def _pages(spark, keys):
    # made-up documents, each with an EAN and a text of its own
    return spark.createDataFrame([(archive, f"{n}.HTM", position, f'<META NAME="EAN" CONTENT="{n}"><BODY>text {n}</BODY>')
                                  for n, (archive, position) in enumerate(keys)],
                                 "archive string, member string, position int, html string").repartition(3)


def test_one_document_per_archive_and_position(spark):
    keys = [("a", 1), ("a", 2), ("a", 1), (None, 1), (None, 1), ("a", None), ("a", None), (None, None), (None, None), ("b", 1)]
    pages = _pages(spark, keys).unionByName(_pages(spark, [("c", 1)] * 20)).unionByName(
        spark.createDataFrame([("d", None, 1, None), ("d", None, 1, None)], "archive string, member string, position int, html string"))
    got = [(r["archive"], r["position"]) for r in extract_descriptions(pages).collect()]
    assert len(got) == len(set(got)) and set(got) == {*keys, ("c", 1), ("d", 1)}
    assert extract_descriptions(pages.limit(0)).count() == 0


def test_documents_stay_where_they_are_read_unless_repeated(spark):
    def moves_documents(keys):
        pages = _pages(spark, keys).checkpoint()
        extracted = extract_descriptions(pages)
        assert len(extracted.collect()) == len(set(keys))
        final = extracted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        return "first(html" in final

    single = [("a", n) for n in range(50)]
    assert not moves_documents(single)
    assert moves_documents([*single, ("a", 7)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_media_feed_matches_model(spark, scale):
    folder = sf_dir(scale)
    sizes = ["original", "xl", "large", "middle", "small"]
    columns = {"CBILD": "front_url", "ABILD": "extra_url", "RUECK": "back_url"}
    entries = {(m["archive"], m["position"]): m for m in pq.read_table(f"{folder}/media_manifests.parquet").to_pylist()}
    patch = {}
    for key in sorted(entries):
        entry = entries[key]
        for media_type, column in columns.items():
            best = None
            for idx, link in enumerate(entry["link"] or []):
                if link["type"] != media_type or link["size"] not in sizes:
                    continue
                rank = (sizes.index(link["size"]), -idx)
                if best is None or rank < best[0]:
                    best = (rank, link["url"])
            if best:
                url = best[1].replace("$$URL$$", jobs.DEFAULT_MEDIA_BASE_URL).replace("$$USER$$", jobs.DEFAULT_MEDIA_USER)
                patch.setdefault(entry["docid"], {})[column] = url
    now = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    got = {r["record_id"]: r for r in jobs.ingest_media_feed(spark, folder, now=now).collect()}
    stored = pq.read_table(f"{folder}/product_store.parquet").to_pylist()
    assert len(got) == len(stored)
    for row in stored:
        new = {c: patch.get(row["record_id"], {}).get(c, row[c]) for c in columns.values()}
        r = got[row["record_id"]]
        assert {c: r[c] for c in columns.values()} == new
        assert r["changed"] == any(new[c] != row[c] for c in columns.values())


def test_orphans_and_images(spark):
    folder = sf_dir("odd")
    stored = {r["path"]: r for r in jobs.ingest_image_files(spark, folder).collect()}
    gtins = {r["gtin"] for r in pq.read_table(f"{folder}/listings.parquet").to_pylist()}
    import re
    want = set()
    for path in stored:
        m = re.fullmatch(r"EAN_([0-9]{10,13})\.(jpg|JPG)", path.split("/")[-1])
        if m and m.group(1) not in gtins:
            want.add((path, m.group(1)))
    got = {tuple(r) for r in jobs.find_orphan_media(spark, folder).collect()}
    assert got == want
    images = {r["record_id"]: r for r in jobs.resolve_images(spark, folder).collect()}
    for row in pq.read_table(f"{folder}/product_store.parquet").to_pylist():
        r = images[row["record_id"]]
        want_cover = row["front_url"] or ("http://media.example.com/" + row["record_id"] + ".jpg"
                                          if row["record_id"] + ".jpg" in stored else "")
        assert r["cover_url"] == want_cover
        assert r["second_url"] == (row["back_url"] or row["extra_url"] or None)


def test_render_content_runs(spark):
    rows = jobs.render_content(spark, sf_dir("sf0.001")).collect()
    assert rows and all(r["content"] is not None and not r["content"].startswith(" ") for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_description_quarantine_matches_model(spark, scale):
    folder = sf_dir(scale)
    reasons = {"dropped": "internal", "quarantine": "no_ean"}
    want = {}
    for page in pq.read_table(f"{folder}/description_pages.parquet").to_pylist():
        status = parse_description(page["html"])[0]
        if status in reasons:
            want[(page["archive"], page["position"])] = (page["member"], reasons[status])
    rows = jobs.description_quarantine(spark, folder).collect()
    assert len(rows) == len(want)
    assert {(r["archive"], r["position"]): (r["member"], r["reason"]) for r in rows} == want
