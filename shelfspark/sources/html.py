"""HTML description documents: EAN and body text per document.

Description files are loose HTML (upper-case tags, unclosed ``<P>``,
entities), not XML, so they are parsed with Python's ``html.parser`` inside
``mapInArrow``: Spark splits the documents across tasks and Arrow moves
them in batches; the parser is a small per-document helper.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

STATUS_OK = "ok"
STATUS_DROPPED = "dropped"
STATUS_QUARANTINE = "quarantine"

#: Characters trimmed from both ends of the body text.
TEXT_TRIM = " \t\n\r\x00\x0b"

EXTRACTED_SCHEMA = "archive string, position int, member string, status string, ean string, text string"

#: Documents parsed at once; a worker holds no more of them than that besides the batch it reads.
PIECE_DOCUMENTS = 256

#: Hash values that document keys are told apart by when repeats are looked for, a power of two; bounds what goes to every task.
KEY_HASHES = 1 << 16


class _DescriptionParser(HTMLParser):
    """Collects meta name/content pairs and the text content of ``<body>``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.metas: list[tuple[str | None, str | None]] = []
        self.in_body = False
        self.seen_body = False
        self.in_head = False
        self.body_text: list[str] = []
        self.loose_text: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "meta":
            values = {}
            for key, value in attrs:
                values.setdefault(key, value)
            self.metas.append((values.get("name"), values.get("content")))
        elif tag == "body":
            self.in_body = True
            self.seen_body = True
        elif tag == "head":
            self.in_head = True

    def handle_endtag(self, tag):
        if tag == "body":
            self.in_body = False
        elif tag == "head":
            self.in_head = False

    def handle_data(self, data):
        if self.in_body:
            self.body_text.append(data)
        elif not self.in_head and not self.seen_body:
            self.loose_text.append(data)


def parse_description(html: str | None) -> tuple[str, str | None, str | None]:
    """``(status, ean, text)`` of one document.

    A ``LIBRI`` meta drops the document; without an ``EAN`` meta it goes to
    quarantine; otherwise the EAN is the content of the last ``EAN`` meta and
    the text is the body's text content, entities decoded, ends trimmed.
    Meta names match exactly; tag and attribute names in any case.
    """
    parser = _DescriptionParser()
    parser.feed(html or "")
    parser.close()
    names = [name for name, _ in parser.metas]
    if "LIBRI" in names:
        return STATUS_DROPPED, None, None
    eans = [content for name, content in parser.metas if name == "EAN"]
    if not eans:
        return STATUS_QUARANTINE, None, None
    text = "".join(parser.body_text if parser.seen_body else parser.loose_text)
    return STATUS_OK, eans[-1] if eans[-1] is not None else "", text.strip(TEXT_TRIM)


def _extract_batches(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE_DOCUMENTS):
            piece = batch.slice(at, PIECE_DOCUMENTS)
            parsed = zip(*(parse_description(h.as_py()) for h in piece.column("html")))
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(c) for c in ("archive", "position", "member")), *(pa.array(values, pa.string()) for values in parsed)],
                names=["archive", "position", "member", "status", "ean", "text"])


def parse_documents(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``, parsed where it is read: archive, position, member, status, EAN and body text."""
    ship_package(pages.sparkSession)
    return pages.select("archive", "position", "member", "html").mapInArrow(_extract_batches, EXTRACTED_SCHEMA)


def _drop_repeats(pages: DataFrame) -> DataFrame:
    """One document per archive and position.

    Repeats are rare and documents are long, so the keys alone are compared
    first. Only documents whose key shares its hash with a repeated key then
    move between tasks; all others stay where they are read.
    """
    key = ["archive", "position"]
    # Never null, so no null filter tells the two reads of the documents below apart: a shuffle under them is written once.
    key_hash = F.xxhash64(*key).bitwiseAND(F.lit(KEY_HASHES - 1)).alias("_key_hash")
    repeated = F.broadcast(pages.groupBy(*key).count().where("count > 1").select(key_hash).distinct())
    hashed = pages.select("*", key_hash)
    single = hashed.join(repeated, "_key_hash", "left_anti")
    return single.unionByName(hashed.join(repeated, "_key_hash", "left_semi").dropDuplicates(key)).drop("_key_hash")


def extract_descriptions(pages: DataFrame) -> DataFrame:
    """One row per document, as :func:`parse_documents` gives it.

    Exact repeats of a document (same archive and position) collapse first,
    before any parsing work.
    """
    return parse_documents(_drop_repeats(pages))


def latest_descriptions(extracted: DataFrame, keep_position: bool = False) -> DataFrame:
    """Per EAN the text of the last document in arrival order (archive, then position).

    ``max`` over ``(archive, position, ...)`` is partially aggregated, so an
    EAN with many documents leaves each map task as one row.
    """
    ok = extracted.filter(F.col("status") == STATUS_OK)
    best = ok.groupBy("ean").agg(F.max(F.struct("archive", "position", "member", "text")).alias("w"))
    extra = [F.col("w.position").alias("position")] if keep_position else []
    return best.select("ean", F.col("w.text").alias("text"), F.col("w.member").alias("member"),
                       F.col("w.archive").alias("archive"), *extra)
