"""Personal identifiers in text: known kinds by pattern, further ones by their context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and check. They then serve as seeds: the words before them become
lexical patterns, and a graph joins each pattern with the values it precedes.
A pattern is as sure as the values it precedes, a value as sure as its best
pattern; a few rounds spread that from the seeds. Values shaped like an
identifier that follow a sure pattern are identifiers too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

# Possessive quantifiers and look-behinds keep each search linear in the text, and change no match.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_PART = "[A-Za-z]*+[0-9][0-9A-Za-z]*+"
_BRACKETS = r"[(\[][0-9]{1,6}+[)\]]"
# A first part that is short and stands alone is no match, so that texts full of numbers do not give one for each.
_GOES_ON = r"(?:(?<=[0-9A-Za-z][0-9A-Za-z_/-]{5})|(?=[-./_][0-9A-Za-z(\[]| [0-9A-Z(\[]|[(\[][0-9]{1,6}[)\]]))"
#: What may be an unseen identifier: parts with digits, joined by single separators or brackets. Letters alone may
#: stand before or between them. After a space only capitals and digits go on, and only if the part before is short.
_CANDIDATE_START = (
    rf"(?<![0-9A-Za-z])\+?(?:{_BRACKETS}(?=[ ./-]?[A-Za-z]{{0,8}}[0-9])|(?:[A-Za-z]++[-/_]){{0,3}}+{_PART}{_GOES_ON})")
_CANDIDATE_REST = (
    rf"(?:(?<=[)\]])[ ./-]?{_PART}"
    rf"|(?:[-/_][A-Za-z]{{1,12}}+(?![0-9A-Za-z])){{0,2}}+[-./_]{_PART}"
    rf"|(?<![0-9A-Za-z]{{7}})(?:[ ./-]?{_BRACKETS}|(?: [A-Z]{{4}}(?= [0-9]))?+ [A-Z]{{0,3}}+[0-9][0-9A-Z]*+(?![a-z]))"
    r"){0,%d}+(?:-[A-Za-z](?![0-9A-Za-z]))?+")
_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
KINDS = ("email", "ip", "card", "phone", "other")


def _found(text: Column, kind: str, pattern: str) -> Column:
    """All matches with their places, counted in characters from the lengths between and of the matches."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(values.alias("value"), F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    parts = parts.cast("array<struct<value:string,gap:int>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(F.coalesce(part["value"], F.lit("")))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(_SPAN).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.filter(F.aggregate(parts, none, add, lambda done: done["spans"]), lambda s: s["value"].isNotNull())


def known_spans(text: Column) -> Column:
    """Spans (kind, start, end, value) of the four known kinds, by kind, then place. Null text: none."""
    def digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    empty = F.array().cast(_SPAN)
    email = F.when(text.contains("@"), _found(text, "email", _EMAIL)).otherwise(empty)
    ip = F.when(text.rlike(_IP), F.filter(_found(text, "ip", _IP), lambda s: s["value"].rlike(
        rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"))).otherwise(empty)
    card = F.when(text.rlike("(?:[0-9][ -]?){15}[0-9]"), F.filter(_found(text, "card", _CARD), lambda s: F.length(
        digits(s["value"])).between(16, 19) & F.call_function("luhn_check", digits(s["value"])))).otherwise(empty)
    phone = F.when(text.contains("+"), F.filter(_found(text, "phone", _PHONE), lambda s: F.length(
        digits(s["value"])).between(8, 15))).otherwise(empty)
    return F.concat(email, ip, card, phone)


def _candidates(text: Column, known: Column, max_parts: int) -> Column:
    """Spans outside the known ones that look like an identifier of at least six letters and digits."""
    pattern = _CANDIDATE_START + _CANDIDATE_REST % (max_parts - 1)

    def blank(rest: Column, span: Column) -> Column:
        length = span["end"] - span["start"]
        return F.overlay(rest, F.repeat(F.lit("\n"), length), span["start"] + 1, length)

    found = _found(F.aggregate(known, text, blank), "other", pattern)
    found = F.filter(found, lambda s: F.length(F.regexp_replace(s["value"], "[^0-9A-Za-z]", "")) >= 6)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def _context(text: Column, start: Column, reach: int) -> Column:
    """The lexical pattern before a place: a label such as ``id:``, or else the two words before it.

    One that does not fit into ``reach`` characters is no pattern, because its visible end may be that of another one.
    """
    before = F.lower(F.substring(text, F.greatest(start - reach, F.lit(0)) + 1, F.least(start, F.lit(reach))))
    # A label may begin where the text begins, but not where the view is cut.
    is_cut = (start > reach) & F.substring(text, start - reach, 1).rlike(r"\S")
    label = F.regexp_extract(F.concat(F.when(is_cut, "").otherwise(" "), before), r"\s(\S*[^\s\d]\s?[=:#]\s?[\"']?)$", 1)
    return F.when(label != "", label).otherwise(F.regexp_extract(before, r"\s(\S+\s+\S+\s+)$", 1))


def find_identifiers(docs: DataFrame, rounds: int = 3, sure: float = 0.8, least_values: int = 3, reach: int = 40,
                     max_parts: int = 16) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, value) of every document, by kind, then place.

    Kinds: email, ip, card, phone, and other for values found by context. Places
    count characters; ends are exclusive. A pattern is used if it precedes at
    least ``least_values`` different values and its mean score, counting one
    unsupported value more, is ``sure``. Patterns of up to ``reach`` characters are
    learnt, and values of up to ``max_parts`` parts found. A null or empty text has no spans.
    Repeated rows stay; null ids are allowed. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    text = F.col("text")
    read = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    read = read.select("doc_id", "text", F.xxhash64("text").alias("_text"), known_spans(text).alias("known"))
    read = read.withColumn("free", _candidates(text, F.col("known"), max_parts))

    def with_context(spans: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                     s["value"].alias("value"), _context(text, s["start"], reach).alias("pattern")))

    found = read.select("doc_id", "_text", with_context("known").alias("known"), with_context("free").alias("free")).checkpoint()
    pairs = (found.select(F.explode(F.concat("known", "free")).alias("s")).where("s.pattern != ''")
             .select("s.pattern", "s.value", (F.col("s.kind") != "other").cast("double").alias("seed")).distinct().checkpoint())
    scores = pairs.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        patterns = scores.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count("*").alias("n"))
        patterns = patterns.where(F.col("n") >= least_values)
        values = pairs.join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("trust"))
        scores = pairs.join(values, "value", "left").withColumn(
            "score", F.greatest("seed", F.coalesce("trust", F.lit(0.0)))).drop("trust")
    patterns = patterns.where(F.col("trust") >= sure).select("pattern")
    more = (found.where(F.size("free") > 0).select("doc_id", "_text", F.explode(F.array_distinct("free")).alias("s"))
            .join(patterns, F.col("s.pattern") == F.col("pattern")).distinct()
            .groupBy(F.col("doc_id").alias("_doc"), F.col("_text").alias("_same"))
            .agg(F.sort_array(F.collect_list(F.struct("s.kind", "s.start", "s.end", "s.value"))).alias("more")))
    known = F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                    s["end"].alias("end"), s["value"].alias("value")))
    return found.join(more, F.expr("doc_id <=> _doc and _text = _same"), "left").select(
        "doc_id", F.concat(known, F.coalesce(F.col("more"), F.array().cast(_SPAN))).cast(_SPAN).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))

    def add(done: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        free = span["start"] >= done["at"]
        return F.struct(F.when(free, span["end"]).otherwise(done["at"]).alias("at"),
                        F.when(free, F.concat(done["text"], piece)).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(ordered, start, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
