"""Exact similarity join of documents on the Jaccard index of their word shingles.

1. Shingles are counted over all documents. A document that shares less of its
   set with others than a similar pair must have in common is similar to none;
   most documents end here, also those that merely hold a common passage.
2. Equal shingle sets become one.
3. Every remaining set is split by hash into more parts than two similar sets can
   differ in, so two similar sets agree in at least one part. Sets that agree in
   a part fall into one family; no link leaves a family.
4. Within a family, similar sets are put into groups and each group stores the
   union of its tokens. A set's overlap with the union bounds its overlap with
   any member, and only groups that reach the needed overlap are opened.
5. Links found that way are joined into connected components.

No step lists the pairs of a group, and a frequent shingle alone makes no candidates.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir, ship_package
from .arrow import deal, slices, unpack
from .components import connected_components
from .words import mix, shingle_set, word_hashes

#: Tokens of one family that are compared in one task; larger families take several.
FAMILY_TOKENS = 1 << 21
_GROUP = 16
_SALTS = 16


@lru_cache(maxsize=None)
def _size_class(number: int, percent: int) -> tuple[int, int, int, int]:
    """First size, largest size, largest similar size and most differing tokens of a class of set sizes."""
    first = 1
    for _ in range(number):
        first = max(first + 1, first * 3 // 2)
    last = max(first + 1, first * 3 // 2) - 1
    partner = last * 100 // percent
    return first, last, partner, (last + partner) * (100 - percent) // (100 + percent)


@lru_cache(maxsize=None)
def _parts(number: int, percent: int) -> int:
    """Parts of a class: one more than can differ, and room for parts that hold no token."""
    first, _, _, differ = _size_class(number, percent)
    parts = differ + 1
    for _ in range(20):
        empty = parts * np.exp(-first / parts)
        parts = differ + 1 + int(np.ceil(empty + 4 * np.sqrt(empty) + 2))
    return parts


def part_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted token set; two sets with a Jaccard index of ``percent`` or more share a key."""
    keys, number = [], 0
    while _size_class(number, percent)[1] < len(tokens):
        number += 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)))
    while number >= 0 and _size_class(number, percent)[2] >= len(tokens) > 0:
        parts = _parts(number, percent)
        step = (1 << 64) // parts + 1
        cuts = np.searchsorted(tokens, np.array([i * step for i in range(1, parts)], np.uint64))
        cuts = np.concatenate(([0], cuts, [len(tokens)]))
        filled = cuts[1:] > cuts[:-1]
        if parts - filled.sum() > parts - 1 - _size_class(number, percent)[3]:
            filled[:] = True
        names = mix(np.arange(parts, dtype=np.uint64) + np.uint64((number + 1) << 32))
        keys.append(mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ names)[filled])
        number -= 1
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _first_holders(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest document of each, and the links from it to the others."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    lead = docs[new][np.cumsum(new) - 1]
    other = docs != lead
    links = np.stack((lead[other], docs[other]), axis=1)
    return keys[new], docs[new], np.unique(links, axis=0) if len(links) else links


def _shared_shingles(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``shingles`` (a name for the set) and ``n_shared``: how many another row holds too.

    A shingle travels as four bytes within its bucket, next to the two-byte place of its document in a slice of the
    input. Two shingles that clash there count as shared, so ``n_shared`` may be too high, never too low.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = [("slice", pa.int64()), *((c, pa.binary()) for c in ("owners", "ids", "sizes", "names"))]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches)):
            sets = [shingle_set(w, shingle) for w in word_hashes(batch.column("text").to_pylist(), lower=True)]
            sizes = np.array([len(s) for s in sets])
            names = b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets)
            tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype="<u2"), sizes)
            bucket = tokens % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            tokens, owners = (tokens // np.uint64(buckets)).astype("<u4")[order], owners[order]
            found, starts = np.unique(bucket[order], return_index=True)
            rows = [{"bucket": b, "slice": task + number, "tokens": t.tobytes(), "owners": o.tobytes()}
                    for b, t, o in zip(found.tolist(), np.split(tokens, starts[1:]), np.split(owners, starts[1:]), strict=False)]
            rows.append({"bucket": number % buckets, "slice": task + number, "names": names, "sizes": sizes.astype("<i8").tobytes(),
                         "ids": batch.column("doc_id").to_numpy().astype("<i8").tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("bucket", pa.int32()), ("tokens", pa.binary()), *packed]))

    def meet(table: pa.Table) -> pa.Table:
        heads = table.filter(pc.is_valid(table["ids"])).select([c for c, _ in packed])
        table = table.filter(pc.is_valid(table["tokens"]))
        tokens, owners = unpack(table["tokens"], "<u4"), unpack(table["owners"], "<u2")
        order = np.argsort(tokens, kind="stable")
        same = np.concatenate(([False], tokens[order][1:] == tokens[order][:-1], [False]))
        shared = np.zeros(len(tokens), bool)
        shared[order] = (same[1:] | same[:-1])[:len(tokens)]
        ends = np.cumsum(pc.binary_length(table["tokens"]).to_numpy() // 4)[:-1]
        rows = [{"slice": s, "owners": o[m].tobytes()} for s, o, m in
                zip(table["slice"].to_pylist(), np.split(owners, ends), np.split(shared, ends), strict=False) if m.any()]
        return pa.concat_tables([heads, pa.Table.from_pylist(rows, schema=pa.schema(packed))])

    def total(table: pa.Table) -> pa.Table:
        ids, sizes = unpack(table["ids"].drop_null(), "<i8"), unpack(table["sizes"].drop_null(), "<i8")
        names = b"".join(table["names"].drop_null().to_pylist())
        shared = np.bincount(unpack(table["owners"].drop_null(), "<u2"), minlength=len(ids))
        return pa.table({"doc_id": ids, "n_shingles": sizes, "n_shared": shared, "shingles": pa.array(
            [names[16 * i:16 * i + 16] if n else None for i, n in enumerate(sizes)], pa.binary())})

    sent = docs.mapInArrow(send, "bucket int, tokens binary, slice long, owners binary, ids binary, sizes binary, names binary")
    met = sent.groupBy("bucket").applyInArrow(meet, "slice long, owners binary, ids binary, sizes binary, names binary")
    return met.groupBy("slice").applyInArrow(total, "doc_id long, n_shingles long, n_shared long, shingles binary")


def _candidates(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that join all documents sharing a part key."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [part_keys(shingle_set(w, shingle), percent)
                     for w in word_hashes(batch.column("text").to_pylist(), lower=True)]
            owners = np.repeat(batch.column("doc_id").to_numpy(), [len(k) for k in found])
            keys, leads, links = _first_holders(np.concatenate(found), owners)
            rows = [{**row, "links": b""} for row in deal(keys, buckets, docs=leads)]
            if len(links):
                rows.append({"bucket": int(links[0, 0] % buckets), "keys": b"", "docs": b"", "links": links.tobytes()})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("bucket", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary()), ("links", pa.binary())]))

    def meet(table: pa.Table) -> pa.Table:
        links = _first_holders(unpack(table["keys"], "u8"), unpack(table["docs"], "i8"))[2]
        links = np.unique(np.concatenate((links, unpack(table["links"], "i8").reshape(-1, 2))), axis=0)
        return pa.table({"a": links[:, 0].astype(np.int64), "b": links[:, 1].astype(np.int64)})

    sent = docs.mapInArrow(send, "bucket int, keys binary, docs binary, links binary")
    return sent.groupBy("bucket").applyInArrow(meet, "a long, b long")


def family_links(ids: list, sets: list[np.ndarray], percent: int, side: list[int] | None = None) -> list[tuple]:
    """Links that connect the similar sets of a family, found through a matrix of tokens and groups.

    With ``side``, only sets of different sides are compared.
    """
    order = sorted(range(len(ids)), key=lambda i: (side[i] if side else 0, len(sets[i]), int(sets[i][0]), ids[i]))
    codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    own = np.split(codes, np.cumsum([len(sets[i]) for i in order])[:-1])
    groups = [range(at, min(at + _GROUP, len(order))) for at in range(0, len(order), _GROUP)]
    cells = np.unique(np.concatenate([np.concatenate([own[i] for i in g]) * len(groups) + n
                                      for n, g in enumerate(groups)]))
    tokens, columns = cells // len(groups), cells % len(groups)
    rows = np.searchsorted(tokens, np.arange(tokens[-1] + 2))
    smallest = np.array([min(len(own[i]) for i in g) for g in groups])
    root, links = list(range(len(order))), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for q, mine in enumerate(own):
        counts = rows[mine + 1] - rows[mine]
        spots = np.repeat(rows[mine] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        bound = np.bincount(columns[spots], minlength=len(groups))
        for n in np.flatnonzero((100 + percent) * bound >= percent * (len(mine) + smallest)):
            for i in groups[n]:
                if i >= q or top(i) == top(q) or side and side[order[i]] == side[order[q]]:
                    continue
                needed = percent * (len(mine) + len(own[i]))
                if (100 + percent) * min(len(mine), len(own[i])) >= needed and \
                        (100 + percent) * len(np.intersect1d(mine, own[i], assume_unique=True)) >= needed:
                    root[top(q)] = top(i)
                    links.append((ids[order[i]], ids[order[q]]))
    return links


def _verified(docs: DataFrame, families: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between similar sets of the same family."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sets more than one band apart differ too much in size to be similar.
    band = F.floor(F.log("n_shingles") / math.log(100 / percent)).cast("long")
    # A family may hold many documents: they are spread over several tasks by salt.
    members = families.withColumn("band", band).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)))
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long")))
    bands = members.groupBy("family", "band").agg(F.sum("n_shingles").alias("tokens")).select(
        "*", (F.sum("tokens").over(Window.partitionBy("family")) <= FAMILY_TOKENS).alias("small"))
    slots = bands.select("family", "band", "small", F.when(F.col("small"), 1).otherwise(
        F.ceil(F.col("tokens") / FAMILY_TOKENS)).cast("long").alias("slots")).checkpoint()
    cell = F.when(F.col("small"), 0).otherwise(F.col("band") * (1 << 32) + F.col("slot"))
    members = members.join(slots.withColumn("salt", salts), ["family", "band", "salt"]).withColumn(
        "slot", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("slots"))).withColumn("cell", cell)
    cells = slots.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1))).select(
        "family", "small", F.when(F.col("small"), 0).otherwise(F.col("band")).alias("band"), cell.alias("cell")).distinct()
    pairs = cells.alias("l").join(cells.alias("h"), F.expr("l.family = h.family and l.cell <= h.cell and h.band - l.band <= 1"))
    pairs = pairs.select("l.family", F.col("l.cell").alias("low"), F.col("h.cell").alias("high"),
                         F.when(F.col("l.small"), F.pmod(F.xxhash64("l.family"), F.lit(buckets)))
                         .otherwise(F.xxhash64("l.family", "l.cell", "h.cell")).alias("task"))
    ends = pairs.withColumn("cell", F.explode(F.array_distinct(F.array("low", "high")))).withColumn("salt", salts)
    placed = members.select("doc_id", "family", "cell", "salt").join(ends, ["family", "cell", "salt"]).select(
        "doc_id", "family", "low", "high", "task", F.col("cell").alias("block"))

    def compare(table: pa.Table) -> pa.Table:
        rows, links = {}, []
        sets = (shingle_set(w, shingle) for w in word_hashes(table["text"].to_pylist(), lower=True))
        for family, low, high, block, doc, tokens in zip(*(table[c].to_pylist() for c in
                                                           ("family", "low", "high", "block", "doc_id")), sets, strict=True):
            rows.setdefault((family, low, high), []).append((doc, tokens, block))
        for (_, low, high), members in rows.items():
            if len(members) > 1:
                ids, tokens, side = map(list, zip(*members, strict=True))
                links += family_links(ids, tokens, percent, side if low != high else None)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    texts = docs.join(placed.hint("shuffle_hash"), "doc_id")
    return texts.groupBy("task").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest document reachable over similar ones.

    Two documents are similar when their sets of ``shingle``-word windows
    (A-Z taken as a-z) have a Jaccard index of at least ``percent`` / 100. A
    shorter text is one shingle. A null, empty or blank text has no shingle and
    is similar to nothing. Rows without ``doc_id`` are left out; rows that
    repeat an id give one row each. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")

    known = _shared_shingles(docs, shingle).checkpoint()
    firsts = known.where("shingles is not null").groupBy("shingles").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.max("n_shared").alias("n_shared"))
    # Similar sets have ``percent`` of their union in common, so at least that much of either set is shared.
    enough = F.expr(f"100 * n_shared >= {percent} * n_shingles")
    texts = docs.join(firsts.where(enough).select(F.col("first").alias("doc_id")), "doc_id", "left_semi").checkpoint()
    # Exact copies counted as sharing all; without them, fewer sets share enough.
    sharing = _shared_shingles(texts, shingle).where(enough).select("doc_id")
    families = connected_components(_candidates(texts.join(sharing, "doc_id", "left_semi"), shingle, percent)).select(
        F.col("node").alias("first"), F.col("component").alias("family"))
    families = families.join(firsts, "first").select(F.col("first").alias("doc_id"), "family", "n_shingles").checkpoint()
    linked = connected_components(_verified(texts, families, shingle, percent)).withColumnRenamed("node", "first")
    firsts = firsts.join(linked, "first", "left").select("shingles", F.coalesce("component", "first").alias("component"))
    return known.join(firsts, "shingles", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
