"""SimHash fingerprints and near duplicates by multi-index hashing.

Fingerprints within 4 bits of each other differ by at most 2 bits in one half or
by at most 1 in the other. So each fingerprint is entered, per half, under every
value within one bit of that half: two similar ones meet under some value, and
their complete distance is then verified.

Where more than ``CROWD`` fingerprints meet under one value, they are not compared
with each other. They are entered again under every complete value within two
bits: fingerprints that meet there are similar without a comparison, and all
similar ones meet. So a large family costs in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir, ship_package
from .arrow import deal, slices, unpack
from .components import connected_components
from .words import mix

BITS = 64
#: Most fingerprints that are compared with each other under one value.
CROWD = 1024
_HASHES_AT_ONCE = 1 << 16
#: Entries that are sorted at once.
BUCKET_ENTRIES = 1 << 21
_ONE_BIT = np.array([0, *(1 << i for i in range(32))], np.uint64)
_TWO_BITS = np.array([0, *(1 << i for i in range(BITS)), *(1 << i | 1 << j for i, j in combinations(range(BITS), 2))], np.uint64)


def fingerprint(text: str | None, shingle: int) -> int:
    """Bits that are set in over half of the shingles' 64-bit hashes; 0 without words."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        part = slice(at, at + _HASHES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts[part], ends[part], strict=True)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the same bits) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.mapInArrow(run, "doc_id long, fingerprint long")


def half_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of all values within one bit of either half, and the fingerprint that is entered there."""
    high, low = prints >> np.uint64(32), prints & np.uint64(0xFFFFFFFF)
    keys = np.concatenate(((high[:, None] ^ _ONE_BIT).ravel(), (low[:, None] ^ _ONE_BIT).ravel() | np.uint64(1 << 32)))
    return mix(keys), np.tile(np.repeat(prints, len(_ONE_BIT)), 2)


def whole_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All complete values within two bits, and the fingerprint that is entered there."""
    return mix((prints[:, None] ^ _TWO_BITS).ravel()), np.repeat(prints, len(_TWO_BITS))


def spanning(links: np.ndarray) -> np.ndarray:
    """As few of the links as connect the same fingerprints."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for a, b in links.tolist():
        if top(a) != top(b):
            root[top(b)] = top(a)
            kept.append((a, b))
    return np.array(kept, np.uint64).reshape(-1, 2)


def verified(keys: np.ndarray, prints: np.ndarray, bits: int, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between similar fingerprints with the same key, and the fingerprints under crowded keys."""
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    crowded = np.zeros(len(keys), bool)
    crowded[:-crowd] = keys[crowd:] == keys[:-crowd]
    crowded = np.isin(keys, keys[crowded])
    left = np.unique(prints[crowded])
    keys, prints = keys[~crowded], prints[~crowded]
    links, at, step = [np.empty((0, 2), np.uint64)], np.arange(len(keys)), 1
    while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= bits]
        links.append(np.stack((prints[close], prints[close + step]), axis=1))
        if sum(map(len, links)) > 1 << 20:
            links = [spanning(np.unique(np.concatenate(links), axis=0))]
        step += 1
    return spanning(np.unique(np.concatenate(links), axis=0)), left


def _met(prints: DataFrame, name_keys, join) -> DataFrame:
    """``a`` and ``b`` of the links that ``join`` finds among fingerprints with equal keys."""
    entries = prints.count() * len(name_keys(np.zeros(1, np.uint64))[0])
    buckets = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), entries // BUCKET_ENTRIES)
    schema = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("prints", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                keys, owners = name_keys(batch.column("fingerprint")[at:at + 2048].to_numpy().view(np.uint64))
                yield pa.RecordBatch.from_pylist(list(deal(keys, buckets, prints=owners)), schema=schema)

    def meet(table: pa.Table) -> pa.Table:
        links = join(unpack(table["keys"], "u8"), unpack(table["prints"], "u8")).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return prints.mapInArrow(send, "bucket int, keys binary, prints binary").groupBy("bucket").applyInArrow(meet, "a long, b long")


def _with_crowded(keys: np.ndarray, prints: np.ndarray, crowd: int) -> np.ndarray:
    """Links, followed by a loop for each fingerprint that is left to compare."""
    links, left = verified(keys, prints, 4, crowd)
    return np.concatenate((links, np.stack((left, left), axis=1)))


def _stars(keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Links from the first fingerprint under each key to the others."""
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    first = prints[new][np.cumsum(new) - 1]
    return spanning(np.unique(np.stack((first, prints), axis=1)[~new], axis=0))


def near_duplicates(docs: DataFrame, shingle: int = 4, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest document reachable over similar ones.

    Documents are similar when their fingerprints differ in at most 4 of 64
    bits. A-Z are taken as a-z; words end at ASCII white space. A text of fewer
    than ``shingle`` words is one shingle. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Rows without ``doc_id`` are
    left out; rows that repeat an id give one row each. Other columns are not
    read. An empty table gives no rows. ``crowd`` changes the way, not the result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    known = fingerprints(docs, shingle).checkpoint()
    prints = known.select("fingerprint").distinct()
    found = _met(prints, half_keys, partial(_with_crowded, crowd=crowd)).checkpoint()
    crowded = found.where("a = b").select(F.col("a").alias("fingerprint")).distinct()
    families = connected_components(found.where("a != b").unionByName(_met(crowded, whole_keys, _stars)))
    firsts = known.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(families.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    firsts = firsts.join(smallest, "component").select("fingerprint", "component_id")
    return known.join(firsts, "fingerprint").select("doc_id", "fingerprint", "component_id")
