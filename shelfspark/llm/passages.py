"""Removal of passages that repeat across documents, found by doubling window lengths.

Windows of a short length are compared first. Only where a window repeats in
another document, windows of twice the length are compared, and so on until
nothing repeats or the wanted length is reached. At the shortest length only one
window out of each run is compared: the one with the lowest hash, so equal
passages choose equal windows.

Window hashes travel in packed arrays, dealt by the lowest hash of the shortest
windows inside: equal windows share it, and so do most neighbours, so a passage
stays together however many tasks there are. Each batch settles what repeats
within it and sends one entry per window, so a passage that a third of all
documents hold costs one entry per batch, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir, ship_package
from .arrow import deal, slices, unpack
from .words import window_hashes, word_hashes

_ENTRIES = "bucket int, keys binary, hashes binary, docs binary, starts binary, found binary"


def _settle(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray, places: np.ndarray, later: bool
            ) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each window's first document, and (document, place, start) of the repeated windows.

    ``later`` counts a window as repeated only where a smaller document has it.
    """
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    group = np.cumsum(new) - 1
    first = docs == docs[new][group]
    repeated = ~first
    if not later and len(hashes):
        repeated = np.bincount(group[repeated], minlength=group[-1] + 1)[group] > 0
    return order[first], np.stack((docs[repeated], places[order[repeated]].view(np.int64), starts[order[repeated]]), axis=1)


def _repeats(texts: DataFrame, choose: Callable, later: bool) -> DataFrame:
    """``doc_id`` and packed ``starts`` of repeated windows among those that ``choose`` names.

    ``choose`` maps a text's word hashes and packed earlier starts to window hashes, their starts and their places.
    """
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("keys", "hashes", "docs", "starts", "found"))])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            earlier = batch.column("earlier").to_pylist() if "earlier" in batch.schema.names else [None] * len(batch)
            chosen = [choose(w, e) for w, e in zip(word_hashes(batch.column("text").to_pylist()), earlier, strict=True)]
            docs = np.repeat(batch.column("doc_id").to_numpy(), [len(c[0]) for c in chosen])
            hashes, starts, places = (np.concatenate(c) for c in zip(*chosen, strict=True))
            first, found = _settle(hashes, docs, starts, places, later)
            first = first[np.lexsort((starts[first], docs[first]))]
            rows = [{**row, "found": b""} for row in deal(places[first], buckets, hashes=hashes[first], docs=docs[first],
                                                          starts=starts[first].astype(np.int32))]
            if len(found):
                found[:, 1] = 0
                rows.append({"bucket": int(found[0, 0] % buckets), "keys": b"", "hashes": b"", "docs": b"", "starts": b"",
                             "found": found.tobytes()})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def meet(table: pa.Table) -> pa.Table:
        _, found = _settle(unpack(table["hashes"], "u8"), unpack(table["docs"], "i8"),
                           unpack(table["starts"], "i4").astype(np.int64), unpack(table["keys"], "u8"), later)
        found = np.concatenate((found, unpack(table["found"], "i8").reshape(-1, 3)))
        found = found[np.lexsort(found.T[::-1])]
        at = np.flatnonzero((found[1:, :2] != found[:-1, :2]).any(axis=1)) + 1
        starts = [s.astype(np.int32).tobytes() for s in np.split(found[:, 2], at)] if len(found) else []
        return pa.table({"doc_id": pa.array(found[np.concatenate(([0], at)), 0] if len(found) else [], pa.int64()),
                         "starts": pa.array(starts, pa.binary())})

    found = texts.mapInArrow(send, _ENTRIES).groupBy("bucket").applyInArrow(meet, "doc_id long, starts binary")
    return found.groupBy("doc_id").agg(F.collect_list("starts").alias("earlier"))


def _starts(packed: list[bytes] | None) -> np.ndarray:
    return np.unique(np.frombuffer(b"".join(packed or []), np.int32)).astype(np.int64)


def chosen_windows(words: np.ndarray, length: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The window with the lowest hash out of each ``run`` consecutive ones, its start, and its hash as its place."""
    hashes = window_hashes(words, length)
    if len(hashes) < run:
        return hashes[:0], np.empty(0, np.int64), hashes[:0]
    lowest = np.lib.stride_tricks.sliding_window_view(hashes, run).argmin(axis=1) + np.arange(len(hashes) - run + 1)
    starts = np.unique(lowest)
    return hashes[starts], starts, hashes[starts]


def extended_windows(words: np.ndarray, starts: np.ndarray, shorter: int, length: int, shortest: int
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``length`` that hold one of the repeated ``shorter`` windows.

    A window's place is the lowest hash of the ``shortest`` windows inside it.
    """
    hashes = window_hashes(words, length)
    marks = np.zeros(len(words) + 1, np.int64)
    np.add.at(marks, np.maximum(starts - (length - shorter), 0), 1)
    np.add.at(marks, starts + 1, -1)
    held = np.flatnonzero(np.cumsum(marks)[:len(hashes)] > 0)
    if not len(held):
        return hashes[:0], held, hashes[:0]
    inside = np.lib.stride_tricks.sliding_window_view(window_hashes(words, shortest), length - shortest + 1)
    return hashes[held], held, inside[held].min(axis=1)


def remove_repeated_passages(docs: DataFrame, window: int = 50, doublings: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    A word goes if it lies in a run of ``window`` words that also stands in a
    document with a smaller id; all runs are judged on the texts as given. The
    first length compared is ``window`` halved ``doublings`` times. Kept words
    are joined by one space. A null, empty or blank text has no words and keeps
    an empty text. Of rows that share an id, none counts as smaller than the
    other. Rows without an id are left out. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    shortest = length = window >> doublings
    run = window - length + 1
    found = _repeats(texts, lambda words, _: chosen_windows(words, length, run), later=doublings == 0)
    for level in range(1, doublings + 1):
        shorter, length = length, window >> (doublings - level)

        def extend(words: np.ndarray, earlier: list[bytes], shorter: int = shorter, length: int = length):
            return extended_windows(words, _starts(earlier), shorter, length, shortest)

        found = _repeats(texts.join(found.hint("shuffle_hash"), "doc_id"), extend, later=level == doublings)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, kept = [], [], []
            for text, earlier in zip(batch.column("text").to_pylist(), batch.column("earlier").to_pylist(), strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                counts.append(len(words))
                if earlier:
                    marks = np.zeros(len(words) + 1, np.int64)
                    starts = _starts(earlier)
                    marks[starts] += 1
                    marks[starts + window] -= 1
                    stay = np.flatnonzero(np.cumsum(marks)[:-1] == 0)
                    words = [words[i] for i in stay.tolist()]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return texts.join(found.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_text string")
