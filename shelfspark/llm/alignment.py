"""Alignment of two tokenizers' tokens over the bytes of the same text.

Tokens and bytes form incidence matrices, kept as compressed rows. The row
product of one tokenizer's matrix with the other's transpose links tokens that
share bytes. Where linked tokens end at the same byte, the text is cut into
groups; the row product of the token-group matrices then links the tokens that
close the same group.

How often an id pair is linked in the whole corpus is counted once per slice of
documents, so the counting moves the distinct pairs of a slice, not its links.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir, ship_package
from .arrow import slices

#: How the byte-level tokenizer splits a text before it joins bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are encoded and aligned at once.
PART_CHARS = 1 << 19
#: Tokens of short texts that are aligned together.
TOKENS_AT_ONCE = 1 << 17
#: Bytes of text that share a list of id pairs; their groups take several times as much.
SLICE_BYTES = 2 << 20
#: A space between letters: both tokenizers begin a token there.
_CUT = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")

ALIGNED = ("doc_id long, slice long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links binary, pairs binary, pair_counts binary")


class Rows(NamedTuple):
    """A sparse matrix of ones: row ``i`` holds ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def incidence(columns: np.ndarray) -> Rows:
    """A matrix with one entry in each row."""
    return Rows(np.arange(len(columns) + 1), columns)


def transposed(rows: Rows, width: int) -> Rows:
    owners = np.repeat(np.arange(len(rows.starts) - 1), np.diff(rows.starts))
    return Rows(np.concatenate(([0], np.cumsum(np.bincount(rows.columns, minlength=width)))),
                owners[np.argsort(rows.columns, kind="stable")])


def row_product(a: Rows, b: Rows, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each entry of ``a`` times ``b``: a row gathers the rows of ``b`` that its columns name."""
    owners = np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts))
    sizes = np.diff(b.starts)[a.columns]
    spots = np.repeat(b.starts[a.columns] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    cells = np.sort(np.repeat(owners, sizes) * width + b.columns[spots], kind="stable")
    cells = cells[np.concatenate(([True], cells[1:] != cells[:-1]))] if len(cells) else cells
    return cells // width, cells % width


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group of each token of both tokenizers, and the tokens that each link ties.

    The sizes are the tokens' bytes; both sequences cover the same bytes.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    size = int(a_ends[-1])
    a_bytes = Rows(np.concatenate(([0], a_ends)), np.arange(size))
    b_bytes = Rows(np.concatenate(([0], b_ends)), np.arange(size))
    a, b = row_product(a_bytes, transposed(b_bytes, size), len(b_ends))
    cuts = a_ends[a[a_ends[a] == b_ends[b]]]
    a_groups, b_groups = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    a_last, b_last = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
    closing_a, closing_b = incidence(a_groups[a_last]), incidence(b_groups[b_last])
    i, j = row_product(closing_a, transposed(closing_b, len(cuts)), len(b_last))
    return a_groups, b_groups, a_last[i], b_last[j]


class _Tokenizers:
    """Both tokenizers, the bytes of their tokens, and every id as text with each character that can follow it."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
        self.a_bytes = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            self.a_bytes[rank] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_sizes = np.array(list(map(len, self.a_bytes)))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.n = max(len(self.a_bytes), len(self.b_bytes))
        self.names = np.array([f"{i}{after}" for after in ",|;" for i in range(self.n)], object)

    def encode(self, part: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers, or None if the tokens do not hold the text's bytes."""
        a, b = self.a.encode_to_numpy(" " + part), self.b.encode(part)
        whole = b" " + part.encode()
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) == whole == b"".join(map(self.b_bytes.__getitem__, b)):
            return a.astype(np.int64), np.array(b, np.int64)
        return None

    def aligned(self, texts: list[str | None], part_chars: int) -> list[tuple[int, int, str, np.ndarray]]:
        """For each text: tokens of both, the groups as text, and the id pair of each link, one per group."""
        found = [([0, 0], [], [np.empty(0, np.int64)]) for _ in texts]
        held, size = [], 0
        for place, text in zip(found, texts, strict=True):
            coded = [self.encode(part) for part in parts(text or "", part_chars)]
            if all(ids is not None for ids in coded):
                held += [(place, *ids) for ids in coded]
                size += sum(len(a) for a, _ in coded)
            if size > TOKENS_AT_ONCE:
                self._align(held)
                held, size = [], 0
        if held:
            self._align(held)
        return [(*counts, "".join(groups)[:-1], np.concatenate(links)) for counts, groups, links in found]

    def _align(self, held: list[tuple]) -> None:
        """Align parts of texts as one run of bytes; both tokenizers end a token where a part ends."""
        a, b = np.concatenate([ids for _, ids, _ in held]), np.concatenate([ids for *_, ids in held])
        a_groups, b_groups, i, j = align(self.a_sizes[a], self.b_sizes[b])
        # The first tokenizer's ids come first in a group; the last id of each side is followed by another sign.
        after_a, after_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        after_a[i], after_b[j] = self.n, 2 * self.n
        order = np.argsort(np.concatenate((2 * a_groups, 2 * b_groups + 1)), kind="stable")
        signs = self.names[np.concatenate((a + after_a, b + after_b))[order]]
        a_ends = np.cumsum([len(ids) for _, ids, _ in held])
        ends = a_ends + np.cumsum([len(ids) for *_, ids in held])
        links = np.split(a[i] << 32 | b[j], np.searchsorted(i, a_ends[:-1]))
        for ((counts, groups, pairs), own_a, own_b), own_signs, own_links in zip(held, np.split(signs, ends[:-1]), links, strict=True):
            counts[0] += len(own_a)
            counts[1] += len(own_b)
            groups.append("".join(own_signs.tolist()))
            pairs.append(own_links)


def parts(text: str, size: int) -> Iterator[str]:
    """The text in parts that both tokenizers encode as they encode the whole; the space between two parts is left out."""
    at = 0
    while len(text) - at > size and (cut := _CUT.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.end()
    if text:
        yield text[at:]


@lru_cache(maxsize=1)
def _tokenizers(ranks: bytes, model: bytes) -> _Tokenizers:
    return _Tokenizers(ranks, model)


def align_documents(docs: DataFrame, ranks_file: str, model_file: str, part_chars: int = PART_CHARS) -> DataFrame:
    """Tokens, groups and links of every document.

    The first tokenizer (a file of byte ranks) reads a space and the text, the
    second (a SentencePiece model that adds the space itself) the text; strings
    that name special tokens are plain text to both. ``groups`` lists the ids:
    ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, and texts that a
    tokenizer changes, have no tokens: counts of 0 and an empty ``groups``.
    Repeated rows give one row each. Columns other than ``doc_id`` and ``text``
    are not read. An empty table gives no rows. Longer texts are handled in parts
    of about ``part_chars`` characters, which bounds the memory. The last four columns hold the
    links packed for :func:`link_counts`; a slice of documents shares one list
    of id pairs, which stands in the slice's first row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_file, "rb") as ranks, open(model_file, "rb") as model:
        files = spark.sparkContext.broadcast((ranks.read(), model.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*files.value)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, size=SLICE_BYTES)):
            found = both.aligned(batch.column("text").to_pylist(), part_chars)
            links = [f[3] for f in found]
            pairs, places, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            ends = np.cumsum([len(x) for x in links])
            rest = [None] * (len(found) - 1)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([first + number] * len(found), pa.int64()),
                *(pa.array([f[c] for f in found], pa.int64()) for c in range(2)), *[pa.array([len(x) for x in links], pa.int64())] * 2,
                pa.array([f[2] for f in found], pa.string()),
                pa.array([p.astype("<u4").tobytes() for p in np.split(places, ends[:-1])], pa.binary()),
                pa.array([pairs.astype("<i8").tobytes(), *rest], pa.binary()),
                pa.array([counts.astype("<i8").tobytes(), *rest], pa.binary()),
            ], names=["doc_id", "slice", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "pairs", "pair_counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``n`` and ``is_best``: links of each id pair in the corpus, and whether no pair of ``b`` has more."""
    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs").to_pylist(), batch.column("pair_counts").to_pylist(), strict=True):
                pairs = np.frombuffer(pairs, "<i8")
                yield pa.RecordBatch.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array(pairs.astype(np.int32)),
                                                  pa.array(np.frombuffer(counts, "<i8"))], names=["a", "b", "n"])

    lists = aligned.where("pairs is not null").select("pairs", "pair_counts")
    totals = lists.mapInArrow(unfold, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    return totals.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("is_best"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """Rows of :func:`align_documents` with ``n_best`` and ``count_sum`` in place of the packed links.

    ``count_sum`` adds up, over a document's links, how often the corpus links
    their id pair; ``n_best`` counts the links whose pair is the most frequent
    of its second id. Other columns stay as they are.
    """
    shared_dir(aligned.sparkSession)
    aligned = aligned.checkpoint()
    kept = [c for c in aligned.columns if c not in ("slice", "links", "pairs", "pair_counts")]
    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema

    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, pairs in zip(batch.column("slice").to_pylist(), batch.column("pairs").to_pylist(), strict=True):
                pairs = np.frombuffer(pairs, "<i8")
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(pairs), name)), pa.array(np.arange(len(pairs), dtype=np.int32)),
                    pa.array((pairs >> 32).astype(np.int32)), pa.array(pairs.astype(np.int32))], names=["slice", "place", "a", "b"])

    asked = aligned.where("pairs is not null").select("slice", "pairs").mapInArrow(list_pairs, "slice long, place int, a int, b int")
    answers = asked.join(pair_counts(aligned), ["a", "b"]).select("slice", "place", "n", "is_best")

    def add_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["place"].to_numpy())
        n, best = counts["n"].to_numpy()[order], counts["is_best"].to_numpy()[order]
        links = [np.frombuffer(x, "<u4") for x in rows["links"].to_pylist()]
        return (rows.select(kept).append_column("n_best", pa.array([int(best[x].sum()) for x in links], pa.int64()))
                .append_column("count_sum", pa.array([int(n[x].sum()) for x in links], pa.int64())))

    return aligned.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(add_up, schema)
