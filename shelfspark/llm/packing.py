"""Packing of tokenized documents into training sequences of balanced attention cost.

A piece of n tokens costs ``linear * n + quadratic * n**2``: the feed-forward
part grows with its length, attention with the square. Pieces go, from the
costliest down, to the cheapest sequence that has room for them.

Documents are packed inside their input partition, in blocks of ``BLOCK_TOKENS``
tokens, so nothing is shuffled and memory does not depend on the table's size.
A block's sequences hold exactly its tokens: full ones, and for the remainder
one sequence per power of two in it. No sequence needs padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .arrow import slices

BLOCK_TOKENS = 1 << 20
#: ``marks`` for tokenizers that cut text into runs of letters and runs of marks first.
MARKS = ".,;:!?#$%&*"
#: Encoded words a task remembers, about 200 MB.
_MAX_WORDS = 1_000_000
#: Bytes of text encoded at once: their words and ids stand in memory several times over.
_ENCODED_BYTES = 2 << 20

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken("\n", normalized=False, special=True)])
    return tokenizer, {}


def _encode_words(tokenizer, words: list[str]) -> list[bytes]:
    """Token ids of each word, none of which holds a line break.

    A call costs more than encoding a word, so the words go in as the lines of
    one text, and the line breaks' own token tells where each word's ids end.
    """
    lines = tokenizer.encode_batch_fast(["\n".join([*words, ""])], add_special_tokens=False)[0]
    ids = np.array(lines.ids, np.uint32)
    ends = np.flatnonzero(ids == tokenizer.token_to_id("\n"))
    if len(ends) != len(words):  # some tokens take in the white space after them
        return [np.array(one.ids, np.uint32).tobytes() for one in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
    stored, ends = ids.tobytes(), (4 * ends).tolist()
    return [stored[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends, strict=False)]


def encode(texts: pa.Array, definition: str, end_id: int | None, marks: str = "") -> list[np.ndarray]:
    """Token ids of each text, followed by ``end_id``; a null text is empty.

    For tokenizers that never join text across ASCII white space: each distinct
    word is encoded once, then the ids are looked up. If the tokenizer also
    never joins ``marks`` to a letter before them, they count as words of their
    own there, which leaves fewer distinct words.
    """
    tokenizer, known = _tokenizer(definition)
    texts = pc.fill_null(texts, "")
    if marks:
        texts = pc.replace_substring_regex(texts, f"([A-Za-zÀ-ÖØ-öø-ÿ])([{re.escape(marks)}])", r"\1 \2")
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times quicker than to_pylist()
    if len(known) > _MAX_WORDS:
        known.clear()
    coded = [known.get(w) for w in distinct]
    new = [i for i, ids in enumerate(coded) if ids is None]
    for at in range(0, len(new), 2_000):
        part = new[at:at + 2_000]
        for i, ids in zip(part, _encode_words(tokenizer, [distinct[i] for i in part]), strict=True):
            coded[i] = known[distinct[i]] = ids
    lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
    store = np.frombuffer(b"".join(coded), np.uint32)
    codes = words.indices.to_numpy()
    counts = lengths[codes]
    ends = np.cumsum(counts)
    begins = (np.cumsum(lengths) - lengths)[codes] - (ends - counts)
    ids = store[np.repeat(begins, counts) + np.arange(ends[-1] if len(ends) else 0)]
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    cuts = np.concatenate((np.zeros(1, np.int64), ends))[bounds]
    tail = np.array([] if end_id is None else [end_id], np.uint32)
    return [np.concatenate((ids[a:b], tail)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def forget_words(definition: str) -> None:
    """Free the words remembered by :func:`encode`; Spark keeps a Python worker for later tasks, which may need the memory."""
    _tokenizer(definition)[1].clear()


def assign(sizes: list[int], length: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts: (document, start, tokens, sequence, offset) per piece.

    A document longer than a sequence is cut into full ones and a rest. Rests
    go in descending size to the cheapest sequence with room. If none has room
    for all of a rest, the cheapest with any room takes what fits.
    """
    total = sum(sizes)
    room = np.array([length] * (total // length) + [1 << b for b in range(length.bit_length())[::-1]
                                                    if total % length >> b & 1], np.int64)
    used, cost, placed = np.zeros(len(room), np.int64), np.zeros(len(room)), []

    def put(doc: int, start: int, n: int, to: int) -> None:
        placed.append((doc, start, n, to, int(used[to])))
        used[to] += n
        room[to] -= n
        cost[to] += linear * n + quadratic * n * n

    rests, free = [], 0
    for doc, size in enumerate(sizes):
        start = 0
        while size - start >= length:
            put(doc, start, length, free)
            start, free = start + length, free + 1
        if size > start:
            rests.append((size - start, doc, start))
    for size, doc, start in sorted(rests, key=lambda x: (-x[0], x[1])):
        while size:
            fits = np.flatnonzero(room >= size)
            if not len(fits):
                fits = np.flatnonzero(room)
            to = int(fits[np.argmin(cost[fits])])
            n = min(size, int(room[to]))
            put(doc, start, n, to)
            size, start = size - n, start + n
    return placed


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int | None = 1,
                   linear: float = 1.0, quadratic: float = 1.0 / 2048, marks: str = "") -> DataFrame:
    """Cut and pack all documents into sequences of at most ``length`` tokens (a power of two).

    Returns one row per piece: its document, the ids before it there, its
    length and ids (little-endian unsigned 32-bit), the document's tokens, its
    sequence and its place there. A null or empty text holds only ``end_id``.
    A repeated row is packed again; a null ``doc_id`` stays null. Columns other
    than ``doc_id`` and ``text`` are not read. An empty table gives no rows.
    ``marks`` are characters that the tokenizer never joins to a letter before
    them (see :func:`encode`); naming them saves time and changes no ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        held: list[tuple[int | None, np.ndarray]] = []
        tokens = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held, tokens
            placed = assign([len(ids) for _, ids in held], length, linear, quadratic)
            for at in range(0, len(placed), 4096):
                rows = placed[at:at + 4096]
                yield pa.RecordBatch.from_arrays([
                    pa.array([held[d][0] for d, *_ in rows], pa.int64()),
                    pa.array([s for _, s, *_ in rows], pa.int64()),
                    pa.array([n for _, _, n, *_ in rows], pa.int64()),
                    pa.array([held[d][1][s:s + n].astype("<u4").tobytes() for d, s, n, *_ in rows], pa.binary()),
                    pa.array([len(held[d][1]) for d, *_ in rows], pa.int64()),
                    pa.array([sequence + q for *_, q, _ in rows], pa.int64()),
                    pa.array([o for *_, o in rows], pa.int64()),
                ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += 1 + max((q for *_, q, _ in placed), default=-1)
            held, tokens = [], 0

        try:
            for batch in slices(batches, size=_ENCODED_BYTES):
                coded = encode(batch.column("text"), definition.value, end_id, marks)
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coded, strict=True):
                    held.append((doc_id, ids))
                    tokens += len(ids)
                    if tokens >= BLOCK_TOKENS:
                        yield from flush()
            yield from flush()
        finally:
            forget_words(definition.value)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)
