"""Packing: every token in exactly one place, no padding, balanced cost."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from shelfspark.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_restore_every_document(spark):
    # Texts made up for the test: odd spaces, marks, accents, special-token look-alikes, a long one.
    texts = [None, "", "One two,  three!", "It's 12\tÉTÉ x <|endoftext|> y\n\n", " a", "word " * 5000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = packing.pack_documents(docs.repartition(2), TOKENIZER, length=512).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        got = [i for r in own for i in np.frombuffer(r.ids, "<u4").tolist()]
        assert got == want and {r.doc_tokens for r in own} == {len(want)}
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512 and at & (at - 1) == 0
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_workers_keep_no_words_after_a_task(spark):
    docs = spark.createDataFrame([(i, f"word{i} other{i}") for i in range(40)], "doc_id long, text string").repartition(4)
    assert packing.pack_documents(docs, TOKENIZER).count() >= 40
    with open(TOKENIZER, encoding="utf-8") as f:
        definition = f.read()

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"words": [len(packing._tokenizer(definition)[1])]})

    assert {row.words for row in docs.mapInArrow(remembered, "words long").collect()} == {0}


def test_marks_after_words_are_encoded_once():
    # Texts made up for the test: marks in every place, accents, a mark with a stroke over it, special-token look-alikes.
    texts = ["one, two. one. two, one two!", "don't.,' stop;'s e.g. 5.5% a.b,c", "é. É, İ. ñ&&& ß%%% e\u0301. a.\u0338 x", None, " , ",
             "<|endoftext|>. <|ENDOFTEXT|>, a<|endoftext|>b. end"]
    with open(TOKENIZER, encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    for marks in ("", packing.MARKS):
        packing.forget_words(definition)
        assert [ids.tolist() for ids in packing.encode(pa.array(texts), definition, 1, marks)] == want
    packing.forget_words(definition)
    packing.encode(pa.array(texts[:1]), definition, 1, packing.MARKS)
    assert set(packing._tokenizer(definition)[1]) == {"one", "two", ",", ".", "!"}
    packing.forget_words(definition)


def test_one_call_encodes_many_words(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as f:
        definition = f.read()
    tokenizer, calls = packing._tokenizer(definition)[0], []

    class Counting:
        token_to_id = tokenizer.token_to_id

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(packing, "_tokenizer", lambda _: (Counting(), {}))
    assert len(packing.encode(pa.array([" ".join(f"word{i}" for i in range(1000))]), definition, None)) == 1
    assert calls == [1]


def test_tokens_that_take_in_white_space():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.add_special_tokens([AddedToken("<gap>", rstrip=True, normalized=False)])
    tokenizer.enable_truncation(3)
    text = "one <gap> two three <gap> four"
    got = packing.encode(pa.array([text]), tokenizer.to_str(), None)[0].tolist()
    tokenizer.no_truncation()
    assert got == tokenizer.encode(text, add_special_tokens=False).ids


def test_costs_are_balanced():
    rng = np.random.default_rng(1)
    placed = packing.assign(rng.integers(1, 1500, 2000).tolist(), 2048, 1.0, 1 / 2048)
    cost = np.zeros(1 + max(p[3] for p in placed))
    fill = np.zeros(len(cost))
    for _, _, n, to, _ in placed:
        cost[to] += n + n * n / 2048
        fill[to] += n
    full = cost[fill == 2048]
    assert full.std() < 0.15 * full.mean()
