"""Repeated passages against a search through every window."""

from __future__ import annotations

import random
import re

import pytest

from shelfspark.llm import passages
from shelfspark.llm.words import word_hashes


def by_every_window(texts, window):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in texts}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i:i + window]), d)
    result = {}
    for d, own in words.items():
        gone = {j for i in range(len(own) - window + 1) if first[tuple(own[i:i + window])] < d
                for j in range(i, i + window)}
        result[d] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    return result


@pytest.mark.parametrize(("window", "doublings"), [(8, 0), (8, 1), (20, 2), (50, 1)])
def test_matches_every_window(spark, window, doublings):
    rng = random.Random(window)
    shared = [[f"s{rng.randrange(400)}" for _ in range(rng.choice([window - 1, window, window + 1, 3 * window]))]
              for _ in range(12)]
    texts = [(0, None), (1, ""), (2, "  "), (3, "a " * 200), (4, "a " * 150), (5, "Ä b\tc " * 60)]
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else [f"w{rng.randrange(9999)}" for _ in range(rng.randrange(30))]
                 for _ in range(rng.randrange(8))]
        texts.append((len(texts), "\n".join(" ".join(p) for p in parts)))
    texts.append((len(texts), texts[20][1]))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts] + [(None, "a " * 99, "x")],
                                 "doc_id long, text string, starts string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
           for r in passages.remove_repeated_passages(docs.repartition(4), window, doublings).collect()}
    assert got == by_every_window(texts, window)
    assert passages.remove_repeated_passages(docs.limit(0), window, doublings).count() == 0


def test_long_words_have_their_own_hashes():
    signs = "a"
    while len(signs) < 1024:  # sums of powers are equal for this sequence and its opposite
        signs += signs.translate(str.maketrans("ab", "ba"))
    other = signs.translate(str.maketrans("ab", "ba"))
    first, second, upper = (h[0] for h in word_hashes([signs, other, signs.upper()], lower=True))
    assert first == upper != second
