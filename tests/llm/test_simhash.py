"""Fingerprints bit by bit, and near duplicates against a comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from shelfspark.llm import simhash


def by_every_bit(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest document reachable from each, over all pairs within 4 bits."""
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            if low < label[a]:
                label[a], changed = low, True
    return label


def texts(rng):
    base = [f"w{rng.randrange(999)}" for _ in range(400)]
    rows = [None, "", " \n", "a", "A b", "a  b c", "Ü x y z q", "word " * 300]
    for _ in range(60):
        near = list(base)
        for _ in range(rng.randrange(4)):
            near[rng.randrange(len(near))] = "Changed"
        rows.append(" ".join(near))
        rows.append(" ".join(f"w{rng.randrange(999)}" for _ in range(rng.randrange(1, 50))))
    return list(enumerate(rows))


@pytest.mark.parametrize("crowd", [3, 1024])
def test_matches_all_pairs(spark, crowd):
    rows = texts(random.Random(5))
    want = {d: by_every_bit(t, 4) for d, t in rows}
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows] + [(None, "a", "x")], "doc_id long, text string, component string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs.repartition(3), crowd=crowd).collect()}
    groups = components(want)
    assert got == {d: (want[d], groups[d]) for d in want}
    assert len(set(groups.values())) < len(groups) - 40


def test_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "a b"), (7, "a b"), (3, "A B")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()) == [(3, 3), (7, 3), (7, 3)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_keys_meet_up_to_the_limit():
    rng = np.random.default_rng(1)
    for differ in range(5):
        for _ in range(50):
            a = rng.integers(0, 2**64, dtype=np.uint64)
            b = a ^ np.uint64(sum(1 << int(i) for i in rng.choice(64, differ, replace=False)))
            for keys in (simhash.half_keys, simhash.whole_keys):
                assert np.intersect1d(keys(np.array([a]))[0], keys(np.array([b]))[0]).size
