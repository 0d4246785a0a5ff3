"""Top matches against scores of all pairs."""

from __future__ import annotations

import random

from shelfspark.llm import topk


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    rng = random.Random(2)
    vectors = [(i, [rng.choice([0, 0, 1, -2, 3]) for _ in range(rng.choice([0, 5, 6]))]) for i in range(160)]
    vectors += [(160, vectors[3][1]), (161, [2**31, -2**30, 7])]
    odd = [(900, None), (901, [1, None]), (None, [1, 2])]
    table = spark.createDataFrame([(i, w, 1) for i, w in vectors + odd], "vec_id long, weights array<long>, score int")
    got = {}
    for r in topk.top_matches(table.repartition(3), table.where("vec_id % 10 = 0"), 8).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for query, weights in vectors:
        if query % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(weights, w)), i) for i, w in vectors if i != query)[:8]
            assert got.pop(query) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert not got
    few = table.where("vec_id < 3")
    assert topk.top_matches(few, few, 8).count() == 6 and topk.top_matches(few.limit(0), few, 8).count() == 0
