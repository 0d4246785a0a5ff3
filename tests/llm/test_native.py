"""Sharding, url judging and source mixing on small made-up tables."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import hilbert, mixing, reputation


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2), (3, 4)])
def test_curve_visits_every_cell_in_steps_of_one(dims, bits):
    order = {hilbert.curve_place(c, bits): c for c in product(range(1 << bits), repeat=dims)}
    assert sorted(order) == list(range(1 << bits * dims))
    assert all(sum(abs(a - b) for a, b in zip(order[i], order[i + 1])) == 1 for i in range(len(order) - 1))


@pytest.mark.parametrize(("rows", "slice_rows"), [(1003, 100), (7, 100), (0, 100)])
def test_shards_are_equal_and_prunable(spark, monkeypatch, rows, slice_rows):
    monkeypatch.setattr(hilbert, "SLICE_ROWS", slice_rows)
    table = spark.range(rows).select(F.when(F.col("id") % 50 != 3, F.col("id")).alias("id"), (F.col("id") % 16).alias("a"),
                                     F.floor(F.col("id") / 64).alias("b"), F.lit(9).alias("shard"))
    got = hilbert.shard_rows(table, "id", [F.col("a"), F.col("b")], shards=40).collect()
    assert len(got) == rows
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(r)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [len(shards.get(i, [])) for i in range(40)]
    assert max(sizes) - min(sizes) <= 1 and set(shards) <= set(range(40))
    if rows > 1000:
        for column in "ab":
            assert sum(any(r[column] == 5 for r in s) for s in shards.values()) <= 16


def test_quantisers_cover_odd_values(spark):
    row = spark.range(1).select(hilbert.by_magnitude(F.lit(None).cast("long"), 4), hilbert.by_magnitude(F.lit(1 << 60), 4),
                                hilbert.by_magnitude(F.lit(-5), 4), hilbert.by_hash(F.lit(None).cast("string"), 4)).first()
    assert row[0] == 0 and row[1] == 15 and row[2] == 0 and 0 <= row[3] < 16


def test_url_parts_and_rules(spark):
    # Made-up urls.
    want = {
        "https://WWW.Example.net/en/a?x#y": ("www.example.net", "/en/a", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://notexample.com/de/x": ("notexample.com", "/de/x", None, "allow"),
        "http://a.example.com/de/x\ny": ("a.example.com", "/de/x\ny", "example.com/de/", "block"),
        "x://a.org?u=://b.net/": ("a.org", "", None, "allow"), "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "://": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(want)], "page_id long, url string, host int")
    none = spark.createDataFrame([], "url string, is_bad boolean")
    got = reputation.judge_urls(pages, none, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"])
    assert [tuple(r)[1:5] for r in got.orderBy("page_id").collect()] == list(want.values())
    assert reputation.judge_urls(pages.limit(0), none, ["net/"]).count() == 0


def test_reputation_falls_back_level_by_level(spark):
    # Made-up hosts: all pages of bad.io are bad, one host there has few labels and one has none.
    labelled = [("a.bad.io", 1, 40), ("b.bad.io", 1, 2), ("a.good.io", 0, 50), ("b.good.io", 0, 1), ("c.ok.org", 0, 60)]
    outcomes = spark.createDataFrame([(f"http://{h}/{i}", bool(b)) for h, b, n in labelled for i in range(n)] + [(None, None)],
                                     "url string, is_bad boolean")
    hosts = ["a.bad.io", "b.bad.io", "new.bad.io", "new.good.io", "new.io", "new.org", "else.where"]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    got = {r.host: r for r in reputation.judge_urls(pages, outcomes).collect()}
    assert [h for h in hosts if got[h].verdict == "block"] == ["a.bad.io", "b.bad.io", "new.bad.io"]
    assert got["new.good.io"].bad_share < got["new.io"].bad_share < got["new.bad.io"].bad_share
    assert got["new.org"].bad_share < got["else.where"].bad_share


def water_fill(sizes, weights, most):
    """Targets by repeated redistribution."""
    total, capped = sum(sizes.values()), {}
    while True:
        left = total - sum(capped.values())
        open_ = {s: weights[s] for s in sizes if s not in capped}
        targets = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        above = {s: most * sizes[s] for s in open_ if targets[s] > most * sizes[s]}
        if not above:
            return {**targets, **capped}
        capped |= above


@pytest.mark.parametrize("slice_rows", [10_000, 5])
def test_mix_meets_targets(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
    rows = [(i, "w " * (i % 13), s, 0) for i, s in enumerate(["a"] * 200 + ["b"] * 10 + ["c"] * 30 + [None] * 5 + ["é"] * 3)]
    rows += [(500, None, "a", 0), (500, None, "a", 0), (None, "x y", "a", 0), (501, " \t", "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    weights = mixing.turning_weights(docs, [1, 2, 3])
    got = mixing.mix_documents(docs, weights).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_documents(docs.repartition(3), weights).collect()))
    weight = {r.source: r.weight for r in weights.collect()}
    assert [weight[s] for s in ("a", "b", "c", "empty", "é", None)] == [1, 2, 3, 1, 2, 3]
    sizes = {s: sum(r.size for r in got if r.source == s) for s in weight}
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size and r.source_size == sizes[r.source] for r in got)
    for source, target in water_fill(sizes, weight, 3).items():
        own = [r for r in got if r.source == source]
        assert abs(own[0].target - target) < 1e-6 and abs(sum(r.taken for r in own) - target) <= 1
    assert mixing.mix_documents(docs.limit(0), weights).count() == 0


def test_sites_under_a_long_suffix_have_their_own_domain(spark):
    outcomes = spark.createDataFrame([(f"www{i % 5}.{site}.co.uk", site == "bad") for i in range(40) for site in ("bad", "good")],
                                     "host string, is_bad boolean")
    hosts = spark.createDataFrame([("new.bad.co.uk",), ("new.good.co.uk",), ("co.uk",)], "host string")
    shares = {r.host: r.bad_share for r in reputation.host_reputation(hosts, outcomes).collect()}
    assert shares["new.bad.co.uk"] > 0.8 > 0.2 > shares["new.good.co.uk"]
