"""Quality ledger and identifiers against plain Python over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfspark.llm import identifiers, rule_ledger


def texts(seed):
    rng = random.Random(seed)
    parts = ["a", "b", "c", "é", "##", "x|y", "\n", "\n\n", "\t", "The", "𝄞", "\x0b", "word", "<b>", "1.2.3.4", "999.1.1.1", "1.2.3.4.5",
             "a@b.c", "x@y.zz_q@w.vu", "@", "a@b", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567", "+1 2", "+"]
    made = ["".join(rng.choice(parts) + rng.choice([" ", "", "  "]) for _ in range(rng.randrange(120))) for _ in range(200)]
    return [None, "", " \n", "a b c", "a b c a b c", "a " * 3000, "9" * 50_000, "x" * 50_000 + "@y.z", *made]


def measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measurements_match(spark):
    made = texts(1)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(made)], "doc_id long, text string, n_words int")
    ledger = rule_ledger.rule_ledger(docs)
    got = {r.doc_id: tuple(r)[1:] for r in ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: measure(t) for i, t in enumerate(made)}
    rows = ledger.collect()
    rules = list(rule_ledger.RULES)
    for row in rule_ledger.ablation(ledger, "v1").collect():
        bit = 1 << rules.index(row.rule)
        assert row.fails == sum(bool(r.failures & bit) for r in rows) and row.saved == sum(r.failures == bit for r in rows)
    assert rule_ledger.rule_ledger(docs.limit(0)).count() == 0


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def known(text):
    def n_digits(x):
        return len(re.sub("[^0-9]", "", x))

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) < 256 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= n_digits(x) <= 19 and luhn(re.sub("[^0-9]", "", x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= n_digits(x) <= 15)]
    return [(kind, m.start(), m.end(), m[0]) for kind, pattern, fits in kinds for m in re.finditer(pattern, text or "") if fits(m[0])]


def test_known_kinds_match(spark):
    made = [t for t in texts(2) if len(t or "") < 40_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(made)] + [(None, "a@b.c", 1)] * 2, "doc_id long, text string, spans int")
    got = [(r.doc_id, [tuple(s) for s in r.spans if s.kind != "other"]) for r in identifiers.find_identifiers(docs).collect()]
    assert len(got) == len(made) + 2
    assert {d: s for d, s in got if d is not None} == {i: known(t) for i, t in enumerate(made)}
    long = spark.createDataFrame([(0, "9" * 200_000), (1, "x" * 200_000), (2, "a.b" * 50_000 + "@c.d")], "doc_id long, text string")
    assert [len(r.spans) for r in identifiers.find_identifiers(long).orderBy("doc_id").collect()] == [0, 0, 1]


def test_context_reveals_unseen_identifiers(spark):
    # Made-up people and numbers.
    rows = [f"please write to Contact: user{i}@mail.example now" for i in range(12)] + ["the Contact: AB1234567 is new", "lot AB7654321 is old"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = identifiers.find_identifiers(docs)
    assert [(r.doc_id, s.value) for r in found.collect() for s in r.spans if s.kind == "other"] == [(12, "AB1234567")]
    masked = docs.join(found, "doc_id").select(identifiers.mask(F.col("text"), F.col("spans")).alias("t"), "doc_id").orderBy("doc_id").collect()
    assert masked[0].t == "please write to Contact: [EMAIL] now" and masked[12].t == "the Contact: [OTHER] is new" and masked[13].t == rows[13]


def test_context_reveals_identifiers_with_separators(spark):
    # Made-up people, numbers and keys.
    values = ["555-123-4567", "(614) 555-8001", "(614)555-8001", "078-05-1120", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19",
              "12/345/67890", "030.1234.567", "abcdefghijklmnop1234567", "sk_live_51Habc", "550e8400-beef-41d4-a716-446655440000",
              "12345678-Z", "ABC1234", "AB1234567"]
    rows = [f"please write to Contact: user{i}@mail.example now" for i in range(90)] + [f"the Contact: {v} is new" for v in values]
    rows += ["the Contact: +1 (826) 555-4081 190.1.2.3 is new", "the Contact: AB7654321 12 times", "the Contact: none, lot 555-123-9999 is old"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [(r.doc_id - 90, s.value, rows[r.doc_id][s.start:s.end]) for r in identifiers.find_identifiers(docs).collect()
           for s in r.spans if s.kind == "other"]
    assert sorted(got) == [(i, v, v) for i, v in enumerate([*values, "+1 (826) 555-4081", "AB7654321"])]
    hard = ["a-" * 50_000, "a1-" * 50_000, "1 " * 50_000, "(1" * 50_000, "+" * 50_000, "a" * 100_000 + "1"]
    assert identifiers.find_identifiers(spark.createDataFrame(list(enumerate(hard)), docs.schema)).count() == len(hard)


# The labels and numbers are made up for the test.
def test_a_label_longer_than_the_reach_is_no_pattern(spark):
    long = "x" * 30
    rows = [f"{kind}{long}: {value}" for kind in ("safe", "open") for value in ("me@mail.org", "you@mail.org", "us@mail.org", "all@mail.org")]
    docs = spark.createDataFrame(list(enumerate([*rows, f"safe{long}: AB-123456", f"lot{long}: AB-123457"])), "doc_id long, text string")

    def others(reach):
        found = identifiers.find_identifiers(docs, reach=reach, least_values=3, sure=0.6)
        return sorted(s.value for r in found.collect() for s in r.spans if s.kind == "other")

    assert others(40) == ["AB-123456"]
    assert others(20) == []
