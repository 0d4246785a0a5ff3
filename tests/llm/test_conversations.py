"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import random
from functools import cache
from itertools import product

import pytest

from shelfspark.llm import conversations


def search(turns):
    """(cost, edits) of the cheapest repair: every edit of every turn is tried. A turn is (role initial, must go, truncated)."""
    step = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "assistant", ("assistant", "u"): "user"}

    @cache
    def best(i, place, inserted):
        ways = [(0, "")] if i == len(turns) and place in ("start", "assistant") else []
        if inserted < 3:
            for role in "ua":
                if (place, role) in step:
                    cost, edits = best(i, step[place, role], inserted + 1)
                    ways.append((cost + 5, "I" + edits))
        if i < len(turns):
            own, must_go, truncated = turns[i]
            cost, edits = best(i + 1, place, 0)
            ways.append((cost + 2, "D" + edits))
            for role in "sua" if not must_go else "":
                if (place, role) in step and (role == own or role != "s"):
                    cost, edits = best(i + 1, step[place, role], 0)
                    ways.append((cost + 5 * truncated + (role != own), ("K" if role == own else "R") + edits))
        return min(ways, default=(10**9, ""))

    return best(0, "start", 0)


def plain(rows):
    """The whole audit of one conversation, turn by turn."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows))
    counts, seen, turns = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0), set(), []
    for i, (_, _, role, text) in enumerate(rows):
        shown = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        if i and rows[i - 1][2][:1] + role[:1] not in ("su", "ua", "au"):
            counts["illegal"] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t for known, t, *_ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = search(tuple(turns))
    out, left, size = [], iter(rows), len(audit) - audit.count("D")
    for edit in audit:
        _, _, role, text = next(left) if edit != "I" else (0, 0, None, "")
        if edit in "IR":
            role = "user" if (len(out) + size) % 2 == 0 else "assistant"
        if edit != "D":
            out.append(f"{role}:{text}")
    return gaps, *counts.values(), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


@pytest.mark.parametrize("length", range(5))
def test_every_short_conversation(length):
    kinds = {"s": ("s", 0, 0), "u": ("u", 0, 0), "a": ("a", 0, 0), "o": ("o", 0, 0), "U": ("u", 0, 1), "A": ("a", 0, 1), "S": ("s", 0, 1),
             "x": ("u", 1, 0)}
    for signs in product(kinds, repeat=length):
        assert conversations.cheapest_edits("".join(signs)) == search(tuple(kinds[s] for s in signs)), signs


def test_long_conversations():
    rng = random.Random(2)
    kinds = {"s": ("s", 0, 0), "u": ("u", 0, 0), "a": ("a", 0, 0), "O": ("o", 0, 1), "U": ("u", 0, 1), "x": ("a", 1, 0)}
    for _ in range(150):
        signs = rng.choices(list(kinds), k=rng.randrange(5, 60))
        assert conversations.cheapest_edits("".join(signs)) == search(tuple(kinds[s] for s in signs)), signs


# The turns are made up for the test; many are faulty on purpose.
def test_whole_table(spark):
    rng, rows = random.Random(4), []
    for conv_id in range(60):
        for turn in range(rng.randrange(1, 14)):
            rows.append((conv_id, rng.choice([turn, turn, turn, turn + 2, None]), rng.choice(["system", "user", "assistant", "", None]),
                         rng.choice(["Yes.", "No", "", " \n", None, f"Turn {turn}?", "Ende! \t"]), "x"))
    rows += [(99, i, ("user", "assistant")[i % 2], f"Answer {i}.", "x") for i in range(9000)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Hi.", "x")], "conv_id long, turn long, role string, text string, place string")
    audits = conversations.audit_conversations(turns.repartition(5))
    digests = conversations.digests(conversations.repair_conversations(turns, audits))
    nothing = hashlib.sha256(b"").hexdigest()
    got = {r[0]: (*r[1:-1], r[-1] or nothing) for r in audits.join(digests, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "sha256").collect()}
    assert got.pop(99)[5:7] == (0, "K" * 9000)
    assert got == {c: plain([r[1:4] for r in rows if r[0] == c]) for c in range(60)}
    assert conversations.audit_conversations(turns.limit(0)).count() == 0
