"""Repair of chat conversations at the least cost.

A sound conversation is empty or holds, after an optional system turn, pairs of a
user and an assistant turn. Turns may be kept (K), given another role (R),
deleted (D) or inserted (I). The cheapest edits follow from four numbers after
each turn: what the rest costs if the text before it stands nowhere yet, after a
system, a user or an assistant turn.

Only the differences of these numbers matter, and few such vectors exist. So the
step over every block of ``BLOCK`` turns is computed once per vector, and a
conversation is read from its end by one lookup per block. The edits are then
traced from the start; each block is expanded backward from the vector behind it,
so that ties are settled by what really follows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

#: Turns per table lookup.
BLOCK = 4
#: Turns as signs: first letter of the role (o: another one), upper case if truncated; x if it must go.
SIGNS = "suaoSUAOx"
DELETE_COST, ROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
#: Where a kept role leads from each place: 0 start, 1 after system, 2 after user, 3 after assistant.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_FILL = (2, 2, 3, 2)
_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
_SPACES = " \t\n\x0b\f\r"


def edits_of(place: int, sign: str, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """Cost with all that follows, edit and next place of each way to deal with a turn, insertions left out."""
    ways = [(DELETE_COST + after[place], "D", place)]
    if sign != "x":
        extra = TRUNCATED_COST if sign.isupper() else 0
        kept = _NEXT[place].get(sign.lower())
        if kept is not None:
            ways.append((extra + after[kept], "K", kept))
        ways.append((extra + ROLE_COST + after[_FILL[place]], "R", _FILL[place]))
    return ways


def before(sign: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs in front of a turn from those behind it."""
    costs = [min(edits_of(place, sign, after))[0] for place in range(4)]
    for _ in range(2):  # inserting more than two turns at one spot never helps
        costs = [min(c, INSERT_COST + costs[_FILL[place]]) for place, c in enumerate(costs)]
    return tuple(costs)


@cache
def _tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All cost vectors less their least cost, and for single turns and for blocks: the vector before and what it adds."""
    known = {_END: 0}
    vectors, steps = [_END], []
    for vector in vectors:
        for sign in SIGNS:
            costs = before(sign, vector)
            least = tuple(c - min(costs) for c in costs)
            if least not in known:
                known[least] = len(vectors)
                vectors.append(least)
            steps.append((known[least], min(costs)))
    step, add = np.array(steps).T.reshape(2, -1, len(SIGNS))
    steps_of_block, adds_of_block = step, add
    for _ in range(BLOCK - 1):  # one more turn in front of each block
        adds_of_block = (adds_of_block[:, None, :] + add.T[:, steps_of_block].transpose(1, 0, 2)).reshape(len(vectors), -1)
        steps_of_block = step.T[:, steps_of_block].transpose(1, 0, 2).reshape(len(vectors), -1)
    return vectors, step, add, steps_of_block, adds_of_block


@cache
def _expanded(vector: int, block: tuple[int, ...], place: int) -> tuple[str, int]:
    """Edits of a block and the place after it, with the costs behind the block and the place before it."""
    vectors, step, *_ = _tables()
    behind = [vector]
    for sign in block[:0:-1]:
        behind.append(int(step[behind[-1], sign]))
    edits = ""
    for sign, after in zip(block, behind[::-1], strict=True):
        while True:
            costs = before(SIGNS[sign], vectors[after])
            ways = edits_of(place, SIGNS[sign], vectors[after]) + [(INSERT_COST + costs[_FILL[place]], "I", _FILL[place])]
            edit, place = min((edit, to) for cost, edit, to in ways if cost == costs[place])
            edits += edit
            if edit != "I":
                break
    return edits, place


def cheapest_edits(signs: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation; of equally cheap ones the first in ASCII order."""
    _, step, add, steps_of_block, adds_of_block = _tables()
    codes = np.frombuffer(signs.encode().translate(_CODES), np.uint8)
    head = codes[:len(codes) % BLOCK]
    blocks = codes[len(head):].reshape(-1, BLOCK)
    names = blocks.astype(np.int64) @ len(SIGNS) ** np.arange(BLOCK)[::-1]
    vector, cost, behind = 0, 0, np.zeros(len(blocks), np.int32)
    for i in range(len(blocks) - 1, -1, -1):
        behind[i] = vector
        cost += int(adds_of_block[vector, names[i]])
        vector = int(steps_of_block[vector, names[i]])
    ends = vector
    for sign in head[::-1].tolist():
        cost += int(add[vector, sign])
        vector = int(step[vector, sign])
    cost += _tables()[0][vector][0]
    place, edits = 0, []
    if len(head):
        part, place = _expanded(ends, tuple(head.tolist()), place)
        edits.append(part)
    for i, block in enumerate(blocks):
        part, place = _expanded(int(behind[i]), tuple(block.tolist()), place)
        edits.append(part)
    edits.append("I" * (_END[place] // INSERT_COST))
    return cost, "".join(edits)


_CODES = bytes(SIGNS.index(chr(c)) if chr(c) in SIGNS else 0 for c in range(256))


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, their fault and whether their role may follow the one before."""
    blank = F.lit(" ")
    turns = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    first, shown = F.substring("role", 1, 1), F.rtrim("text", F.lit(_SPACES))
    fault = (F.when(shown == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (turns.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn("place", F.row_number().over(order))
            .withColumn("fault", fault).withColumn("pair", F.concat(F.lag(first).over(order), first))
            .withColumn("is_new_turn", F.coalesce(F.col("turn") != F.lag("turn").over(order), F.col("turn").isNotNull())))


def _joined(parts: str, order: str, text: str) -> Column:
    """The texts of a group, one after the other in the given order."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]), "").alias(parts)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    Turns (``conv_id``, ``turn``, ``role``, ``text``) stand in the order of
    ``turn``, nulls first, equal ones by role and text. A turn's first fault
    counts: ``blank``, ``duplicate`` (role and text were there before) or
    ``truncated`` (its last sign does not end a sentence). ``illegal`` counts
    neighbours whose roles may not follow each other, ``gaps`` the numbers
    missing between the lowest and the highest turn. ``audit`` has one letter
    per edit, ``cost`` is their price. A null role or text is one space. Rows
    without ``conv_id`` are left out. Other columns are not read. An empty table
    gives no rows.

    Per conversation only one letter for each turn is gathered, as ``audit`` is.
    """
    ship_package(turns.sparkSession)
    initial = F.substring("role", 1, 1)
    sign = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    sign = F.when(F.col("fault") == "truncated", F.upper(sign)).when(F.col("fault").isNotNull(), "x").otherwise(sign)
    counts = {name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")}
    counts["illegal"] = F.count_if(~F.col("pair").isin("su", "ua", "au"))
    # Signs are joined in blocks of turns first, so that a long conversation does not hold a row per turn in memory.
    blocks = _marked(turns).withColumn("sign", sign).groupBy("conv_id", F.shiftright("place", 12).alias("block")).agg(
        _joined("signs", "place", "sign"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.count_if("is_new_turn").alias("numbers"), *(c.alias(n) for n, c in counts.items()))
    whole = blocks.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *(F.sum(n).alias(n) for n in counts), _joined("signs", "block", "signs"))
    kept = [c for c in whole.columns if c != "signs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cheapest_edits(signs) for signs in batch.column("signs").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())],
                names=[*kept, "cost", "audit"])

    return whole.mapInArrow(run, whole.select(*kept, F.lit(0).cast("long").alias("cost"), F.lit("").alias("audit")).schema)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``number`` (from 1), ``role`` and ``text``, by the edits in ``audits``."""
    id_type = dict(audits.dtypes)["conv_id"]

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, audit in zip(batch.column("conv_id"), batch.column("audit").to_pylist(), strict=True):
                edits = np.frombuffer(audit.encode(), np.uint8)
                place, number = np.cumsum(edits != ord("I")), np.cumsum(edits != ord("D"))
                stay = np.flatnonzero(edits != ord("D"))
                # With a system turn in front, the user's turns have even numbers.
                is_user = (number[stay] + len(stay)) % 2 == 1
                role = np.where(edits[stay] == ord("K"), None, np.where(is_user, "user", "assistant"))
                yield pa.RecordBatch.from_arrays([
                    pa.array([conv_id.as_py()] * len(stay), conv_id.type), pa.array(number[stay], pa.int64()), pa.array(role, pa.string()),
                    pa.array(place[stay], pa.int64(), mask=edits[stay] == ord("I"))], names=["conv_id", "number", "new_role", "place"])

    edits = audits.select("conv_id", "audit").mapInArrow(unfold, f"conv_id {id_type}, number long, new_role string, place long")
    return edits.join(_marked(turns).select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "number", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines in the order of ``number``, to compare versions.

    The lines pass by in order and are never held together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "line")), strict=True))
        held = []
        for conv_id, lines in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256(next(lines)[1].encode())
            for _, line in lines:
                digest.update(b"\n" + line.encode())
            held.append({"conv_id": conv_id, "sha256": digest.hexdigest()})
            if len(held) == 4096:
                yield pa.RecordBatch.from_pylist(held)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held)

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "number").select(
        "conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(run, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")
