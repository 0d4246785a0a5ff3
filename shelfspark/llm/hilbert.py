"""Sharding along a Hilbert curve through several metadata dimensions.

Each dimension is quantised to a few bits. Rows are ordered by the place of
their cell on the curve, which keeps rows close that agree in several
dimensions, and the order is cut into runs of equal row counts. A reader that
filters on any of the dimensions can then skip most shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

#: Rows numbered together in one task.
SLICE_ROWS = 20_000


def curve_place(cell: Sequence[int], bits: int) -> int:
    """Place of a cell on the Hilbert curve through a grid of 2**bits cells per dimension."""
    x, last = list(cell), len(cell) - 1
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            if x[i] & bit:
                x[0] ^= below
            else:
                swap = (x[0] ^ x[i]) & below
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = 0
    for level in range(bits - 1, 0, -1):
        if x[last] >> level & 1:
            turn ^= (1 << level) - 1
    place = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            place = place << 1 | (value ^ turn) >> level & 1
    return place


def by_hash(column: Column, bits: int) -> Column:
    """Quantise names: equal values share a code. Null has a code too."""
    return F.pmod(F.xxhash64(column), F.lit(1 << bits)).cast("int")


def by_magnitude(column: Column, bits: int, smallest: int = 1) -> Column:
    """Quantise sizes by powers of two from ``smallest`` on; both ends are open."""
    steps = F.floor(F.log2(F.greatest(column, F.lit(smallest)) / smallest)).cast("int")
    return F.least(F.coalesce(steps, F.lit(0)), F.lit((1 << bits) - 1))


def shard_rows(rows: DataFrame, key: str, dimensions: Sequence[Column], shards: int = 40, bits: int = 4) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    ``dimensions`` are codes from 0 to 2**bits - 1. Row counts of shards differ by one at most; with
    fewer rows than shards some stay empty. Rows of one cell are ordered by a
    hash of ``key``, then by ``key``; null keys and repeated rows get slots of
    their own. Columns already named ``shard`` or ``slot`` are replaced. The
    given rows are checkpointed, so pass only columns that are wanted back.
    """
    shared_dir(rows.sparkSession)
    cells = product(range(1 << bits), repeat=len(dimensions))
    # One place per cell, held as a constant array: its size depends on the grid, not on the data.
    places = F.split(F.lit(",".join(str(curve_place(c, bits)) for c in cells)), ",").cast("array<int>")
    cell = F.lit(0)
    for code in dimensions:
        cell = cell * (1 << bits) + code
    placed = rows.drop("shard", "slot").withColumn("_place", F.get(places, cell))
    # At most one row per cell of the grid, so these go to every task. A full cell is numbered in several parts.
    per_place = placed.groupBy("_place").agg(F.count("*").alias("_rows")).checkpoint()
    total = per_place.agg(F.sum("_rows")).first()[0] or 0
    earlier = Window.orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    per_place = per_place.select("_place", F.ceil(F.col("_rows") / SLICE_ROWS).alias("_parts"),
                                 F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    placed = placed.join(F.broadcast(per_place), "_place").withColumn(
        "_part", F.pmod(F.xxhash64(F.col(key)), F.col("_parts"))).drop("_parts")
    earlier = Window.partitionBy("_place").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("_place", "_part", "_before").agg(F.count("*").alias("_rows")).select(
        "_place", "_part", (F.col("_before") + F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).alias("_first"))
    placed = placed.drop("_before")
    within = Window.partitionBy("_place", "_part").orderBy(F.xxhash64(F.col(key)), F.col(key))
    numbered = placed.withColumn("_row", F.row_number().over(within) - 1).join(firsts, ["_place", "_part"])
    at = F.col("_row") + F.col("_first")
    numbered = numbered.withColumn("_at", at).withColumn("shard", F.expr(f"cast(_at * {shards} div {max(total, 1)} as int)"))
    first = F.expr(f"(shard * {max(total, 1)}L + {shards - 1}) div {shards}")
    return numbered.withColumn("slot", F.col("_at") - first).drop("_place", "_part", "_row", "_first", "_at")
