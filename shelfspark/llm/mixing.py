"""Mixing of sources to target weights by capped water-filling.

Each source should give words in proportion to its weight, but no more than
``max_epochs`` times what it has. What a capped source leaves over goes to the
others in proportion to their weights, until none is above its cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

#: Documents ordered together in one task.
SLICE_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, "[ \\t-\\r]+"))).cast("long")


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """``sources`` (``source``, ``size``, ``weight``) with ``target``: its share of the total size.

    Sources reach their caps in the order of cap over weight. Going down that order, the source at hand is capped
    if an equal share per weight of what is left exceeds its cap. A
    source without size has target 0.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), "source")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("size").over(whole) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    leveled = sources.withColumn("_level", level).withColumn("_open", F.col("_level") * F.col("weight") < cap)
    final = F.min(F.when(F.col("_open"), F.struct(cap / F.col("weight"), "source", "_level"))).over(whole)["_level"]
    return leveled.withColumn("_final", final).withColumn(
        "target", F.least(cap, F.coalesce(F.col("_final") * F.col("weight"), cap))).drop("_level", "_open", "_final")


def mix_documents(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 11) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` of every document.

    ``weights`` has one positive ``weight`` per ``source`` (null is a source like any other); sources without
    one give nothing. Each source gives whole repetitions of all its documents,
    then one more of the first ones in a seeded random order, until its target
    is met; the last of these is taken in part. ``taken`` counts the words. A
    null or blank text has size 0. Repeated rows count each; null ids are allowed. The
    same table, weights and seed give the same mix. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("_docs"))
    weighted = totals.alias("t").join(weights.alias("w"), F.expr("t.source <=> w.source")).select("t.*", "weight")
    targets = fill_targets(weighted, max_epochs).withColumnRenamed("size", "source_size")
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = targets.withColumn("_epochs", epochs)
    targets = targets.withColumn("_more", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long")) \
        .withColumn("_slices", F.ceil(F.col("_docs") / SLICE_ROWS)).drop("_docs", "size", "weight")
    draw = F.xxhash64("doc_id", F.lit(seed))
    drawn = sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"), "left").select(
        "d.*", "source_size", "target", "_epochs", "_more", F.pmod(draw, F.col("_slices")).alias("_slice"))
    slices = drawn.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source", "_slice", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("source", "_slice").orderBy(draw, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    drawn = drawn.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = drawn.alias("d").join(slices.alias("s"), F.expr("d.source <=> s.source and d._slice <=> s._slice"))
    left = F.greatest(F.col("_more") - F.col("_before") - F.col("_within"), F.lit(0))
    taken = F.col("size") * F.col("_epochs") + F.least(left, F.col("size"))
    return placed.select("doc_id", "d.source", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
                         F.coalesce("target", F.lit(0.0)).alias("target"), F.coalesce(taken, F.lit(0)).alias("taken"))


def turning_weights(docs: DataFrame, weights: list[int]) -> DataFrame:
    """``source`` and ``weight``: the given weights in turn, over the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    choice = F.array(*map(F.lit, weights))
    place = F.row_number().over(order) - 1
    return docs.select("source").distinct().withColumn("weight", F.get(choice, place % len(weights)))
