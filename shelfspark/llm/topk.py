"""Exact top-k search by inner product, one term at a time.

Queries and candidates are cut into blocks, and every pair of blocks is one
task. A task keeps a posting list per term (vector position): the candidates
that have a weight there. For each term of each query it adds the weighted
postings to a dense array of scores, selects the k best and passes on only
those; the last step merges the blocks' selections.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    ends = lists.offsets.to_numpy()
    sizes = np.diff(ends)
    out = np.zeros((len(lists), max(sizes, default=0)), np.int64)
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(ends[-1] - ends[0]) - np.repeat(ends[:-1] - ends[0], sizes)] = \
        lists.flatten().to_numpy()
    return out


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query, candidate, score) of the k best candidates of each query; ties go to the smaller id."""
    terms = min(queries.shape[1], weights.shape[1])
    order = np.argsort(ids, kind="stable")
    ids, weights = ids[order], weights[order, :terms]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(weights).max(initial=0)) * max(terms, 1)
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    postings = []
    for t in range(terms):
        rows = np.flatnonzero(weights[:, t])
        # A list that names most candidates is added as a whole, with zeros in the gaps.
        at = slice(None) if 2 * len(rows) > len(ids) else rows
        postings.append((at, weights[at, t].astype(kind)))
    found = []
    for query, query_id in zip(queries, query_ids, strict=True):
        scores = np.zeros(len(ids), kind)
        for t in np.flatnonzero(query[:terms]):
            at, values = postings[t]
            scores[at] += kind(query[t]) * values
        scores = scores.astype(np.int64)
        own = ids == query_id
        scores[own] = np.iinfo(np.int64).min
        n = min(k, len(ids) - int(own.sum()))
        if not n:
            continue
        least = np.partition(scores, len(scores) - n)[len(scores) - n]
        above = np.flatnonzero(scores > least)
        ties = np.flatnonzero((scores == least) & ~own)[:n - len(above)]
        found += [(int(query_id), int(ids[i]), int(scores[i])) for i in np.concatenate((above, ties))]
    return found


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's k best other vectors.

    Both tables hold ``vec_id`` and ``weights``, an array of integers; missing
    positions count as 0. A vector never matches its own id. Ties go to the
    smaller id. Rows with a null id, a null array or a null weight take no part.
    Fewer candidates than ``k`` are all returned. Other columns are not read.
    """
    ship_package(vectors.sparkSession)
    usable = "vec_id is not null and weights is not null and not exists(weights, x -> x is null)"
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("weights").cast("array<long>")).where(usable)
    queries = queries.select(F.col("vec_id").cast("long"), F.col("weights").cast("array<long>")).where(usable)
    sizes = vectors.agg(F.count("*").alias("n")).crossJoin(queries.agg(F.count("*").alias("q"))).first()
    across, down = -(-sizes["n"] // CANDIDATE_BLOCK) or 1, -(-sizes["q"] // QUERY_BLOCK) or 1

    def place(df: DataFrame, own: int, other: int, is_query: bool) -> DataFrame:
        """Every row goes to one block of its own kind, and so to each task that pairs the block."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        pair = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        rows = df.select("vec_id", "weights", F.lit(is_query).alias("is_query"), block.alias("own"), pair.alias("other"))
        task = F.col("own") * across + F.col("other") if is_query else F.col("other") * across + F.col("own")
        return rows.select("vec_id", "weights", "is_query", task.alias("task"))

    def score(table: pa.Table) -> pa.Table:
        asked = table.filter(table["is_query"])
        offered = table.filter(pc.invert(table["is_query"]))
        found = best_in_block(_matrix(asked["weights"]), asked["vec_id"].to_numpy(), _matrix(offered["weights"]),
                              offered["vec_id"].to_numpy(), k) if len(asked) and len(offered) else []
        return pa.table({name: pa.array([row[i] for row in found], pa.int64())
                         for i, name in enumerate(("query_id", "vec_id", "score"))})

    placed = place(queries, down, across, True).unionByName(place(vectors, across, down, False))
    best = placed.groupBy("task").applyInArrow(score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
