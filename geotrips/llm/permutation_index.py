"""Nearest vectors by how they order a set of pivots.

Every vector is represented by its nearest pivots in order, and is posted in the inverted file
of each of them with the pivot's place. Vectors that lie close together order the pivots
alike. A query visits the files of its own pivots only; these suffice for the footrule distance
to every vector, which is how far the pivots are moved in all. Candidates are then ranked anew
by their exact inner products, nearest order first, until a whole step brings nothing better.

The inner product grows with a vector's length, the order of pivots doesn't. So each vector
gets one more number that brings all to one length, and queries get a zero there: inner
products stay the same and now depend on the direction alone.

Vectors are dealt to blocks by hash, and queries to groups. Each pair of a block and a group
is one task with its own inverted files, so memory is bounded whatever the size of either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrips.llm.common import stored

#: Vectors sampled to choose pivots from, pivots, and pivots in a vector's order.
SAMPLE, PIVOTS, ORDERED = 2048, 256, 64
#: Vectors in a block and queries in a group, about.
BLOCK_ROWS, GROUP_ROWS = 16_384, 16_384
#: A step ranks this share of a block anew, and this many times the vectors wanted.
STEP_SHARE, STEP_WANTED = 0.04, 5


def choose_pivots(sample: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample at length one, each farthest from those chosen before it."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(n, len(unit)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :ORDERED]


def inverted_files(orders: np.ndarray, n_pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot the vectors that have it in their order, and its place there."""
    pivots, places = orders.ravel(), np.tile(np.arange(orders.shape[1]), len(orders))
    rows = np.repeat(np.arange(len(orders)), orders.shape[1])
    by_pivot = np.argsort(pivots, kind="stable")
    cuts = np.searchsorted(pivots[by_pivot], np.arange(1, n_pivots))
    return list(zip(np.split(rows[by_pivot], cuts), np.split(places[by_pivot], cuts), strict=True))


def footrule(order: np.ndarray, files: list[tuple[np.ndarray, np.ndarray]], n_vectors: int) -> np.ndarray:
    """Footrule distance from one order to those of all vectors, a pivot out of an order standing right after its end.

    Every order has the same places, so the distance is a constant less twice what the shared
    pivots have left to the end from their later place.
    """
    length = len(order)
    distance = np.full(n_vectors, length * (length + 1), np.int32)
    for place, pivot in enumerate(order):
        rows, places = files[pivot]
        distance[rows] -= 2 * (length - np.maximum(places, place))
    return distance


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int, longest: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """(ids, scores) of the up to ``k`` nearest vectors found for each query, ties by id, itself left out.

    No vector is longer than ``longest``; pivots have one number more than the vectors.
    """
    files = inverted_files(pivot_orders(of_one_length(vectors, longest), pivots), len(pivots))
    orders = pivot_orders(np.column_stack([queries, np.zeros(len(queries))]), pivots)
    step, found = int(STEP_SHARE * len(ids)) + STEP_WANTED * k, []
    for query_id, query, order in zip(query_ids, queries, orders, strict=True):
        near = np.argsort(footrule(order, files, len(ids)), kind="stable")
        near = near[ids[near] != query_id]
        best = best_scores = np.zeros(0)
        for start in range(0, len(near), step):
            rows = near[start : start + step]
            scores = (vectors[rows] * query).sum(axis=1)
            if len(best) == k and scores.max() < best_scores[-1]:
                break
            scores, rows = np.concatenate([best_scores, scores]), np.concatenate([best, ids[rows]])
            top = np.lexsort((rows, -scores))[:k]
            best, best_scores = rows[top].astype(np.int64), scores[top]
        found.append((best, best_scores))
    return found


def of_one_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more number that brings each to the length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): each query's ``k`` largest inner products among all other rows.

    Vectors that are null or zero, or hold null or non-finite numbers, take no part, nor do
    rows without a key. All others must have one length. Ranks start at 1; ties go to the
    smaller key. A row repeated under one key is found as often as it occurs, but never by itself,
    and asks once (with the least of its vectors, if they differ).
    """
    numbers = F.col(vector).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = stored(
        vectors.select(F.col(key).cast("long").alias("id"), numbers.alias("vector"), is_query.alias("query")).where(F.col(key).isNotNull() & usable),
        "vectors",
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n_rows, n_queries, longest = rows.agg(F.count("*"), F.count_if("query"), F.max(length)).first()
    sample = rows.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(SAMPLE).collect()
    pivots = choose_pivots(of_one_length(np.array([r.vector for r in sample]), longest)) if sample else np.zeros((0, 1))
    blocks, groups = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_queries // GROUP_ROWS))

    def dealt(these: DataFrame, n: int, others: int) -> DataFrame:
        own = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(n)).cast("int")
        return these.select("id", "vector", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other"))

    candidates = dealt(rows, blocks, groups).withColumnsRenamed({"own": "block", "other": "group"})
    asking = rows.where("query").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = dealt(asking, groups, blocks).select(
        F.col("id").alias("query_id"), F.col("vector").alias("wanted"), F.col("own").alias("group"), F.col("other").alias("block")
    )

    def search(these: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if these.empty or asked.empty:
            return pd.DataFrame(columns=["query_id", "ids", "scores"], dtype=object)
        found = search_block(these["id"].to_numpy(), np.stack(these["vector"]), asked["query_id"].to_numpy(), np.stack(asked["wanted"]), pivots, k, longest)
        return pd.DataFrame({"query_id": asked["query_id"], "ids": [i for i, _ in found], "scores": [s for _, s in found]})

    found = candidates.groupBy("block", "group").cogroup(queries.groupBy("block", "group")).applyInPandas(search, "query_id long, ids array<long>, scores array<double>")

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        ids, scores = np.concatenate([*parts["ids"]]), np.concatenate([*parts["scores"]])
        best = np.lexsort((ids, -scores))[:k]
        return pd.DataFrame({"query_id": parts["query_id"].iloc[0], "rank": np.arange(1, len(best) + 1), "id": ids[best].astype(np.int64), "score": scores[best]})

    merged = found.groupBy("query_id").applyInPandas(merge, "query_id long, rank int, id long, score double")
    return merged.withColumnRenamed("id", key)
