import math

import numpy as np
from pyspark.sql import functions as F

from geotrips.llm import permutation_index as index


def brute(rows, k):
    """{query: [(id, score)]} of all usable vectors; keys divisible by 20 are queries."""
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    ids, vectors = np.array([i for i, _ in good]), np.array([v for _, v in good])
    out = {}
    for i, v in good:
        if i % 20 == 0:
            scores = vectors @ v
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(scores[j])) for j in best]
    return out


def test_small_and_odd_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(200)]
    rows += [(300, None), (320, [0.0] * 4), (340, [1.0, None, 0.0, 0.0]), (360, [math.nan, 1.0, 1.0, 1.0]), (380, [math.inf, 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in index.nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == brute(rows, 20)
    few = index.nearest_vectors(df.where("vec_id < 3"), F.col("vec_id") % 20 == 0)
    assert [(r.rank, r.query_id) for r in few.collect()] == [(1, 0), (2, 0)][: few.count()]
    assert index.nearest_vectors(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def recall(vectors, asked, seed=0):
    ids, longest = np.arange(len(vectors)), np.linalg.norm(vectors, axis=1).max()
    sample = index.of_one_length(vectors[np.random.default_rng(seed).permutation(len(vectors))[:2048]], longest)
    found = index.search_block(ids, vectors, asked, vectors[asked], index.choose_pivots(sample), 20, longest)
    hits = 0
    for i, (near, _) in zip(asked, found, strict=True):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        hits += len({*near} & {*np.argsort(-scores)[:20]})
    return hits / (20 * len(asked))


def test_recall_where_few_vectors_are_reranked():
    """Random vectors, the hardest case, with a large group of near copies among them, at one length and at many."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(12_000, 64))
    vectors[:1200] = vectors[0] + 0.02 * rng.normal(size=(1200, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = np.arange(0, 12_000, 100)
    assert recall(vectors, asked) >= 0.93
    for spread in (0.5, 1.0):
        assert recall(vectors * rng.lognormal(0, spread, (12_000, 1)), asked) >= 0.93
    assert recall(vectors[1000:1700], np.arange(0, 700, 7)) >= 0.93


def test_footrule_equals_its_definition():
    rng = np.random.default_rng(3)
    orders = np.array([rng.permutation(9)[:4] for _ in range(30)])
    got = index.footrule(orders[0], index.inverted_files(orders, 9), 30)
    place = lambda order, pivot: [*order].index(pivot) if pivot in order else 4
    assert got.tolist() == [sum(abs(place(orders[0], p) - place(o, p)) for p in range(9)) for o in orders]


def test_a_repeated_query_row_asks_once(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=5).tolist()) for i in range(1, 60)]
    df = spark.createDataFrame(rows + [rows[19]] * 3, "vec_id long, embedding array<double>")
    got = index.nearest_vectors(df, F.col("vec_id") == 20).orderBy("rank").collect()
    assert [(r.vec_id, r["rank"]) for r in got] == [(i, n + 1) for n, (i, _) in enumerate(brute([r for r in rows], 20)[20])]
