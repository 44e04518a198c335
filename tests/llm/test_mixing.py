import itertools
import random

import numpy as np

from geotrips.llm import mixing


def brute_targets(sizes, weights=(3, 1, 2)):
    """Share out step by step; sizes: {source: size}."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        unit = rest / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] > 2 * sizes[s]}
        if not over:
            target |= {s: unit * weight[s] for s in free}
            break
        target |= {s: 2.0 * sizes[s] for s in over}
        rest -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def test_targets_equal_step_by_step_sharing(spark):
    rng = random.Random(3)
    for n in (1, 2, 7, 40):
        check_targets(spark, {(f"s{i}" if i else None): rng.choice([0, 1, 10, 1000, rng.randrange(10**6)]) for i in range(n)})


def test_targets_of_tied_sources(spark):
    """Sources that reach their caps together, at the row that decides or before it."""
    for sizes in ((300, 100, 200), (300, 100, 201), (5, 5, 5, 5), (300, 100, 200, 9000, 3000), (1, 1000, 2000, 3000, 1000)):
        check_targets(spark, dict(zip("abcde", sizes, strict=False)))


def check_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    want = brute_targets(sizes)
    assert got.keys() == want.keys()
    assert all(abs(got[s] - want[s]) <= 1e-6 * max(1, want[s]) for s in want)


def test_fit_finds_the_best_sum():
    rng = np.random.default_rng(1)
    for _ in range(60):
        sizes = rng.choice(np.arange(0, 30), 5, replace=False)
        counts = rng.integers(1, 4, 5)
        budget = int(rng.integers(0, (sizes * counts).sum() + 3))
        taken = mixing.fit_budget(sizes, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all() and (taken * sizes).sum() <= budget
        best = max(s for t in itertools.product(*(range(c + 1) for c in counts)) if (s := int(np.dot(t, sizes))) <= budget)
        assert best - (taken * sizes).sum() <= sizes.max()
    large = mixing.fit_budget(np.arange(1, 20_001), np.full(20_000, 50), 4_000_000_001)
    assert (large * np.arange(1, 20_001)).sum() == 4_000_000_001


def test_mix_meets_targets_and_repeats(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    by = {}
    for r in rows:
        assert r.size == 0 or r.taken in (0, r.size, 2 * r.size)
        size, taken = by.get((r.source_size, r.target), (0, 0))
        by[r.source_size, r.target] = (size + r.size, taken + r.taken)
    for (size, target), (sum_size, taken) in by.items():
        assert sum_size == size
        assert abs(taken - target) <= 2
    assert len({r.size for r in rows}) > 10


def test_odd_rows_and_an_empty_table(spark):
    rows = [(1, None, "a"), (2, "", "a"), (None, "x y", None), (4, "x y z", None), (4, "x y z", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df).collect()
    assert sorted(r.size for r in got) == [0, 0, 2, 3, 3]
    assert sum(r.taken for r in got) == 11  # the target is 12 of 8 words; no subset of 2, 3 and 3 gives the last 4
    assert mixing.mix_sources(df.limit(0)).count() == 0
