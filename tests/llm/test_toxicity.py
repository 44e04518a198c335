import numpy as np
from pyspark.sql import functions as F

from geotrips.llm import toxicity
from geotrips.llm.common import hash_fold
from tests.llm.test_quality import area_under_curve


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(0)
    h = toxicity.HIDDEN
    w = {"ahead": rng.normal(0, 0.4, (h, 3 * h)), "back": rng.normal(0, 0.4, (h, 3 * h)), "attention": rng.normal(size=2 * h), "out": rng.normal(size=2 * h + 1)}
    x, mask = rng.normal(size=(5, 3, 6 * h)), np.ones((5, 3, 1))
    mask[3:, 1] = 0
    labels = np.array([0.0, 1.0, 1.0])

    def loss():
        logit = toxicity._forward(x, mask, w)[0]
        return float((np.logaddexp(0, logit) - labels * logit).sum())

    logit, kept = toxicity._forward(x, mask, w)
    d_x, grads = toxicity._gradients(toxicity._sigmoid(logit) - labels, kept, w)
    for values, grad in [(x, d_x), *((w[n], g) for n, g in grads.items())]:
        for at in rng.integers(0, values.size, 6):
            place, old = np.unravel_index(at, values.shape), values.flat[at]
            values[place] = old + 1e-2
            high = loss()
            values[place] = old - 1e-2
            low = loss()
            values[place] = old
            assert abs((high - low) / 2e-2 - grad[place]) < 2e-3


def test_held_out_rows_are_told_apart(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = hash_fold(F.col("doc_id"), 4) == 2
    model = toxicity.train(docs, labels.where(~held), max_rows=600)
    rows = toxicity.score(docs.join(labels.where(held), "doc_id"), model).join(labels, "doc_id").collect()
    assert area_under_curve([r.score for r in rows], [r.toxic for r in rows]) > 0.93


def test_the_worst_window_decides_and_odd_rows_score():
    # Made-up texts in which one word stands for an insult.
    rng = np.random.default_rng(6)

    def text(n):
        return " ".join(f"word{i}" for i in rng.integers(0, 60, n))

    sizes = rng.integers(20, 300, 300)
    plain, toxic = [text(n) for n in sizes], [f"{text(n // 2)} grumblefoot {text(n // 2)}" for n in sizes]
    model = toxicity.fit(plain + toxic, [0] * 300 + [1] * 300)
    long = text(8000)
    scores = toxicity.Scorer(model).scores([long, f"{long} grumblefoot {long}", None, "", "x" * 100_000])
    assert scores[1] > 0.5 > scores[0]
    assert ((scores >= 0) & (scores <= 1)).all()
    hidden = ["grumblefoot", "you...grumblefoot...ok", "word1/grumblefoot/word2", "GRUMBLEFOOT!", "asgrumblefootish", "wordwordwordgrumblefootwordword"]
    found = toxicity.Scorer(model).scores([*hidden, "word1word2/word3...word4"])
    assert found[:-1].min() > 0.5 > found[-1]
    assert np.allclose(toxicity.Scorer(toxicity.fit([], [])).scores([None, "a b"]), 0.5, atol=0.5)


def test_words_cover_every_letter():
    words = toxicity.read_words("A_b, c\u00e9! " + "abcdefghijklmnopqrstuvwxyz" + " \u4e2d\u6587" * 2)
    assert words[:3] == ["a", "b", "c\u00e9"] and words[-1] == "\u4e2d\u6587"
    assert {w[i : i + 8] for w in words for i in range(len(w) - 7)} == {"abcdefghijklmnopqrstuvwxyz"[i : i + 8] for i in range(19)}


def test_odd_tables(spark):
    # Made-up texts; the extra columns have the names that the operator itself uses.
    model = toxicity.fit(["a b", "c d"] * 4, [0, 1] * 4)
    rows = [(1, "a b", 0.1, "x"), (1, "a b", 0.1, "x"), (None, None, None, None), (2, "", 0.2, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, key string")
    got = toxicity.score(docs, model)
    assert got.columns == ["doc_id", "score"]
    assert sorted(str(r.doc_id) for r in got.collect()) == ["1", "1", "2", "None"]
    assert toxicity.score(docs.limit(0), model).collect() == []
