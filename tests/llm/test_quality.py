from pyspark.sql import functions as F

from geotrips.llm import quality
from geotrips.llm.common import hash_fold


def area_under_curve(scores, labels):
    good = [s for s, y in zip(scores, labels, strict=True) if y]
    bad = [s for s, y in zip(scores, labels, strict=True) if not y]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_held_out_rows_are_told_apart(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = hash_fold(F.col("doc_id"), 4) == 2
    model = quality.train(docs, labels.where(~held), max_rows=1500)
    rows = quality.score(docs, model).join(labels.where(held), "doc_id").collect()
    assert len(rows) > 900
    assert all(0 <= r.score <= 1 for r in rows)
    assert area_under_curve([r.score for r in rows], [r.quality for r in rows]) > 0.97
    assert sum((r.score >= 0.7) == r.quality for r in rows) / len(rows) > 0.97


def test_odd_rows_and_empty_tables(spark):
    # Made-up texts: plain words against shouted ones.
    texts = ["some plain words here"] * 40 + ["LOUD!! WORDS!! ONLY!!"] * 40 + [None, "", "x" * 100_000]
    rows = [(i if i else None, t, 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)] + [(81, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = [(r.doc_id, r.score) for r in quality.score(docs, model).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for _, s in scores)
    kept = quality.keep(docs, model, 0.7)
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} >= {"some plain words here"}
    assert "LOUD!! WORDS!! ONLY!!" not in {r.text for r in kept.collect()}
    assert quality.score(docs.limit(0), quality.train(docs.limit(0), labels)).count() == 0


def test_labelled_texts_may_be_empty():
    model = quality.fit(["plain words", None, "", "LOUD!!"] * 10, [1, 0, 0, 0] * 10)
    assert all(0 <= s <= 1 for s in model.scores(model.pooled(["plain words", "", None])))
