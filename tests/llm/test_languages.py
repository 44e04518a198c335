import numpy as np
from pyspark.sql import functions as F

from geotrips.llm import languages
from geotrips.llm.common import hash_fold


def test_held_out_texts_get_their_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held = hash_fold(F.col("doc_id"), 5) == 0
    profiles = languages.train(docs.where(~held), max_texts=200)
    rows = languages.predict(docs.where(held), profiles).join(docs, "doc_id").where("lang is not null").collect()
    assert len(rows) > 1500
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.99
    assert all(0 <= r.score <= 1 for r in rows)


def brute_vector(text):
    """One run after the other, letters turned by their place."""
    total = np.zeros(languages.DIMENSIONS)
    for i in range(len(text) - 2):
        a, b, c = (languages.letter_vector(ord(x)) for x in text[i : i + 3])
        total += np.roll(a, 2) * np.roll(b, 1) * c
    return total / np.linalg.norm(total)


def test_text_vector_equals_its_definition(monkeypatch):
    monkeypatch.setattr(languages, "_BLOCK", 5)
    got = languages.text_vector("  Ab, ab:Été 42 abab\n")
    assert np.allclose(got, brute_vector(" ab ab été abab "), atol=1e-6)


def test_odd_rows_and_empty_tables(spark):
    # Made-up texts in two made-up languages.
    texts = [("x", "bada bada bado")] * 5 + [("x", "dabo bada")] + [("y", "kitti kotti tikki")] * 3 + [(None, "bada"), ("z", None), ("w", "12 !"), ("v", "")]
    docs = spark.createDataFrame([(i, lang, text, 0.5) for i, (lang, text) in enumerate(texts)] + [(None, "x", "kitti " * 50_000, 0.5)], "doc_id long, lang string, text string, score double")
    profiles = languages.train(docs.where("doc_id is not null"))
    assert [*profiles] == ["x", "y"]
    got = sorted((str(r.doc_id), r.lang_pred, r.score > 0) for r in languages.predict(docs, profiles).collect())
    want = ["x"] * 6 + ["y"] * 3 + ["x"] + ["und"] * 3
    assert got == sorted([*((str(i), lang, lang != "und") for i, lang in enumerate(want)), ("None", "y", True)])
    assert {r.lang_pred for r in languages.predict(docs, {}).collect()} == {"und"}
    empty = docs.limit(0)
    assert languages.train(empty) == {} and languages.predict(empty, profiles).collect() == []


def test_copies_of_one_text_leave_room_for_others(spark):
    docs = spark.createDataFrame([("x", "aaa bbb")] * 50 + [("x", f"word{'c' * i}") for i in range(9)], "lang string, text string")
    many, few = languages.train(docs, max_texts=10)["x"], languages.train(docs.distinct())["x"]
    assert np.allclose(many, few)
