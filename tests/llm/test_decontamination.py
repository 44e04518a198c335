import random
import re
from collections import Counter

from geotrips.llm import decontamination as dc


def brute(text, items, least=0.8):
    """Best similarity for each item over every window of its length, or the whole of a shorter text."""

    def shingles(words):
        return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []

    def words(t):
        return re.sub(r"[!-/:-@\[-`{-~]", " ", (t or "").lower()).split()

    mine, found = shingles(words(text)), {}
    for item_id, item in items:
        theirs = Counter(shingles(words(item)))
        size = theirs.total()
        for start in range(max(1, len(mine) - size + 1)) if size and mine else ():
            window = Counter(mine[start : start + size])
            score = (window & theirs).total() / (window | theirs).total()
            if score >= least:
                found[item_id] = max(score, found.get(item_id, 0))
    return found


def test_leaks_equal_a_search_of_all_windows(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(5, 70)))) for i in range(40)] + [(90, None), (91, "two words"), (92, "a " * 30)]
    texts = [None, "", "two words", "these two words", "b " + "a " * 40]
    for _, item in items[:40]:
        words = item.split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        noise = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(2)]
        texts.append(f"{noise[0]}\n{' '.join(words).upper()}. {noise[1]}")
        texts.append(" ".join(item.split()[rng.randrange(4) : -1 - rng.randrange(9)]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {}
    for r in dc.find_leaks(docs, table).collect():
        got.setdefault(r.doc_id, {})[r.item_id] = r.similarity
    want = {i: found for i, t in enumerate(texts) if (found := brute(t, items))}
    assert got == want
    assert 10 < len(want) < len(texts) - 5
    kept = dc.drop_leaks(docs, table)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - set(want)


def test_a_shortened_item_is_found(spark):
    words = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(words[:39])), (2, " ".join(words[4:])), (3, " ".join(words[:30]))], "doc_id long, text string")
    table = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.similarity, r.first_word) for r in dc.find_leaks(docs, table).collect())
    assert found == [(1, 7, 35 / 36, 0), (2, 7, 32 / 36, 0)]
    assert [r.doc_id for r in dc.drop_leaks(docs, table).collect()] == [3]


def test_items_in_several_passes_and_empty_tables(spark, monkeypatch):
    items = [(i, f"item {i} has its own seven words {i}") for i in range(9)]
    docs = spark.createDataFrame([(i, f"before {t} after") for i, t in items] * 2, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(dc, "ITEMS_AT_ONCE", 4)
    assert sorted((r.doc_id, r.item_id) for r in dc.find_leaks(docs, table).collect()) == sorted([(i, i) for i in range(9)] * 2)
    assert dc.find_leaks(docs.limit(0), table).count() == 0
    assert dc.find_leaks(docs, table.limit(0)).count() == 0


def test_dropping_leaks_shuffles_no_text(spark, monkeypatch):
    monkeypatch.setattr(dc, "ITEMS_AT_ONCE", 2)
    items = [(i, f"item {i} has its own seven words {i}") for i in range(5)]
    rows = [(None, items[0][1], "a"), (1, items[4][1], "b"), (1, "a clean text with the same id", "c"), (2, None, None), (3, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    kept = dc.drop_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[2:], key=str)
    assert "Exchange" not in kept._jdf.queryExecution().toString()
