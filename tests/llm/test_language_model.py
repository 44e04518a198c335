import math
import time
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from geotrips.llm import language_model as lm


def brute_chance(history, symbol, counts, alphabet=256):
    """Method C with exclusion, one context after the other; counts: {context: Counter}."""
    out, chance = set(), 1.0
    for order in range(lm.CONTEXT, -1, -1):
        seen = {s: n for s, n in counts.get(history[lm.CONTEXT - order :], {}).items() if s not in out}
        if seen:
            total = sum(seen.values()) + len(seen)
            if symbol in seen:
                return chance * seen[symbol] / total
            chance *= len(seen) / total
            out |= set(seen)
    return chance / (alphabet - len(out))


def brute_score(text, counts):
    padded = b"\xff" * lm.CONTEXT + text + b"\xff"
    return sum(math.log10(brute_chance(padded[i - lm.CONTEXT : i], padded[i], counts)) for i in range(lm.CONTEXT, len(padded)))


def test_code_lengths_equal_the_definition(spark, monkeypatch):
    """Texts in two scripts, with more different bytes than one alphabet has, in many shards."""
    rng = np.random.default_rng(4)
    letters = [*"abcde \0", *map(chr, range(0x400, 0x4A0)), "\u4e2d", "\U0001f600"]
    texts = ["".join(letters[i] for i in rng.integers(0, rng.choice([6, len(letters)]), rng.integers(0, 90))) for _ in range(80)]
    monkeypatch.setattr(lm, "SHARD_BYTES", 500)
    monkeypatch.setattr(lm, "PIECE_RUNS", 64)
    counts = {}
    for text in texts[20:]:
        padded = b"\xff" * lm.CONTEXT + text.encode().lower() + b"\xff"
        for i in range(lm.CONTEXT, len(padded)):
            for order in range(lm.CONTEXT + 1):
                counts.setdefault(padded[i - order : i], Counter())[padded[i]] += 1
    chances = [brute_chance(b"bcabca"[-lm.CONTEXT :], s, counts) for s in range(256)]
    assert abs(sum(chances) - 1) < 1e-9
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.score_texts(docs, F.col("doc_id") >= 20).collect()}
    for i, text in enumerate(texts):
        assert abs(got[i] - brute_score(text.encode().lower(), counts)) < 1e-3


def test_long_wording_that_was_learned_costs_less(spark):
    """Both texts have the same runs of four bytes; only one has the learned runs of six."""
    learned, swapped = "xabcdp222 yabcdq222 333", "xabcdq222 yabcdp222 333"
    docs = spark.createDataFrame([(i, learned) for i in range(1, 40)] + [(0, learned), (-1, swapped)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.score_texts(docs, F.col("doc_id") > 0).collect()}
    assert got[0] > got[-1] + 1


def test_runs_stay_within_their_text():
    runs = np.concatenate([*lm.byte_runs([b"\x01\x02", b"", b"\x03"])])
    assert [x.to_bytes(lm.CONTEXT + 1, "big").lstrip(b"\xff") for x in runs.tolist()] == [b"\x01", b"\x01\x02", b"\x01\x02\xff", b"", b"\x03", b"\x03\xff"]


def test_runs_counted_in_pieces(monkeypatch):
    texts, learned = [b"abcabcabc", b"", b"bcabcab" * 9], np.array([True, True, False])
    whole = lm.distinct_runs(texts, learned)
    monkeypatch.setattr(lm, "PIECE_RUNS", 7)
    pieces = lm.distinct_runs(texts, learned)
    assert all((a == b).all() for a, b in zip(whole, pieces, strict=True))
    assert whole[1].sum() == 11 and (np.diff(whole[0]) > 0).all()


def test_scoring_a_shard_costs_little_more_than_naming_its_runs():
    """Code lengths are dealt out along one sort, not looked up byte by byte."""
    rng = np.random.default_rng(5)
    words = [bytes(w) for w in rng.integers(97, 123, (40_000, 7), np.uint8)]
    texts = [b" ".join(words[i] for i in rng.integers(0, len(words), 500)) for _ in range(1000)]
    distinct, _ = lm.distinct_runs(texts, np.zeros(len(texts), bool))
    found = pd.DataFrame({"part": [0], "codes": [np.full(len(distinct), -0.5, "<f4").tobytes()]})

    def seconds(job):
        start = time.process_time()
        job()
        return time.process_time() - start

    naming = min(seconds(lambda: lm.distinct_runs(texts, np.zeros(len(texts), bool))) for _ in range(3))
    scoring = min(seconds(lambda: lm._shard_scores(texts, found, 1)) for _ in range(3))
    assert scoring < 3 * naming
    assert lm._shard_scores(texts, found, 1).tolist() == [-0.5 * (len(t) + 1) for t in texts]


def test_a_shard_numbers_all_its_texts(monkeypatch):
    monkeypatch.setattr(lm, "SHARD_TEXTS", 3)
    assert [(start, len(part)) for start, part in lm._chunks(["a", None, "", "b", "c", "d", "e"])] == [(0, 3), (3, 3), (6, 1)]


def test_the_end_is_known_however_small_the_table(spark, monkeypatch):
    monkeypatch.setattr(lm, "TABLE_WORDS", 2)
    docs = spark.createDataFrame([(1, "a a a b b b c c c"), (2, "a b c"), (3, "d")], "doc_id long, text string")
    got = {r.doc_id: (r.n_known, r.base_score) for r in lm.score_texts(docs, F.col("doc_id") < 3).collect()}
    assert {i: n for i, (n, _) in got.items()} == {1: 10, 2: 4, 3: 1}
    assert abs(got[3][1] - (math.log10(1 / 19) + math.log10(3 / 19))) < 1e-9


def test_scores_equal_their_definition(spark, odd, monkeypatch):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (-3, "A\0B"), (-4, "y" * 200_000)], "doc_id long, text string"))
    monkeypatch.setattr(lm, "TABLE_WORDS", 300)
    rows = docs.collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    counts = Counter(w for r in rows if r.doc_id is not None and r.doc_id % 3 for w in tokens(r.text))
    total, kinds = sum(counts.values()), len(counts)
    got = lm.score_texts(docs.withColumn("word", F.lit(1)), F.col("doc_id") % 3 != 0).collect()
    want = sorted(
        (str(r.doc_id), len(t := tokens(r.text)), sum(w in counts for w in t), round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in t), 5))
        for r in rows
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 5)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}
    size = {r.doc_id: len((r.text or "").encode()) for r in rows}
    held = [r for r in got if r.doc_id is not None and r.doc_id % 3 == 0 and r.doc_id >= 0]
    assert -sum(r.score for r in held) / sum(size[r.doc_id] for r in held) < 0.5 * math.log10(64)  # half the digits of even odds
    assert all(r.score < 0 for r in got)


def test_empty_table(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
