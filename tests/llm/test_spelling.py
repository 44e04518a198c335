import re
import string
import zlib
from collections import Counter

import numpy as np

from geotrips.llm import spelling


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def edits(word, letters):
    """Every word made from this one by one edit."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (made | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def all_edits(counts):
    letters = set("".join(counts))
    return {w: [v for v in edits(w, letters) if v in counts] for w in counts}


def all_pairs(counts):
    return {w: [v for v in counts if one_apart(w, v)] for w in counts}


def brute_groups(counts, neighbours=all_pairs):
    """{word: (form, root, n, n_near, form_n)}"""
    near = neighbours(counts)
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def found_groups(df):
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def brute_counts(rows):
    total = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c in string.ascii_uppercase else c for c in run)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            total[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    return {w: n for w, n in total.items() if len(w) >= 5 and n >= 3}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    """Random words over few letters, so that runs of one letter and many neighbours occur."""
    rng = np.random.default_rng(8)
    words = {"".join(rng.choice([*"abé"], rng.integers(5, 9))) for _ in range(500)}
    counts = {w: int(rng.choice([3, 4, 6, 12, 24, 100])) for w in words}
    got = found_groups(spelling.group_variants(spark.createDataFrame([*counts.items()], "word string, n long")))
    assert got == brute_groups(counts)
    assert max(n for *_, n, _ in got.values()) > 10


def test_long_words_are_compared_whole(spark):
    base = "abcdefghij" * 7
    counts = {}
    for i, size in enumerate((62, 63, 64, 65, 66, 70)):
        counts |= {base[:size]: 3 * 2**i, base[:9] + "z" + base[10:size]: 3, base[: size - 1] + "ÿ": 4, base[:20] + base[21:size]: 5}
    counts |= {"y" * 20_000: 3, "y" * 20_001: 9, "y" * 9_000 + "x" + "y" * 10_999: 3}
    got = found_groups(spelling.group_variants(spark.createDataFrame([*counts.items()], "word string, n long")))
    assert got == brute_groups(counts)


def test_documents(spark, data_root, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = brute_counts([(r.doc_id, r.text) for r in docs.collect()])
    got = found_groups(spelling.spelling_variants(docs.withColumn("n", docs.doc_id).withColumn("word", docs.text)))
    assert got == brute_groups(counts, all_edits)
    assert sum(form is not None for form, *_ in got.values()) > 50


def test_odd_rows_and_an_empty_table(spark):
    # Made-up texts: other scripts, signs between letters, missing keys and texts, repeated rows.
    rows = [(None, "Grüße grüße"), (1, None), (2, ""), (3, "中hello中HELLO_hello"), (3, "École école École École"), (3, "jello jello jello \U0001f600")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found_groups(spelling.spelling_variants(docs)) == brute_groups(brute_counts(rows))
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
