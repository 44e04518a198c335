import random
from collections import defaultdict

import xxhash

from geotrips.llm import simhash


def brute_fingerprint(text):
    words, word = [], b""
    for b in (text or "").encode() + b" ":
        if b == 0x20 or 9 <= b <= 13:
            words += [word] if word else []
            word = b""
        else:
            word += bytes([b + 32 if 65 <= b <= 90 else b])
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    """Smallest id reachable over links of at most two bits; prints: {id: fingerprint}."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_fingerprints_equal_their_definition():
    for text in [None, "", " \n", "One", "One two", "a b c d e A B c", "É\x1cx y z " * 50, "w" * 10_000]:
        assert simhash.fingerprint(text) == brute_fingerprint(text)


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_links_reach_all_within_two_bits(spark):
    rng = random.Random(5)
    prints, at = {}, 0
    for _ in range(30):
        at = rng.getrandbits(64)
        for _ in range(12):  # chains whose steps change zero to four bits
            prints[len(prints)] = at
            for _ in range(rng.randrange(5)):
                at ^= 1 << rng.randrange(64)
    want = brute_components(prints)
    df = spark.createDataFrame([(signed(p),) for p in prints.values()], "fingerprint long")
    roots = {r.a: r.b for r in simhash.components(simhash.near_links(df)).collect()}
    groups = defaultdict(set)
    for i, p in prints.items():
        groups[roots.get(signed(p), signed(p))].add(i)
    assert sorted(map(sorted, groups.values())) == sorted(
        sorted(i for i in want if want[i] == r) for r in set(want.values())
    )


def test_documents_equal_all_pairs(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    docs = docs.withColumn("component_id", docs.lang)
    prints = {r.doc_id: brute_fingerprint(r.text) for r in docs.collect()}
    want = brute_components(prints)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}


def test_one_document_of_each_group_stays(spark):
    text = "the same words in the same order make the same text"
    rows = [(3, text), (1, text.upper()), (1, text.upper()), (2, "something else"), (None, text), (4, None), (5, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == ["doc_id", "text"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "4", "None"]
    assert simhash.drop_near_duplicates(df.limit(0)).count() == 0
