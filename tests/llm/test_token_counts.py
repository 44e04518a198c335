import os

from tokenizers import Tokenizer

from geotrips.llm import token_counts


def test_counts_equal_the_tokenizer(spark, odd, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [
        None, "", " \n\t ", "It's we'll 'S don't", "a<|endoftext|>b <|startoftext|>", "Á ́x İI ﬁ ΑΣ", "a\x1cb c d e\x85f",
        "😀😀 12345 १२३ --!?", "x" * 30_000, "of of of the the " * 3000,
    ]
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-i, t) for i, t in enumerate(texts, 1)] * 2, "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(path)
    want = sorted(
        (str(r.doc_id), len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()
    )
    monkeypatch.setattr(token_counts, "TABLE_WORDS", 500)
    got = token_counts.count_tokens(docs.selectExpr("*", "1 as n_tokens"), path).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 2048) for r in got)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0
