"""Exact token counts of whole texts by a tokenizer that drops white space.

No token then spans white space, so a text has as many tokens as its words have in all, and
few words need the tokenizer. Words that are frequent in a small sample are encoded once and
their lengths go to every task as one bounded table. Other words are encoded in batches where
they occur and kept in a bounded cache for the rest of the task. So every text is counted
whole and exactly, whatever the table holds, in one pass and without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words in the table sent to every task.
TABLE_WORDS = 50_000
#: Texts from which the table's words are drawn, and how many characters of each are looked at.
SAMPLE_TEXTS, SAMPLE_CHARS = 4_000, 5_000
#: Words longer than this stay out of the table, which bounds its size in bytes.
TABLE_WORD_BYTES = 64
#: Distinct words counted or cached by a task at once.
CACHED_WORDS = 400_000
_TEXTS_AT_ONCE = 500


def _encode(tokenizer: Tokenizer, words: list[bytes]) -> dict[bytes, int]:
    texts = [w.decode("utf-8", "replace") for w in words]
    return {w: len(e.ids) for w, e in zip(words, tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True)}


def frequent_words(texts: DataFrame, text: str = "text") -> list[bytes]:
    """The most frequent words of a sample of the texts, which only decide what is looked up fast."""
    sample = texts.select(F.substring(F.col(text), 1, SAMPLE_CHARS).alias("text")).limit(SAMPLE_TEXTS)
    counts = Counter(w for row in sample.collect() for w in (row.text or "").encode().split() if len(w) <= TABLE_WORD_BYTES)
    return [w for w, _ in counts.most_common(TABLE_WORDS)]


def count_tokens(texts: DataFrame, tokenizer_file: str, limit: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) for each row.

    ``tokenizer_file`` is read here and sent along, so workers need no copy of it. Its
    normalizer and splitter must drop white space. Begin and end tokens are not added; special
    strings inside a text count as the tokenizer takes them. A null text counts as empty.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    table = _encode(tokenizer, frequent_words(texts, text))
    definition = tokenizer.to_str()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, lengths = Tokenizer.from_str(definition), dict(table)
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.iloc[start : start + _TEXTS_AT_ONCE]
                raw = [(t or "").encode() for t in part["text"]]
                split = [r.split() for r in raw]
                missing = set().union(*split).difference(lengths)
                if len(lengths) + len(missing) > CACHED_WORDS:
                    lengths = dict(table)
                    missing = set().union(*split).difference(lengths)
                lengths.update(_encode(encoder, list(missing)))
                tokens = [sum(map(lengths.__getitem__, words)) for words in split]
                yield pd.DataFrame({"key": part["key"], "n_bytes": [*map(len, raw)], "n_tokens": tokens})

    rows = texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    counted = rows.mapInPandas(run, "key long, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("key", key).withColumn("over_limit", F.col("n_tokens") > limit)
