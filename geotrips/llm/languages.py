"""Language of texts by hyperdimensional profiles.

Every letter has a random vector of +1 and -1 drawn from its code point. A run of three
letters is the product of their vectors, each first turned by its place in the run, so the
same letters in another order give an unrelated vector. A text is the sum over its runs; the
profile of a language is the sum of its texts at length one. A text has the language whose
profile lies closest to it by cosine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers in a vector, and letters in a run.
DIMENSIONS, RUN = 1024, 3
#: Texts a language's profile is made of, about, and the longest among them.
MAX_TEXTS, MAX_TEXT_CHARS = 1000, 200_000
#: The answer for a text without letters.
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")
_BLOCK = 2048


@lru_cache(maxsize=1 << 16)
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng([code, 29]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def text_vector(text: str | None) -> np.ndarray | None:
    """Sum of the vectors of all runs of a text, at length one; None if it has no letters.

    Case is ignored, and whatever stands between two words counts as one space.
    """
    words = _NO_LETTERS.sub(" ", text or "").strip().lower()
    if not any(map(str.isalpha, words)):
        return None
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32)
    letters, places = np.unique(codes, return_inverse=True)
    runs = np.zeros(len(codes) - RUN + 1, np.int64)
    for i in range(RUN):
        runs = runs * len(letters) + places[i : i + len(runs)]
    runs, counts = np.unique(runs, return_counts=True)
    table = np.stack([letter_vector(int(c)) for c in letters])
    turned = [np.roll(table, RUN - 1 - i, axis=1) for i in range(RUN)]
    total = np.zeros(DIMENSIONS, np.float32)
    for start in range(0, len(runs), _BLOCK):
        rest, bound = runs[start : start + _BLOCK], np.int8(1)
        for i in reversed(range(RUN)):
            rest, letter = np.divmod(rest, len(letters))
            bound = bound * turned[i].take(letter, axis=0)
        # Not a BLAS product: its threads would wait on each other for so small a sum.
        total += np.einsum("i,ij->j", counts[start : start + _BLOCK].astype(np.float32), bound)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def train(texts: DataFrame, language: str = "lang", text: str = "text", max_texts: int = MAX_TEXTS) -> dict[str, np.ndarray]:
    """The profile of each language, from about ``max_texts`` different texts drawn by a seeded hash.

    Rows without a language, without text or longer than ``MAX_TEXT_CHARS`` teach nothing.
    """
    rows = texts.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text"), F.xxhash64(text, F.lit(13)).alias("hash"))
    usable = rows.where(F.col("language").isNotNull() & (F.length("text") <= MAX_TEXT_CHARS))
    sizes = usable.groupBy("language").agg(F.approx_count_distinct("hash").alias("texts")).collect()
    # Hashes spread evenly over 64 bits, so those below a cut are the wanted share of the texts.
    cuts = [(r.language, min(int(2**64 * max_texts / max(r.texts, 1)) - 2**63, 2**63 - 1)) for r in sizes]
    cut = texts.sparkSession.createDataFrame(cuts, "language string, cut long")
    chosen = usable.join(cut, "language").where(F.col("hash") <= F.col("cut")).dropDuplicates(["language", "hash"])

    def bundle(these: pd.DataFrame) -> pd.DataFrame:
        vectors = [v for v in map(text_vector, these["text"]) if v is not None]
        return pd.DataFrame({"language": these["language"][:1], "profile": [np.sum(vectors, axis=0, dtype=np.float64)] if vectors else [None]})

    profiles = chosen.groupBy("language").applyInPandas(bundle, "language string, profile array<double>").collect()
    return {r.language: np.array(r.profile) / np.linalg.norm(r.profile) for r in sorted(profiles) if r.profile}


def predict(texts: DataFrame, profiles: dict[str, np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) per row, from its whole text; the score is the cosine, 0 at least.

    A text without letters, null included, is ``UNKNOWN`` at score 0, and so is every text if
    there are no profiles. Of equally close languages the first by name wins. Repeated rows
    are answered each.
    """
    names = [*profiles]
    table = np.stack([*profiles.values()], axis=1) if profiles else None

    def nearest(text: str | None) -> tuple[str, float]:
        vector = text_vector(text)
        if vector is None or table is None:
            return UNKNOWN, 0.0
        cosines = vector @ table
        best = int(cosines.argmax())
        return names[best], float(np.clip(cosines[best], 0, 1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [nearest(t) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "lang_pred": [name for name, _ in found], "score": [score for _, score in found]})

    rows = texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(run, "key long, lang_pred string, score double").withColumnRenamed("key", key)
