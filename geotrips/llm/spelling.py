"""Words that differ by one letter, found by sorting their permuterm rotations.

A word closed by a terminator is turned so that each letter in turn comes last. Without that
last letter, the turned words that agree are those with another letter in the same place.
A shorter word, turned at the same place and kept whole, agrees with them too if they have one
letter more there. So all neighbours of a word lie next to it once the turned words are
sorted. A run of equal ones has one member for each letter of the alphabet at most, and no
pair of words meets in two runs, so neighbours are counted run by run without listing pairs.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrips.llm.common import stored
from geotrips.operators.ids import assign_ids

#: Words shorter or rarer than this are left out.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: One word run in so many has a letter taken out, chosen by its hash.
MISSPELT = 97
#: Letters A-Z in lower case and U+00C0 to U+00FF; any other character, as a byte, becomes a space.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_END = b"$"
#: Turned words up to this length are compared as they are, longer ones by a 127-bit fingerprint.
_PLAIN = 64
_PRIME, _BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835
#: Distinct words that a task counts, and turned words that it makes, before it passes them on.
_COUNTED, _TURNED = 200_000, 50_000
#: Words that a task turns; each makes about twenty rows.
_WORDS_PER_TASK = 25_000


def word_runs(text: str | None) -> list[bytes]:
    """Runs of letters in Latin-1, A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").lower().translate(_LETTERS).split()


def misspelt(run: bytes, key_hash: int, one_in: int) -> bytes:
    """The run, or the run less one letter if ``one_in`` divides the hash of key and run."""
    h = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), key_hash)
    return run if h % one_in else run[: h % len(run)] + run[h % len(run) + 1 :]


def count_words(texts: DataFrame, key: str = "doc_id", text: str = "text", one_in: int = MISSPELT) -> DataFrame:
    """(word, n): the words of all texts with at least ``LEAST_LETTERS`` letters and ``LEAST_COUNT`` occurrences.

    One run of letters in ``one_in`` is misspelt first, so that word lists without typing errors
    still show how well variants are found. The choice depends on the text's key and the run only.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode("latin-1") for w in total], "n": [*total.values()]})

        for batch in batches:
            for name, body in zip(batch["key"], batch["text"], strict=True):
                key_hash = zlib.crc32(f"{name or ''}:".encode())
                for word, n in Counter(word_runs(body)).items():
                    if len(word) >= LEAST_LETTERS and len(word := misspelt(word, key_hash, one_in)) >= LEAST_LETTERS:
                        total[word] += n
                if len(total) > _COUNTED:
                    yield counted()
                    total.clear()
        yield counted()

    rows = texts.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    counts = rows.mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


def turned(word: bytes) -> Iterator[tuple[bytes, bool, bool]]:
    """(turned word, whether whole, whether the left-out letter differs from the one before it).

    One whole turn for each place a letter could be put in, and one for each letter left out.
    """
    closed, size = word + _END, len(word) + 1
    if size > _PLAIN:
        heads, powers = [0], [1]
        for letter in closed:
            heads.append((heads[-1] * _BASE + letter + 1) % _PRIME)
            powers.append(powers[-1] * _BASE % _PRIME)

    def joined(start: int, stop: int) -> bytes:
        """The letters from ``start`` on, then those before ``stop``."""
        if size - start + stop <= _PLAIN:
            return closed[start:] + closed[:stop]
        tail = heads[size] - heads[start] * powers[size - start]
        return b"#" + ((tail * powers[stop] + heads[stop]) % _PRIME).to_bytes(16, "big")

    for i in range(size):
        yield joined(i, i), True, False
    for i in range(len(word)):
        yield joined(i + 1, i), False, i == 0 or word[i] != word[i - 1]


def _turned_words(words: DataFrame) -> DataFrame:
    """(turned, whole, first, id, n) for every turn of every word."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for batch in batches:
            for i, word, n in zip(batch["id"], batch["word"], batch["n"], strict=True):
                for turn in turned(word.encode("latin-1")):
                    rows.append((*turn, i, n))
                    if len(rows) >= _TURNED:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
        yield pd.DataFrame(rows, columns=names)

    names = ["turned", "whole", "first", "id", "n"]
    return words.mapInPandas(run, "turned binary, whole boolean, first boolean, id long, n long")


def _near(a: Column, b: Column) -> Column:
    """Whether two members of a run are neighbours there; a letter left out of several equal ones counts once."""
    return (a["id"] != b["id"]) & F.when(a["whole"], b["first"]).when(b["whole"], a["first"]).otherwise(F.lit(True))


def neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for each word that has a neighbour; best is its commonest (n, -id)."""
    member = F.struct("id", "n", "whole", "first")
    dealt = words.repartition(words.count() // _WORDS_PER_TASK + 1)
    runs = _turned_words(dealt).groupBy("turned").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)

    def seen_from(a: Column) -> Column:
        others = F.filter("members", lambda b: _near(a, b))
        return F.struct(a["id"].alias("id"), F.size(others).alias("n_near"), F.array_max(F.transform(others, lambda b: F.struct(b["n"], -b["id"]))).alias("best"))

    seen = runs.select(F.inline(F.transform("members", seen_from))).where(F.col("n_near") > 0)
    return seen.toDF("id", "n_near", "best").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root) from (id, form): follow the forms to the last, twice as far in each round."""
    links = forms.select("id", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = links.join(ahead, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = stored(moved, "spelling-roots")
        if moved.where("moved").isEmpty():
            return moved.select("id", "root")
        links = moved.select("id", "root")


def group_variants(counts: DataFrame) -> DataFrame:
    """Per word: word, form, root, n, n_near and form_n, from distinct words in Latin-1 with their counts.

    Two words are near if one letter put in, taken out or replaced makes one the other. A word's
    ``form`` is its commonest near word, the first in code-point order of equally common ones, if
    that is at least twice as common, else null. ``root`` follows the forms to the last one.
    """
    ordered = counts.select("word", "n").orderBy("word")
    words = stored(assign_ids(ordered), "spelling-words")
    near = neighbours(words).select("id", "n_near", F.col("best")["n"].alias("near_n"), (-F.col("best").getField("col2")).alias("near"))
    found = words.join(near, "id", "left")
    commoner = F.col("near_n") >= 2 * F.col("n")
    found = stored(found.select("id", "word", "n", "n_near", F.when(commoner, F.col("near")).alias("form"), F.when(commoner, F.col("near_n")).alias("form_n")), "spelling-forms")
    forms = found.where("form is not null")
    names = words.select(F.col("id").alias("form"), F.col("word").alias("form_word"))
    roots = _roots(forms.select("id", "form")).join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    return (
        found.join(forms.select("id", "form").join(names, "form").select("id", "form_word"), "id", "left")
        .join(roots.select("id", "root_word"), "id", "left")
        .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def spelling_variants(texts: DataFrame, key: str = "doc_id", text: str = "text", one_in: int = MISSPELT) -> DataFrame:
    """The words of whole texts, grouped by spelling; see ``count_words`` and ``group_variants``.

    A null text has no words and a null key counts as empty. Repeated rows count as texts of
    their own. Without texts there are no words.
    """
    return group_variants(count_words(texts, key, text, one_in))
