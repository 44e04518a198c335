"""Code length of texts under prediction by partial matching, next to a word-count baseline.

The model is a trie of byte contexts up to ``CONTEXT`` bytes long, counted over all training
texts. A byte is predicted from its longest known context. A byte never seen there costs an
escape, as likely as there are different bytes in the context (method C), and is then looked
for in the next shorter context with the bytes of the longer one ruled out. Texts are in
lower case and close with an end symbol.

The trie grows with the corpus, so it is never held in one place. Texts are read in shards,
and each shard names its distinct runs of a context and the byte after it. The runs of all
shards are dealt by the last bytes of their context, which brings together all that decides
their code lengths, except for the counts of the shortest contexts; these go to every task.
Each shard then gets the code lengths of its own runs back.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import compress, repeat
from operator import not_

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrips.llm.common import byte_words, stored

#: Bytes in the longest contexts; with the byte that follows they fit a 64-bit number.
CONTEXT = 5
#: Last bytes of a context that runs are dealt by; counts after shorter contexts go to every task.
DEALT_BY = 3
#: Stands for the end of a text and for what precedes it; no UTF-8 text holds this byte.
_END = b"\xff"
#: Words whose counts are sent to every task, the end of a text first; the rest are joined.
TABLE_WORDS, TABLE_WORD_BYTES = 50_000, 256
#: Distinct words that a task counts before it passes them on.
_COUNTED_WORDS = 150_000
#: Text in a shard, about, and text whose runs share a part of the trie, on average.
SHARD_BYTES, PART_BYTES = 8 << 20, 64 << 20
#: Most texts in a shard: a run and the number of its text share 64 bits.
SHARD_TEXTS = 1 << 16
#: Runs of a shard that are held at a time before equal ones are counted together.
PIECE_RUNS = 1 << 20
LEAST_PARTS = 64
#: The end of a text, counted like a word; no word is empty.
_END_WORD = b""


def _chunks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, lower-cased texts) of runs of rows with about ``SHARD_BYTES`` bytes, or ``SHARD_TEXTS`` rows."""
    start, size, part = 0, 0, []
    for row, text in enumerate(texts):
        part.append((text or "").encode("utf-8", "replace").lower())
        size += len(part[-1])
        if size >= SHARD_BYTES or len(part) == SHARD_TEXTS:
            yield start, part
            start, size, part = row + 1, 0, []
    if part:
        yield start, part


def byte_runs(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Every byte and end with the ``CONTEXT`` bytes before it, as one number, in order and some at a time."""
    gap = _END * CONTEXT
    s = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    within = np.ones(len(s) - CONTEXT, bool)
    ends = np.cumsum([len(t) + CONTEXT for t in texts])
    for pad in range(1, CONTEXT):  # runs that reach from one text into the next
        within[ends - pad] = False
    for start in range(0, len(within), PIECE_RUNS):
        wanted = within[start : start + PIECE_RUNS]
        runs = np.zeros(len(wanted), np.int64)
        for i in range(start, start + CONTEXT + 1):
            runs <<= 8
            runs |= s[i : i + len(runs)]
        yield runs[wanted]


def distinct_runs(texts: list[bytes], learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of some texts, sorted, and how often the learned texts hold each."""
    flags = np.repeat(learned, [len(t) + 1 for t in texts])
    distinct, counts, at = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for runs in byte_runs(texts):
        at += len(runs)
        runs <<= 1
        runs |= flags[at - len(runs) : at]
        runs.sort()
        first = _firsts(runs >> 1)
        found = np.add.reduceat(runs & 1, first) if len(runs) else runs
        distinct, counts = _summed(np.concatenate([distinct, runs[first] >> 1]), np.concatenate([counts, found]))
    return distinct, counts


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each distinct value starts in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def _summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and the sum of their counts."""
    order = np.argsort(values, kind="stable")
    first = _firsts(values := values[order])
    return values[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted number among sorted keys, 0 if it is none."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def run_codes(runs: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 probability of the last byte of each run after the others.

    ``runs`` are sorted and distinct, with how often the training texts hold each (0: never),
    and include all training runs that share their last ``DEALT_BY`` context bytes with one of
    them. ``short`` has the runs of ``DEALT_BY`` bytes of all training texts, and their counts.
    """
    codes, left = np.zeros(len(runs)), np.arange(len(runs))
    keys, n = runs[counts > 0], counts[counts > 0]
    ruled_out, ruled_total = np.zeros(len(runs), np.int64), np.zeros(len(runs), np.int64)
    for order in range(CONTEXT, -1, -1):
        wanted = runs[left] & ((1 << 8 * (order + 1)) - 1)
        first = _firsts(keys >> 8)
        contexts, kinds = keys[first] >> 8, np.diff(first, append=len(keys))
        all_kinds = _lookup(contexts, kinds, wanted >> 8)
        new_kinds = all_kinds - ruled_out
        total = _lookup(contexts, np.add.reduceat(n, first), wanted >> 8) - ruled_total + new_kinds
        seen = _lookup(keys, n, wanted)
        codes[left] += np.log10(np.where(new_kinds > 0, np.where(seen > 0, seen, new_kinds) / np.maximum(total, 1), 1))
        missed = seen == 0
        left, ruled_out = left[missed], all_kinds[missed]
        if order:
            shorter = keys & ((1 << 8 * order) - 1)
            keys, n = short if order == DEALT_BY else _summed(shorter, n)
            ruled_total = _lookup(contexts, np.add.reduceat(_lookup(keys, n, shorter), first), wanted[missed] >> 8)
    codes[left] -= np.log10(256 - len(keys))
    return codes


def _parts(runs: np.ndarray, n_parts: int) -> np.ndarray:
    """Part of the trie that decides each run."""
    context = (runs >> 8) & ((1 << 8 * DEALT_BY) - 1)
    return (context * 0x9E3779B1 % (1 << 32) >> 8) % n_parts


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers, their bytes sorted by place, which makes them smaller."""
    return zstandard.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<i8").reshape(-1)


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts; the empty word stands for the ends of texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            counts[_END_WORD] += len(batch)
            for t in batch["text"]:
                counts.update(byte_words(t))
                if len(counts) > _COUNTED_WORDS:
                    yield pd.DataFrame({"word": [*counts], "n": [*counts.values()]})
                    counts.clear()
        yield pd.DataFrame({"word": [*counts], "n": [*counts.values()]})

    return texts.select(F.col(text).alias("text")).mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _short_runs(named: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``DEALT_BY`` bytes in the training texts, sorted, and their counts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << 8 * DEALT_BY, np.uint32)
        for batch in batches:
            for steps, counts in zip(batch["runs"], batch["counts"], strict=True):
                np.add.at(seen, np.cumsum(_unpacked(steps)) & (len(seen) - 1), _unpacked(counts).astype(np.uint32))
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"run": found, "n": seen[found].astype(np.int64)})

    table = named.select("runs", "counts").mapInPandas(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    runs, counts = table["run"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(runs)
    return runs[order], counts[order]


def _part_codes(named: DataFrame) -> DataFrame:
    """(shard, part, codes): the code lengths of the runs that each shard names in each part."""
    short = _short_runs(named)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [np.cumsum(_unpacked(steps)) for steps in rows["runs"]]
        runs = np.concatenate(lists)
        distinct, counts = _summed(runs, np.concatenate([_unpacked(c) for c in rows["counts"]]))
        codes = run_codes(distinct, counts, short).astype("<f4")
        return pd.DataFrame({"shard": rows["shard"], "part": rows["part"], "codes": [codes[np.searchsorted(distinct, x)].tobytes() for x in lists]})

    return named.groupBy("part").applyInPandas(run, "shard long, part int, codes binary")


def _shard_scores(texts: list[bytes], found: pd.DataFrame, n_parts: int) -> np.ndarray:
    """log10 probability of each text of a shard and its end.

    Every run carries the number of its text, so one sort both finds the distinct runs and
    tells which texts spend their code lengths; no run has to be looked up.
    """
    owners = np.repeat(np.arange(len(texts), dtype=np.uint16), [len(t) + 1 for t in texts])
    runs, at = np.empty(len(owners), np.uint64), 0
    for piece in byte_runs(texts):
        runs[at : at + len(piece)] = piece
        at += len(piece)
    runs <<= 16
    runs |= owners
    runs.sort()
    owners = runs.astype(np.uint16)
    runs >>= 16
    first = _firsts(runs)
    codes = np.empty(len(first), np.float32)
    order = np.argsort(_parts(runs[first].astype(np.int64), n_parts), kind="stable")
    codes[order] = np.frombuffer(b"".join(found.sort_values("part")["codes"]), "<f4")
    spent = np.repeat(codes, np.diff(first, append=len(runs)))
    scores = np.zeros(len(texts))
    for start in range(0, len(runs), PIECE_RUNS):
        scores += np.bincount(owners[start : start + PIECE_RUNS], spent[start : start + PIECE_RUNS], len(texts))
    return scores


def _known_words(texts: list[bytes], table: dict[bytes, float]) -> dict[str, list]:
    """Tokens of each text, how many the table holds, the sum of their values, and the words it lacks."""
    out = {"n_tokens": [], "n_table": [], "table_sum": [], "rare": []}
    for text in texts:
        words = text.split()
        found = [*map(table.get, words, repeat(0.0)), table.get(_END_WORD, 0.0)]  # no word of the table has the value 0
        rare = [*compress(words, map(not_, found))]
        for name, value in zip(out, (len(found), len(found) - found.count(0.0), sum(found), rare), strict=True):
            out[name].append(value)
    return out


def score_texts(texts: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_tokens, n_known, train_tokens, base_score and score.

    Rows for which ``training`` holds are learned from; all are scored, whole. Tokens are the
    words between ASCII white space, A-Z in lower case, and one end. ``base_score`` adds up the
    log10 of their add-one shares in the training texts, ``score`` is the byte model's log10
    probability. A null text counts as empty. Repeated rows are scored each.
    """
    learned = texts.where(training)
    counts = stored(count_words(learned, text), "word-counts")
    train_tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.length("word") <= TABLE_WORD_BYTES).orderBy(F.length("word") > 0, F.desc("n"), "word").limit(TABLE_WORDS).collect()
    table = {bytes(r.word): float(np.log10(r.n + 1)) for r in frequent}

    rows = texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("learned"))
    n_parts = max(LEAST_PARTS, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)
    schema = pa.schema(
        [("shard", pa.int64()), ("row", pa.int64()), ("key", pa.int64()), ("texts", pa.binary()), ("n_tokens", pa.int64()), ("n_table", pa.int64())]
        + [("table_sum", pa.float64()), ("rare", pa.list_(pa.binary())), ("part", pa.int32()), ("runs", pa.binary()), ("counts", pa.binary())]
    )

    def batch_of(n: int, **columns: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, part in _chunks(t.as_py() for t in batch.column("text")):
                yield batch_of(
                    len(part),
                    row=range(shard, shard + len(part)),
                    key=batch.column("key").slice(start, len(part)).to_pylist(),
                    **_known_words(part, table),
                )
                yield batch_of(1, shard=[shard], texts=[zstandard.compress(_END.join(part), 5)])
                learned = batch.column("learned").slice(start, len(part)).to_numpy(zero_copy_only=False)
                distinct, counts = distinct_runs(part, learned)
                parts = _parts(distinct, n_parts)
                order = np.argsort(parts, kind="stable")
                cuts = _firsts(parts[order])
                yield batch_of(
                    len(cuts),
                    shard=[shard] * len(cuts),
                    part=parts[order][cuts],
                    runs=[_packed(np.diff(x, prepend=0)) for x in np.split(distinct[order], cuts[1:])],
                    counts=[_packed(x) for x in np.split(counts[order], cuts[1:])],
                )
                shard += len(part)

    fields = "shard long, row long, key long, texts binary, n_tokens long, n_table long, table_sum double, rare array<binary>, part int, runs binary, counts binary"
    shards = stored(rows.mapInArrow(run, fields), "text-shards")
    read = shards.where("row is not null")
    codes = _part_codes(shards.where("part is not null").select("shard", "part", "runs", "counts"))

    def add_up(these: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        scores = _shard_scores(zstandard.decompress(these["texts"][0]).split(_END), found, n_parts)
        return pd.DataFrame({"row": these["shard"][0] + np.arange(len(scores)), "score": scores})

    scores = shards.where("texts is not null").select("shard", "texts").groupBy("shard").cogroup(codes.groupBy("shard")).applyInPandas(add_up, "row long, score double")
    scored = read.select("row", "key", "n_tokens", "n_table", "table_sum").join(scores, "row")
    others = (
        read.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"), F.count("*").alias("n_rare"))
    )
    return scored.join(others, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_table") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("table_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(train_tokens + kinds + 1))).alias("base_score"),
        "score",
    )
