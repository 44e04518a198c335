"""Benchmark passages inside training texts.

Each item is compared with windows of its own number of words, slid over every text; a text
that is somewhat shorter than the item is compared whole. A
window's SimHash is looked up in the items of that length: eight blocks of eight bits, of
which one at least differs in no more than two bits if the whole differs in no more than
``RADIUS``, so no item within the radius is missed. What is found counts only if the weighted
Jaccard similarity of five-word shingles (weights: how often each occurs) is high enough.

A window as similar as that has at least the same share of its shingles from the benchmark,
so windows with fewer are passed over before hashing; this loses nothing and leaves most
texts with one set lookup per word.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Differing bits up to which the blocks find every item; texts at the least similarity differ in about ten.
RADIUS = 20
#: Items held by each task at once; more are searched for in further passes.
ITEMS_AT_ONCE = 10_000
#: Words whose windows are hashed at once.
_PIECE = 1 << 12
_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
#: Whether two bytes differ in two bits at most.
_NEAR_BYTES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= 2


def _words(text: str | None) -> list[bytes]:
    """Words in lower case, ASCII punctuation taken as space."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SPACES).split()


def _shingles(words: list[bytes]) -> Iterator[tuple[bytes, ...]]:
    """Runs of ``SHINGLE_WORDS`` words in order; fewer words make a single run."""
    return zip(*(words[i:] for i in range(min(SHINGLE_WORDS, len(words)))), strict=False)


def _hashes(shingles: Iterable[tuple[bytes, ...]]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles)), np.uint64)


def _similarity(a: Counter, b: Counter) -> float:
    shared = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return shared / (a.total() + b.total() - shared)


def _window_prints(hashes: np.ndarray, size: int, starts: np.ndarray) -> np.ndarray:
    """SimHash bytes of the windows of ``size`` shingles at ``starts``."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.vstack([np.zeros(64, np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1, bitorder="little")


class ItemIndex:
    """Benchmark items by number of shingles, each group with the bytes of its SimHashes."""

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        by_size: dict[int, list[tuple[int, Counter, np.ndarray]]] = defaultdict(list)
        known: set[tuple[bytes, ...]] = set()
        for item_id, text in items:
            shingles = list(_shingles(_words(text)))
            known.update(shingles)
            hashes = _hashes(shingles)
            if len(hashes):
                by_size[len(hashes)].append((item_id, Counter(hashes.tolist()), _window_prints(hashes, len(hashes), np.array([0]))[0]))
        self.items = {size: [(i, counts) for i, counts, _ in group] for size, group in by_size.items()}
        self.prints = {size: np.array([p for *_, p in group]) for size, group in by_size.items()}
        #: For each block and byte value, which items of the size have a byte there within two bits.
        self.posts = {size: [_NEAR_BYTES[:, prints[:, block]] for block in range(8)] for size, prints in self.prints.items()}
        self.known = frozenset(known)

    def near(self, size: int, windows: np.ndarray) -> np.ndarray:
        """(window, item) positions of all fingerprints of ``size`` shingles within ``RADIUS`` bits."""
        met = np.logical_or.reduce([post[windows[:, block]] for block, post in enumerate(self.posts[size])])
        pairs = np.argwhere(met)
        bits = np.bitwise_count(windows[pairs[:, 0]] ^ self.prints[size][pairs[:, 1]]).sum(axis=1)
        return pairs[bits <= RADIUS]

    def leaks(self, text: str | None, similarity: float) -> dict[int, tuple[float, int]]:
        """Most similar window for each item in the text: {item: (similarity, first word)}."""
        words = _words(text)
        best: dict[int, tuple[float, int]] = {}
        if self.known.isdisjoint(_shingles(words)):
            return best
        hashes = _hashes(_shingles(words))
        listed = hashes.tolist()
        known = np.fromiter(map(self.known.__contains__, _shingles(words)), bool, len(listed))
        running = np.concatenate([[0], np.cumsum(known)])
        for size, items in self.items.items():
            length = min(size, len(hashes))  # a text shorter than the item is a single window
            if length < similarity * size:
                continue
            starts = np.flatnonzero(running[length:] - running[:-length] >= similarity * size)
            for piece in np.split(starts, np.flatnonzero(np.diff(starts // _PIECE)) + 1) if len(starts) else ():
                first, last = int(piece[0]), int(piece[-1]) + length
                for at, n in self.near(size, _window_prints(hashes[first:last], length, piece - first)).tolist():
                    start, (item_id, counts) = int(piece[at]), items[n]
                    score = _similarity(counts, Counter(listed[start : start + length]))
                    if score >= similarity and score > best.get(item_id, (0.0, 0))[0]:
                        best[item_id] = (score, start)
        return best


def _indexes(benchmark: DataFrame, item: str, item_text: str) -> Iterator[ItemIndex]:
    """The benchmark's items in indexes of about ``ITEMS_AT_ONCE``; one, if it has none."""
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).alias("text"))
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i)
        yield ItemIndex([tuple(r) for r in part.collect()])


def find_leaks(
    texts: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """(key, item, similarity, first_word) for each text and each item that a passage of it repeats.

    A text without benchmark passages has no row. An item of fewer than five words is found
    only in a text of exactly these words; null and empty texts and items match nothing.
    Repeated rows each give their own result. Words are compared in lower case and without
    ASCII punctuation.
    """
    rows = texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = None
    for index in _indexes(benchmark, item, item_text):

        def run(batches: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                leaks = [
                    (k, n, score, start)
                    for k, t in zip(batch["key"], batch["text"], strict=True)
                    for n, (score, start) in index.leaks(t, similarity).items()
                ]
                yield pd.DataFrame(leaks, columns=["key", "item", "similarity", "first_word"])

        one = rows.mapInPandas(run, "key long, item long, similarity double, first_word long")
        found = one if found is None else found.union(one)
    return found.withColumnsRenamed({"key": key, "item": item})


def drop_leaks(
    texts: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The rows whose text repeats no benchmark item, with all their columns.

    Each row is judged by its own text in the pass that reads it, whatever its key, so no
    text is shuffled.
    """
    for index in _indexes(benchmark, item, item_text):

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.leaks(t, similarity) for t in batch.column(text).to_pylist()], pa.bool_()))

        texts = texts.mapInArrow(run, texts.schema)
    return texts
