"""Near-duplicate texts by SimHash, linked within two bits.

A fingerprint is cut into 16 segments of four bits, and the number of one-bits of each
segment places it on a 16-dimensional grid. One differing bit moves a fingerprint one step
on this grid, so the Manhattan distance between two places is never more than the number of
differing bits, and two fingerprints within two bits share a grid point that is at most one
step from each. Each distinct fingerprint is therefore posted at its own place and the
places one step away; points that hold a single fingerprint go.

What is left is verified exactly and without listing pairs: a fingerprint at a point names
the numbers it becomes there with at most one changed bit. Two fingerprints share such a
number exactly if they differ in at most two bits, so every group around a number is linked
to its smallest member. Groups of any size cost rows in proportion to their members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrips.llm.common import byte_words
from geotrips.session import checkpoint_root

SEED = 42
#: A fingerprint is common if it has more than one in so many rows.
COMMON_PARTS = 10_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles, repeats included; 0 without words."""
    words = byte_words(text)
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - k + 1)
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """(key, fingerprint as a signed long) of each row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"key": batch["key"], "fingerprint": prints.view(np.int64)})

    rows = texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(run, "key long, fingerprint long").withColumnRenamed("key", key)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b), a > b, that join all distinct ``fingerprint`` values within two bits of each other."""
    place = " + ".join(f"shiftleft(cast(bit_count(shiftright(fingerprint, {4 * i}) & 15) as bigint), {3 * i})" for i in range(16))
    posted = (
        prints.select("fingerprint")
        .distinct()
        .withColumn("place", F.expr(place))
        .withColumn(
            "post",
            F.explode(
                F.expr(
                    "concat(array(named_struct('point', place, 'segment', -1, 'bit', 0)),"
                    " transform(filter(sequence(0, 15), i -> (shiftright(place, 3 * i) & 7) < 4),"
                    "  i -> named_struct('point', place + shiftleft(1L, 3 * i), 'segment', i, 'bit', 0)),"
                    " transform(filter(sequence(0, 15), i -> (shiftright(place, 3 * i) & 7) > 0),"
                    "  i -> named_struct('point', place - shiftleft(1L, 3 * i), 'segment', i, 'bit', 1)))"
                )
            ),
        )
        .select("fingerprint", "post.*")
    )
    shared = posted.withColumn("n", F.count("*").over(Window.partitionBy("point"))).where("n > 1")
    middles = shared.select(
        "fingerprint",
        F.explode(
            F.expr(
                "if(segment < 0, array(fingerprint), transform(filter(sequence(4 * segment, 4 * segment + 3),"
                " i -> (shiftright(fingerprint, i) & 1) = bit), i -> fingerprint ^ shiftleft(1L, i)))"
            )
        ).alias("middle"),
    )
    first = middles.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return middles.join(first, "middle").where("fingerprint > b").select(F.col("fingerprint").alias("a"), "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(a, b) for each linked node that is not the smallest of its component: b is that smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then each node links its smaller neighbours to the smallest. Each round is a
    checkpoint, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    links, before = links.checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if state == before:
            return links
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(least).distinct().checkpoint()


def near_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Per row: key, fingerprint (16 hex digits) and ``component_id``, the smallest key of its group.

    Texts link if their fingerprints differ in at most two bits, and links reach across a
    group. Texts without words, null ones too, have fingerprint zero and link like any other.
    Repeated rows stay; a null key is never a ``component_id`` unless its group has no other.
    """
    checkpoint_root(texts.sparkSession)
    prints = fingerprints(texts, key, text, shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first"), F.count("*").alias("n"))
    roots = components(near_links(prints)).select(F.col("a").alias("fingerprint"), F.col("b").alias("root"))
    rooted = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id", "n").checkpoint()
    # Fewer than COMMON_PARTS fingerprints hold more than that part of the rows each. They go to
    # every task, so that no task gets all copies of one text.
    common = F.broadcast(groups.where(F.col("n") * COMMON_PARTS > prints.count()))
    others = prints.join(common, "fingerprint", "left_anti").join(groups, "fingerprint")
    return prints.join(common, "fingerprint").unionByName(others).select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """The rows whose key is the smallest of its group, once each. Rows with a null key all stay."""
    groups = near_duplicates(texts.where(F.col(key).isNotNull()), key, text, shingle_words)
    copies = groups.where(F.col(key) != F.col("component_id")).select(key)
    kept = texts.join(copies, key, "left_anti").select(texts.columns)
    return kept.where(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(kept.where(F.col(key).isNull()))
