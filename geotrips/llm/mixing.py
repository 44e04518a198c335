"""Mix sources to target weights by choosing whole documents that fit each source's budget."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrips.session import checkpoint_root

WEIGHTS = (3, 1, 2)
#: Largest budget left to the dynamic programme, in words.
FIT_WITHIN = 1 << 17
#: Parts in which the documents of one source and length are ranked.
SLOTS = 64


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources by name, null last, have the weights in turn and divide ``share`` of all sizes by
    them. No target passes ``most`` times its source's size; what is over goes to the others
    by weight. Targets are then ``least(cap, level * weight)`` for one common level, found from
    running sums over the sources in the order in which they reach their caps. One task does
    this for the table of sources, which has a row of three numbers for each.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    named = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * most)
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = named.withColumn("level", (F.sum("source_size").over(everything) * share - full) / open_weight)
    levels = levels.withColumn("place", F.row_number().over(by_cap))
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.min(F.when(fits, F.struct("place", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.coalesce(F.least("cap", level * F.col("weight")), "cap")).select(
        "source", "source_size", "target"
    )


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to ``budget``, or to just below it.

    An equal share of every size comes first, then the largest that fit, and a bounded
    knapsack by dynamic programming settles the last ``FIT_WITHIN`` words.
    """
    total = int((sizes * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros_like(counts)
    if budget >= total:
        return counts.copy()
    taken = np.array([int(n) * budget // total for n in counts], np.int64)
    rest = budget - int((taken * sizes).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if rest <= FIT_WITHIN or sizes[i] == 0:
            break
        more = min(int(counts[i] - taken[i]), (rest - FIT_WITHIN // 2) // int(sizes[i]))
        taken[i] += more
        rest -= more * int(sizes[i])

    reached = np.full(rest + 1, -1, np.int64)  # the part that first made each sum
    reached[0] = 0
    parts = [(0, 0, 0)]
    for i in np.flatnonzero((sizes > 0) & (sizes <= rest) & (counts > taken)):
        left, chunk = min(int(counts[i] - taken[i]), rest // int(sizes[i])), 1
        while left and reached[rest] < 0:
            n = min(chunk, left)
            step = n * int(sizes[i])
            new = np.flatnonzero((reached[: rest + 1 - step] >= 0) & (reached[step:] < 0)) + step
            reached[new] = len(parts)
            parts.append((i, n, step))
            left, chunk = left - n, 2 * chunk
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        i, n, step = parts[reached[at]]
        taken[i] += n
        at -= step
    return taken


def mix_sources(texts: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """Per row: key, size, source_size, target and ``taken``, the words that the mix takes from it.

    Size counts the words between ASCII white space; a null text has none. A source takes
    all its documents as often as its target allows, and once more those that fill the rest:
    documents are counted by exact size, ``fit_budget`` settles how many of each size are due,
    and a seeded hash of the key says which. Reruns agree. Repeated rows count as documents of
    their own.
    """
    checkpoint_root(texts.sparkSession)
    order = F.xxhash64(F.col("key"), F.lit(seed))
    rows = (
        texts.select(
            F.col(key).alias("key"),
            F.col(source).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        )
        .withColumn("slot", F.pmod(order, F.lit(SLOTS)).cast("int"))
        .checkpoint()
    )
    slots = rows.groupBy("source", "size", "slot").agg(F.count("*").alias("n")).checkpoint()
    targets = source_targets(slots.select("source", (F.col("size") * F.col("n")).alias("size"))).checkpoint()
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plans = targets.withColumn("passes", passes).withColumn("budget", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    counted = (
        slots.groupBy("source", "size")
        .agg(F.sum("n").alias("n"))
        .alias("c")
        .join(plans.alias("p"), F.col("c.source").eqNullSafe(F.col("p.source")))
        .select("c.source", "size", "n", "passes", "budget")
    )

    def due(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("size", ignore_index=True)
        part["due"] = fit_budget(part["size"].to_numpy(), part["n"].to_numpy(), int(part["budget"].iloc[0]))
        return part[["source", "size", "due"]]

    dues = counted.groupBy("source").applyInPandas(due, "source string, size long, due long")
    before = F.coalesce(
        F.sum("n").over(Window.partitionBy("s.source", "s.size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    quotas = (
        slots.alias("s")
        .join(dues.alias("d"), F.col("s.source").eqNullSafe(F.col("d.source")) & (F.col("s.size") == F.col("d.size")))
        .select("s.source", "s.size", "slot", (F.col("due") - before).alias("quota"))
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy(order, "key"))
    ranked = rows.withColumn("rank", rank)
    return (
        ranked.alias("r")
        .join(
            quotas.alias("q"),
            F.col("r.source").eqNullSafe(F.col("q.source")) & (F.col("r.size") == F.col("q.size")) & (F.col("r.slot") == F.col("q.slot")),
        )
        .join(plans.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .select(
            F.col("r.key").alias(key),
            F.col("r.size").alias("size"),
            "source_size",
            "target",
            (F.col("r.size") * (F.col("passes") + (F.col("rank") <= F.col("quota")).cast("long"))).alias("taken"),
        )
    )
