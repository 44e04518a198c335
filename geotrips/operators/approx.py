"""Sketch-based answers that stay cheap on very large serving tables and streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_distinct_vehicles(df: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct non-null vehicle ids from an HLL sketch (about 1.6% error; exact for small sets).

    The sketch is mergeable, so partial sketches per task are combined in one
    small final step.
    """
    # The sketch skips empty strings; a fixed prefix keeps '' as an id of its own.
    tagged = F.concat(F.lit("#"), F.col("vehicle_id"))
    est = F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_config_k))
    return df.agg(F.coalesce(est, F.lit(0)).cast("long").alias("vehicle_count"))


def approx_speed_quantiles(df: DataFrame, probabilities=None, accuracy: int = 10000) -> DataFrame:
    """Speed percentiles (rank error about 1/accuracy of n) over present speeds."""
    probabilities = probabilities or QUANTILE_PROBABILITIES
    s = F.col("speed")
    present = df.filter(s.isNotNull() & ~F.isnan(s))
    q = F.percentile_approx(s, [float(p) for p in probabilities], accuracy)
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return present.agg(F.arrays_zip(ps.alias("p"), q.alias("speed")).alias("z")).select(
        F.inline(F.when(F.col("z")[0]["speed"].isNotNull(), F.col("z")))
    )


# Distinct items the frequent-items sketch tracks; its count error is below 3.5 / this of the rows.
MAX_ITEMS_TRACKED = 10_000


def heavy_hitters(
    df: DataFrame, share: float = 0.01, key: str = "vehicle_id", max_items_tracked: int = MAX_ITEMS_TRACKED
) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with estimated counts, in one pass.

    A mergeable frequent-items sketch (``approx_top_k``) is built per task and
    merged, beside the row count. It keeps enough candidates for every key
    that can reach 0.9 of the share, and the cut is lowered by the sketch's
    error bound so that no key at or above the share is lost; estimates are
    within that bound of the true counts.
    """
    k = math.ceil(1 / (0.9 * share)) + 1
    err = 3.5 / max_items_tracked
    sketch = F.expr(f"approx_top_k(`{key}`, {k}, {max_items_tracked})")
    summary = df.agg(sketch.alias("top"), F.count(F.lit(1)).alias("n"))
    items = summary.select("n", F.inline("top"))
    return items.filter(F.col("count") >= F.lit(share - err) * F.col("n")).select(
        F.col("item").alias(key), F.col("count").cast("long").alias("est_count")
    )


def speed_outliers(points: DataFrame, lower: float = 0.01, upper: float = 0.99, accuracy: int = 10000) -> DataFrame:
    """Rows whose speed lies outside their own vehicle's [lower, upper] percentile band.

    Each vehicle's band comes from a mergeable percentile sketch (partial
    sketches per task, merged per vehicle), so a vehicle holding a large share
    of the rows costs one sketch per task. The band table has one row per
    vehicle and is joined back: as a broadcast if it is small in bytes, otherwise
    by a shuffle join that adaptive execution splits for a hot vehicle.
    """
    s = F.col("speed")
    valid = points.filter(F.col("vehicle_id").isNotNull() & s.isNotNull() & ~F.isnan(s))
    bands = valid.groupBy("vehicle_id").agg(
        F.percentile_approx(s, [float(lower), float(upper)], accuracy).alias("_band"),
        F.count(F.lit(1)).alias("vehicle_rows"),
    ).select(
        "vehicle_id",
        F.col("_band")[0].alias("band_lo"),
        F.col("_band")[1].alias("band_hi"),
        "vehicle_rows",
    )
    joined = valid.join(bands, "vehicle_id")
    return joined.filter((s < F.col("band_lo")) | (s > F.col("band_hi"))).select(
        "id", "vehicle_id", "event_time", "speed", "band_lo", "band_hi", "vehicle_rows"
    )
