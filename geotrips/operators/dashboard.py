"""Dashboard questions over the serving table, as distributed aggregates and top-k plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrips.functions.geo import has_coordinates
from geotrips.functions.labels import district_label
from geotrips.functions.timeparts import utc_date, utc_hour
from geotrips.schemas import SERVING_COLUMNS

def newest_first_order() -> list:
    """Newest event first (missing times first), ties by ascending id."""
    return [F.col("event_time").desc_nulls_first(), F.col("id").asc()]


def oldest_first_order() -> list:
    """Oldest event first, ties by ascending id."""
    return [F.col("event_time").asc_nulls_first(), F.col("id").asc()]


def clean_speed():
    """Speed with NaN turned into null."""
    return F.nanvl(F.col("speed"), F.lit(None).cast("double"))


def load_points(points: DataFrame) -> DataFrame:
    """The dashboard's base frame: served rows with both coordinates, labelled by district.

    Unordered; callers that show rows add :func:`newest_first_order` next to their limit.
    """
    return points.filter(has_coordinates()).select(
        "id", *SERVING_COLUMNS, district_label("district_name").alias("district_name")
    )


def newest_first(df: DataFrame) -> DataFrame:
    """Newest event first (missing times first), ties by ascending id."""
    return df.orderBy(*newest_first_order())


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows, 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_vehicles(df: DataFrame) -> DataFrame:
    """Sorted distinct non-null vehicle ids (byte order), for the vehicle picker."""
    return df.select("vehicle_id").filter(F.col("vehicle_id").isNotNull()).distinct().orderBy("vehicle_id")


def speed_bounds(df: DataFrame) -> DataFrame:
    """Least and greatest speed ignoring null and NaN; (0.0, 100.0) when there is none."""
    s = clean_speed()
    return df.agg(
        F.coalesce(F.min(s), F.lit(0.0)).alias("speed_min"),
        F.coalesce(F.max(s), F.lit(100.0)).alias("speed_max"),
    )


def date_bounds(df: DataFrame) -> DataFrame:
    """UTC dates of the first and last event time."""
    return df.agg(
        utc_date(F.min("event_time")).alias("first_date"),
        utc_date(F.max("event_time")).alias("last_date"),
    )


def kpis(df: DataFrame) -> DataFrame:
    """Row count, exact distinct vehicles, mean speed (0.0 if none) and latest time."""
    return df.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("vehicle_id").alias("vehicle_count"),
        F.coalesce(F.avg("speed"), F.lit(0.0)).alias("avg_speed"),
        F.max("event_time").alias("latest_time"),
    )


def speed_histogram(df: DataFrame, nbins: int = 30, column: str = "speed") -> DataFrame:
    """Counts in ``nbins`` equal-width bins between the least and greatest value.

    Bins are numbered from 1; the last one also holds the maximum; when all
    values are equal every row is in bin 1. Empty bins are omitted. The two
    bounds are computed first as one small aggregate and enter the plan as
    literals, so the counting pass is a plain partial/final aggregate.
    """
    v = F.nanvl(F.col(column), F.lit(None).cast("double"))
    bounds = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo0, hi0 = bounds["lo"], bounds["hi"]
    spark = df.sparkSession
    if lo0 is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, record_count bigint")
    width = (hi0 - lo0) / nbins
    if width > 0:
        raw = F.floor((v - F.lit(lo0)) / F.lit(width)).cast("int") + 1
        bin_ = F.least(F.greatest(raw, F.lit(1)), F.lit(nbins))
    else:
        bin_ = F.lit(1)
    counted = df.filter(v.isNotNull()).groupBy(bin_.alias("bin")).agg(F.count(F.lit(1)).alias("record_count"))
    b = F.col("bin")
    return counted.select(
        b,
        (F.lit(lo0) + (b - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo0) + b * F.lit(width)).alias("hi"),
        "record_count",
    )


def hourly_counts(df: DataFrame) -> DataFrame:
    """Rows per UTC hour of day, pooled over days; rows without a time are left out."""
    return (
        df.filter(F.col("event_time").isNotNull())
        .groupBy(utc_hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def hourly_speed_profile(df: DataFrame) -> DataFrame:
    """Rows and mean speed per UTC hour of day."""
    return (
        df.filter(F.col("event_time").isNotNull())
        .groupBy(utc_hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("record_count"), F.avg("speed").alias("avg_speed"))
    )


def latest(df: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` rows, five columns (a distributed top-k, no global sort)."""
    return df.orderBy(*newest_first_order()).limit(n).select(*SERVING_COLUMNS)


def top_vehicles(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` non-null ids with most rows; ties by id. Partial aggregation absorbs hot ids."""
    return (
        df.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(F.col("record_count").desc(), F.col("vehicle_id").asc())
        .limit(k)
    )


def speed_series(df: DataFrame, vehicle_id: str | None) -> DataFrame:
    """One vehicle's (id, event_time, speed), oldest first; empty without an id."""
    if vehicle_id is None:
        return df.select("id", "event_time", "speed").limit(0)
    return (
        df.filter(F.col("vehicle_id") == F.lit(vehicle_id))
        .orderBy(*oldest_first_order())
        .select("id", "event_time", "speed")
    )


def map_points(df: DataFrame, n: int = 2000) -> DataFrame:
    """The newest ``n`` rows that have coordinates, five columns."""
    return latest(df.filter(has_coordinates()), n)


def district_activity(df: DataFrame) -> DataFrame:
    """Per district label: rows, exact distinct vehicles and mean of present speeds."""
    return df.groupBy("district_name").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("vehicle_id").alias("vehicle_count"),
        F.avg(clean_speed()).alias("avg_speed"),
    )


def latest_positions(points: DataFrame) -> DataFrame:
    """Each vehicle's row with the greatest event time, ties by smallest id.

    A per-vehicle max over a struct: map-side partial aggregation keeps one
    candidate per vehicle and task, so a hot vehicle costs no more than others.
    """
    valid = points.filter(
        F.col("vehicle_id").isNotNull() & F.col("event_time").isNotNull() & has_coordinates()
    )
    best = F.max(
        F.struct(
            F.col("event_time"),
            (-F.col("id")).alias("neg_id"),
            F.col("id"),
            F.col("latitude"),
            F.col("longitude"),
            F.col("speed"),
        )
    ).alias("best")
    return valid.groupBy("vehicle_id").agg(best).select(
        "vehicle_id", "best.id", "best.event_time", "best.latitude", "best.longitude", "best.speed"
    )


def speed_bin(lo: float | None, hi: float | None, nbins: int = 30):
    """Number of a row's bin among ``nbins`` equally wide ones from ``lo`` to ``hi``, from 1; null without a speed."""
    speed = clean_speed()
    if lo is None or hi == lo:
        return F.when(speed.isNotNull(), 1)
    place = F.floor((speed - F.lit(lo)) / F.lit((hi - lo) / nbins)).cast("int") + 1
    return F.when(speed.isNotNull(), F.least(F.greatest(place, F.lit(1)), F.lit(nbins)))


def figures_by_panel(rows: DataFrame, nbins: int = 30) -> DataFrame:
    """Mergeable figures per speed bin, UTC hour of day and vehicle, from one pass after that for the speed range.

    Rows are first reduced to sums per bin, hour and vehicle; the three panels are grouping
    sets over those, so the distinct vehicles of a panel are counted over sums, not rows.
    """
    speed = clean_speed()
    lo, hi = rows.agg(F.min(speed), F.max(speed)).first()
    sums = rows.groupBy(
        speed_bin(lo, hi, nbins).alias("speed_bin"), utc_hour("event_time").alias("hour"), "vehicle_id"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(speed).alias("speed_sum"),
        F.count(speed).alias("speed_n"),
        F.max("event_time").alias("latest_time"),
    )
    panels = {"speed": "speed_bin", "hour": "hour", "vehicle": "vehicle_id"}
    grouped = sums.groupingSets([[F.col(c)] for c in panels.values()], *panels.values()).agg(
        F.sum("n").alias("record_count"),
        F.count_distinct(F.col("vehicle_id")).alias("vehicle_count"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
        F.max("latest_time").alias("latest_time"),
        *[F.grouping(c).alias(f"without_{name}") for name, c in panels.items()],
    )
    panel = F.coalesce(*[F.when(F.col(f"without_{name}") == 0, name) for name in panels])
    item = F.coalesce(*[F.when(F.col(f"without_{name}") == 0, F.col(c).cast("string")) for name, c in panels.items()])
    return grouped.select(
        panel.alias("panel"), item.alias("item"), "record_count", "vehicle_count", "speed_sum", "speed_n", "latest_time"
    )


def finish_panel(figures: DataFrame) -> DataFrame:
    """Figures with the mean speed in place of its sums, 0.0 without any speed."""
    mean = F.coalesce(F.try_divide("speed_sum", "speed_n"), F.lit(0.0))
    return figures.select("panel", "item", "record_count", "vehicle_count", mean.alias("avg_speed"), "latest_time")


def set_figures(rows: DataFrame, panel: str) -> DataFrame:
    """One row for a whole set of rows, also when it is empty."""
    return rows.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("vehicle_id").alias("vehicle_count"),
        F.coalesce(F.avg(clean_speed()), F.lit(0.0)).alias("avg_speed"),
        F.max("event_time").alias("latest_time"),
    ).select(F.lit(panel).alias("panel"), F.lit("all").alias("item"), "*")
