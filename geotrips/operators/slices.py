"""Ordered work per key that spreads over tasks however the rows fall on keys and times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrips.functions.geo import has_coordinates
from geotrips.session import checkpoint_root


def balanced_slices(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """The rows with a ``slice`` number that grows with key and order and holds about equally many rows each.

    Spark cuts the sorted rows at sampled values, so a key with most of the rows gets most of
    the slices, even if all its rows share one hour. The rows are written to the shared
    checkpoint folder, which fixes where the cuts lie.
    """
    checkpoint_root(rows.sparkSession)
    return rows.repartitionByRange(F.col(key), *map(F.col, order)).withColumn("slice", F.spark_partition_id()).checkpoint()


def latest_before(slices: DataFrame, key: str, value: str, *order: str) -> DataFrame:
    """Add ``latest``: the last non-null ``value`` of the key up to each row in ascending ``order``.

    Rows are ordered within their slice; between slices only the last value of each is.
    """
    up_to = Window.partitionBy(key, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = slices.withColumn("latest", F.last(value, ignorenulls=True).over(up_to))
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = slices.groupBy(key, "slice").agg(F.max_by(value, place).alias("end"))
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "slice", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    return within.join(carried, [key, "slice"]).withColumn("latest", F.coalesce("latest", "carried")).drop("carried", "slice")


def trip_positions(trips: DataFrame, points: DataFrame) -> DataFrame:
    """Each trip with its licence's last served point at or before pickup, and that point's age in seconds.

    Of several points with one time the smallest id counts. Trips and points are sorted
    together, so nothing is compared pair by pair. Trips without a licence or pickup time have
    no point and are left out of the sorting.
    """
    columns = ["hvfhs_license_num", "pickup_datetime", "PULocationID", "DOLocationID"]
    pickup = F.unix_micros(F.col("pickup_datetime").cast("timestamp"))
    known = F.col("hvfhs_license_num").isNotNull() & F.col("pickup_datetime").isNotNull()
    # At equal times points come before trips, and the smallest id last among the points.
    asked = trips.where(known).select(
        F.col("hvfhs_license_num").alias("vehicle_id"), pickup.alias("at"), F.lit(1).alias("kind"),
        F.monotonically_increasing_id().alias("tie"), F.struct(*columns).alias("trip"),
    )
    usable = points.where(F.col("vehicle_id").isNotNull() & F.col("event_time").isNotNull() & has_coordinates())
    given = usable.select(
        "vehicle_id", F.unix_micros("event_time").alias("at"), F.lit(0).alias("kind"), (-F.col("id")).alias("tie"),
        F.struct("id", "latitude", "longitude", F.unix_micros("event_time").alias("at")).alias("point"),
    )
    rows = balanced_slices(asked.unionByName(given, allowMissingColumns=True), "vehicle_id", "at", "kind", "tie")
    matched = latest_before(rows, "vehicle_id", "point", "at", "kind", "tie").where("kind = 1").select(
        "trip.*",
        F.col("latest.id").alias("point_id"),
        "latest.latitude",
        "latest.longitude",
        F.floor((F.col("at") - F.col("latest.at")) / 1_000_000).alias("age_s"),
    )
    return matched.unionByName(trips.where(~known).select(*columns), allowMissingColumns=True)
