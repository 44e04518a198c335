"""Daily summaries that answer any range of dates exactly, without the points.

Rows and speeds of days can be added up, distinct vehicles can't. So vehicles are numbered
once, and each day keeps a bitmap of the numbers it saw, in pieces of 4 KB for 32,768
vehicles. The bitmaps of a range, combined by OR, hold each vehicle once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrips.functions.timeparts import utc_date
from geotrips.operators.dashboard import clean_speed
from geotrips.operators.ids import assign_ids
from geotrips.sources.tables import overwrite_table, read_table


def store_daily_summaries(rows: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace the summaries at ``path``: ``vehicles`` (their numbers), ``days`` and ``day_vehicles`` (the bitmaps).

    Rows without a time belong to no day. Null vehicle ids aren't counted.
    """
    spark, speed = rows.sparkSession, clean_speed()
    by_vehicle = (
        rows.where(F.col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("event_date"), "vehicle_id")
        .agg(F.count(F.lit(1)).alias("record_count"), F.sum(speed).alias("speed_sum"), F.count(speed).alias("speed_n"))
    )
    overwrite_table(by_vehicle, f"{path}/vehicle_days", format)
    by_vehicle = read_table(spark, f"{path}/vehicle_days", format)
    days = by_vehicle.groupBy("event_date").agg(*[F.sum(c).alias(c) for c in ("record_count", "speed_sum", "speed_n")])
    overwrite_table(days, f"{path}/days", format)
    seen = by_vehicle.select("event_date", "vehicle_id").where(F.col("vehicle_id").isNotNull())
    overwrite_table(assign_ids(seen.select("vehicle_id").distinct(), name="number"), f"{path}/vehicles", format)
    numbered = seen.join(read_table(spark, f"{path}/vehicles", format), "vehicle_id")
    bitmaps = numbered.groupBy("event_date", F.bitmap_bucket_number("number").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")
    )
    overwrite_table(bitmaps, f"{path}/day_vehicles", format)


def trend(spark: SparkSession, path: str, spans: tuple[int, ...] = (1, 7, 28), format: str = "parquet") -> DataFrame:
    """Per stored day and span: rows, exact distinct vehicles and mean speed of the days of the span up to it."""
    days, bitmaps = (read_table(spark, f"{path}/{name}", format) for name in ("days", "day_vehicles"))
    ends = F.array(*[F.struct(F.lit(n).alias("days"), F.lit(ahead).alias("ahead")) for n in spans for ahead in range(n)])

    def in_spans(table: DataFrame) -> DataFrame:
        """Each row once for every span that its day lies in."""
        spread = table.select("*", F.inline(ends)).withColumn("event_date", F.date_add("event_date", F.col("ahead")))
        return spread.join(days.select("event_date"), "event_date", "left_semi")

    figures = in_spans(days).groupBy("event_date", "days").agg(
        F.sum("record_count").alias("record_count"), F.try_divide(F.sum("speed_sum"), F.sum("speed_n")).alias("avg_speed")
    )
    pieces = in_spans(bitmaps).groupBy("event_date", "days", "piece").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n"))
    vehicles = pieces.groupBy("event_date", "days").agg(F.sum("n").alias("vehicle_count"))
    return figures.join(vehicles, ["event_date", "days"], "left").select(
        "event_date", "days", "record_count", F.coalesce("vehicle_count", F.lit(0)).alias("vehicle_count"), "avg_speed"
    )
