"""Streaming jobs: restarts lose and repeat nothing, and the final state equals the batch answer."""

import math

from pyspark.sql import functions as F
from geotrips.sources.tables import read_named
from geotrips.streaming import ingest


def split_topic(spark, folder, topic_dir, parts):
    """Write the records of a table as ``parts`` files, each a later arrival on the topic."""
    records = read_named(spark, folder, "gps_messages").withColumn("_part", F.pmod(F.col("offset"), F.lit(parts)))
    for i in range(parts):
        records.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{topic_dir}/part{i}")


def gold_map(df):
    return {
        r.vehicle_id: (None if r.avg_speed is None else ("nan" if math.isnan(r.avg_speed) else round(r.avg_speed, 6)), r.trip_count)
        for r in df.collect()
    }


def test_fixed_ingestion_time_makes_bronze_reproducible(spark, odd):
    import datetime as dt

    now = dt.datetime(2026, 2, 1, 12, 0, 0)
    records = read_named(spark, odd, "gps_messages")
    first = ingest.to_bronze(records, now=now)
    assert [r[0] for r in first.select("ingestion_time").distinct().collect()] == [now]
    second = ingest.to_bronze(records, now=now)
    assert first.exceptAll(second).count() == 0 and first.count() == records.count()
