"""A monthly trip file taken through every stage: CSV, topic, bronze, silver, gold and serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrips.plans import jobs
from geotrips.plans.serving_table import ServingTable
from geotrips.plans.trip_reports import publish_trip_messages, read_trip_csv, trip_records
from geotrips.session import workspace
from geotrips.sources.csv import write_csv


def load_trip_month(
    spark: SparkSession,
    trips: DataFrame,
    csv_path: str,
    topic_path: str | None,
    paths: jobs.LayerPaths,
    target: ServingTable,
    source_format: str = "parquet",
    source_options: dict[str, str] | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Write the trips as CSV, publish the rows of that file, and refresh all layers from the topic; returns gold.

    An empty licence is a missing one. Trips without a licence or a pickup time reach bronze
    but not silver; all others count once for every row of the file. ``source_options`` are
    those of the topic's reader and writer, for example a broker's address.
    """
    write_csv(trips, csv_path)
    rows = read_trip_csv(spark, csv_path, trips.schema)
    rows = rows.withColumn("hvfhs_license_num", F.nullif("hvfhs_license_num", F.lit("")))
    publish_trip_messages(spark, rows, source_format, topic_path, options=source_options)
    return jobs.full_refresh(spark, source_format, topic_path, source_options, paths, target, format)


def trip_month_load(spark: SparkSession, folder: str) -> DataFrame:
    """Gold of all trips of the raw file, with every layer stored under the checkpoint folder."""
    root = workspace(spark, "trip_month_load")
    target = ServingTable(path=f"{root}/serving")
    return load_trip_month(
        spark, trip_records(spark, folder), f"{root}/trips_csv", f"{root}/gps_raw", jobs.LayerPaths(root), target
    )


# Licences and trips of gold; the mean of the stand-in speeds can't be stated in SQL.
TRIP_MONTH_COUNTS_SQL = """
SELECT hvfhs_license_num AS vehicle_id, count(*) AS trip_count FROM trip_records
WHERE hvfhs_license_num <> '' AND pickup_datetime IS NOT NULL GROUP BY 1"""
