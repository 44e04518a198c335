"""Named reports and conversions over the raw trip file (``trip_records``, ``zones``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrips.functions.messages import encode_payload
from geotrips.operators import slices, trips
from geotrips.schemas import MESSAGE, TRIP_RECORD
from geotrips.session import checkpoint_root, use_utc, workspace
from geotrips.sources.csv import read_csv, write_csv
from geotrips.sources.messages import write_messages
from geotrips.sources.tables import read_named, table_path


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_named(spark, folder, "trip_records")


def zone_pickup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and fares per pickup zone, with the zone's names."""
    return trips.zone_pickup_counts(trip_records(spark, folder), read_named(spark, folder, "zones"))


ZONE_PICKUP_COUNTS_SQL = """
WITH t AS (
  SELECT coalesce(PULocationID, -1) AS location_id,
         CASE WHEN isnan(base_passenger_fare) THEN NULL ELSE base_passenger_fare END AS fare
  FROM trip_records
)
SELECT t.location_id, z.borough, z.zone AS zone_name, count(*) AS trip_count, coalesce(sum(t.fare), 0.0) AS fare_sum
FROM t LEFT JOIN zones z ON z.location_id = t.location_id
GROUP BY t.location_id, z.borough, z.zone"""


def zone_dropoff_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and fares per drop-off zone, with the zone's names."""
    return trips.zone_dropoff_counts(trip_records(spark, folder), read_named(spark, folder, "zones"))


ZONE_DROPOFF_COUNTS_SQL = """
WITH t AS (
  SELECT coalesce(DOLocationID, -1) AS location_id,
         CASE WHEN isnan(base_passenger_fare) THEN NULL ELSE base_passenger_fare END AS fare
  FROM trip_records
)
SELECT t.location_id, z.borough, z.zone AS zone_name, count(*) AS trip_count, coalesce(sum(t.fare), 0.0) AS fare_sum
FROM t LEFT JOIN zones z ON z.location_id = t.location_id
GROUP BY t.location_id, z.borough, z.zone"""


def od_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup and drop-off zone pair."""
    return trips.od_zone_counts(trip_records(spark, folder))


OD_ZONE_COUNTS_SQL = """
SELECT coalesce(PULocationID, -1) AS pickup_location_id, coalesce(DOLocationID, -1) AS dropoff_location_id,
       count(*) AS trip_count
FROM trip_records GROUP BY 1, 2"""


def trip_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and miles per clock hour of pickup."""
    return trips.hourly_demand(trip_records(spark, folder))


TRIP_HOURLY_DEMAND_SQL = """
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS trip_count,
       coalesce(sum(CASE WHEN isnan(trip_miles) THEN NULL ELSE trip_miles END), 0.0) AS miles_sum
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1"""


def licence_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, miles, fares and driver pay per operator licence."""
    return trips.licence_totals(trip_records(spark, folder))


LICENCE_TRIP_TOTALS_SQL = """
SELECT hvfhs_license_num, count(*) AS trip_count,
       coalesce(sum(CASE WHEN isnan(trip_miles) THEN NULL ELSE trip_miles END), 0.0) AS miles_sum,
       coalesce(sum(CASE WHEN isnan(base_passenger_fare) THEN NULL ELSE base_passenger_fare END), 0.0) AS fare_sum,
       coalesce(sum(CASE WHEN isnan(driver_pay) THEN NULL ELSE driver_pay END), 0.0) AS pay_sum
FROM trip_records GROUP BY hvfhs_license_num"""


def trip_to_message(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips mapped to the trip fields of a position message."""
    return trips.trip_to_message(trip_records(spark, folder))


TRIP_TO_MESSAGE_SQL = """
SELECT hvfhs_license_num AS vehicle_id, strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS event_time,
       CAST(coalesce(PULocationID, -1) AS INTEGER) AS pickup_location_id,
       CAST(coalesce(DOLocationID, -1) AS INTEGER) AS dropoff_location_id,
       coalesce(CASE WHEN isnan(trip_miles) THEN NULL ELSE trip_miles END, 0.0) AS trip_miles,
       coalesce(CAST(trip_time AS DOUBLE), 0.0) AS trip_time,
       coalesce(CASE WHEN isnan(base_passenger_fare) THEN NULL ELSE base_passenger_fare END, 0.0)
         AS base_passenger_fare
FROM trip_records"""

# Rows kept in the CSV trip sample.
SAMPLE_ROWS = 50_000


def sample_trip_file(spark: SparkSession, trips_path: str, csv_path: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """Keep the first ``n`` rows of a raw trip file and write them as a headed CSV folder.

    Returns the sampled rows with the file's own schema (its column names are
    the sample's header).
    """
    use_utc(spark)
    sample = trips.head_in_stored_order(spark.read.parquet(trips_path), n)
    write_csv(sample, csv_path)
    return sample


def trip_sample_csv(spark: SparkSession, folder: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """The CSV sample of the raw trip file, written under the shared checkpoint folder."""
    out = workspace(spark, "trip_sample_csv")
    sample = sample_trip_file(spark, table_path(folder, "trip_records"), out, n)
    return sample


TRIP_SAMPLE_CSV_SQL = "SELECT * FROM trip_records LIMIT 50000"


def publish_trip_messages(
    spark: SparkSession,
    trips_df: DataFrame,
    format: str,
    path: str | None = None,
    topic: str = "gps_raw",
    options: dict[str, str] | None = None,
    seed: int = 7,
) -> DataFrame:
    """Turn trip rows into position messages with stand-in positions and publish them keyless.

    The message rows are cut from their lineage first so the random stand-ins
    published are exactly the ones returned. Returns the published rows.
    """
    use_utc(spark)
    fields = trips.with_standin_positions(trips.trip_to_message(trips_df), seed)
    fields = fields.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE.fields])
    published = fields.select("*", encode_payload(*[F.col(f.name) for f in MESSAGE.fields]).alias("value"))
    checkpoint_root(spark)
    published = published.checkpoint(eager=True)
    write_messages(published.select("value"), format, path, topic, options)
    return published


def trip_message_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Write every raw trip row as CSV and publish the rows of that file to a topic folder.

    Both folders lie under the checkpoint folder.
    """
    root = workspace(spark, "trip_message_publish")
    write_csv(trip_records(spark, folder), f"{root}/trips_csv")
    return publish_trip_messages(spark, read_trip_csv(spark, f"{root}/trips_csv"), "parquet", f"{root}/gps_raw")


def read_trip_csv(spark: SparkSession, csv_path: str, schema=None) -> DataFrame:
    """Typed rows of a CSV trip sample; the raw file's schema applies when none is given."""
    return read_csv(spark, csv_path, schema or TRIP_RECORD)


def trip_position_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip with the last served position of its licence at or before pickup."""
    return slices.trip_positions(trip_records(spark, folder), read_named(spark, folder, "gps_points"))


TRIP_POSITION_MATCH_SQL = """
WITH usable AS (
  SELECT vehicle_id, event_time, min(id) AS id, arg_min(latitude, id) AS latitude, arg_min(longitude, id) AS longitude
  FROM gps_points
  WHERE event_time IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  GROUP BY vehicle_id, event_time
)
SELECT t.hvfhs_license_num, t.pickup_datetime, t.PULocationID, t.DOLocationID, p.id AS point_id, p.latitude, p.longitude,
  CAST(floor((epoch_us(t.pickup_datetime) - epoch_us(p.event_time)) / 1e6) AS BIGINT) AS age_s
FROM trip_records t ASOF LEFT JOIN usable p
  ON t.hvfhs_license_num = p.vehicle_id AND t.pickup_datetime AT TIME ZONE 'UTC' >= p.event_time"""


def operator_fleet_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per licence and day: most trips under way at once, when that was first, and the hours driven."""
    return trips.fleet_demand(trip_records(spark, folder))


def zone_demand_forecast(
    spark: SparkSession, folder: str, start: dt.datetime = dt.datetime(2026, 1, 25), days: int = 7
) -> DataFrame:
    """Expected beside actual trips per pickup zone and hour of the week from ``start``."""
    return trips.demand_forecast(trip_records(spark, folder), read_named(spark, folder, "zones"), start, days)
