"""Named layer jobs and reports over bronze (``bronze_events``): silver, rejects, gold, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrips.functions.messages import encode_messages
from geotrips.operators import layers
from geotrips.operators.ids import assign_ids
from geotrips.plans import jobs
from geotrips.schemas import SERVING_COLUMNS
from geotrips.session import use_utc, workspace
from geotrips.sources.tables import read_named, table_path


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_named(spark, folder, "bronze_events")


def silver(spark: SparkSession, folder: str) -> DataFrame:
    return layers.clean(bronze(spark, folder))


# Bronze rows passing the silver checks.
SILVER_SQL = """
SELECT * FROM bronze_events
WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
  AND coalesce(NOT isnan(latitude) AND latitude BETWEEN -90 AND 90, false)
  AND coalesce(NOT isnan(longitude) AND longitude BETWEEN -180 AND 180, false)"""


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver from the bronze snapshot into a table under the checkpoint folder."""
    use_utc(spark)
    root = workspace(spark, "silver_refresh")
    return jobs.refresh_silver(spark, table_path(folder, "bronze_events"), f"{root}/silver")


SILVER_REFRESH_SQL = SILVER_SQL


def silver_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of the bronze rows silver drops, with the first failed check."""
    use_utc(spark)
    root = workspace(spark, "silver_rejects")
    return jobs.write_rejects(spark, table_path(folder, "bronze_events"), f"{root}/silver_rejects")


# Each bronze row's first failed silver check, null when it passes.
REJECT_REASON_SQL = """
CASE WHEN vehicle_id IS NULL THEN 'missing_vehicle_id'
     WHEN event_time IS NULL THEN 'missing_event_time'
     WHEN NOT coalesce(NOT isnan(latitude) AND latitude BETWEEN -90 AND 90, false) THEN 'latitude_out_of_range'
     WHEN NOT coalesce(NOT isnan(longitude) AND longitude BETWEEN -180 AND 180, false) THEN 'longitude_out_of_range'
END"""

SILVER_REJECTS_SQL = f"""
SELECT * FROM (SELECT {REJECT_REASON_SQL} AS reason, * FROM bronze_events) WHERE reason IS NOT NULL"""


def silver_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report: rows kept and rejected per reason."""
    return layers.outcome_counts(bronze(spark, folder))


SILVER_REJECT_COUNTS_SQL = f"""
SELECT coalesce({REJECT_REASON_SQL}, 'kept') AS outcome, count(*) AS row_count FROM bronze_events GROUP BY 1"""


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver and then gold from bronze, each stored under the checkpoint folder."""
    use_utc(spark)
    root = workspace(spark, "gold_refresh")
    jobs.refresh_silver(spark, table_path(folder, "bronze_events"), f"{root}/silver")
    return jobs.refresh_gold(spark, f"{root}/silver", f"{root}/gold")


GOLD_REFRESH_SQL = f"""
SELECT vehicle_id, avg(speed) AS avg_speed, count(*) AS trip_count FROM ({SILVER_SQL}) GROUP BY vehicle_id"""


def vehicle_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Gold by day: rows and mean speed per vehicle and event date."""
    return layers.vehicle_daily_stats(silver(spark, folder))


VEHICLE_DAILY_STATS_SQL = f"""
SELECT vehicle_id, event_date, count(*) AS trip_count, avg(speed) AS avg_speed
FROM ({SILVER_SQL}) GROUP BY vehicle_id, event_date"""


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rewritten as fewer, date-partitioned, sorted files under the checkpoint folder."""
    use_utc(spark)
    root = workspace(spark, "bronze_compaction")
    return jobs.compact_layer(spark, table_path(folder, "bronze_events"), f"{root}/bronze")


BRONZE_COMPACTION_SQL = "SELECT * FROM bronze_events"


def serving_id_assign(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    """Silver rows to be served, numbered ``start .. start + n - 1``."""
    return assign_ids(silver(spark, folder).select(*SERVING_COLUMNS), start=start)


def message_json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows encoded back into JSON message payloads."""
    return encode_messages(bronze(spark, folder))


def district_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic by district and hour from silver, stored under the checkpoint folder."""
    use_utc(spark)
    root = workspace(spark, "district_hourly_traffic")
    districts = read_named(spark, folder, "districts")
    return jobs.refresh_district_hours(spark, table_path(folder, "bronze_events"), districts, f"{root}/district_hours")
