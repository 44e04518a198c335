"""Named reports and streaming jobs over the message topic (``gps_messages``).

The topic is read as a file stream over the folder that holds the records,
the stand-in for a broker; with a broker, pass ``format="kafka"`` and its
options to :func:`geotrips.sources.messages.read_message_stream` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrips.functions.messages import decode_messages
from geotrips.operators import approx, message_quality
from geotrips.plans.corrections import replay_quarantine, store_with_quarantine
from geotrips.session import use_utc, workspace
from geotrips.sources.messages import read_message_stream
from geotrips.sources.tables import read_named, table_path
from geotrips.streaming import ingest, storage, sync, views


def records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_named(spark, folder, "gps_messages")


def record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The records of ``<folder>/gps_messages.parquet`` (a file or a folder of parts) as a stream."""
    use_utc(spark)
    options: dict[str, str] = {}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    path = table_path(folder, "gps_messages")
    if storage.is_dir(spark, path):
        return read_message_stream(spark, "parquet", path, options)
    options["pathGlobFilter"] = "gps_messages.parquet"
    return read_message_stream(spark, "parquet", folder, options)


def message_json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The ten typed message fields of each record."""
    return decode_messages(records(spark, folder), keep=["partition", "offset"])


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's event time text as a UTC instant, date and hour."""
    return message_quality.event_times(records(spark, folder)).drop("timestamp")


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose payload is not one JSON object, written to their own table."""
    root = workspace(spark, "malformed_messages")
    message_quality.malformed(records(spark, folder)).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads that arrived more than once."""
    return message_quality.repeated(records(spark, folder))


REPEATED_MESSAGES_SQL = """
SELECT value, count(*) AS copies, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM gps_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""


def late_arrival_counts(spark: SparkSession, folder: str, late_after_s: int = 3600) -> DataFrame:
    """Per event day: records, late records and the worst delay."""
    return message_quality.late_arrivals(records(spark, folder), late_after_s)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bronze_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every record into a bronze table under a checkpoint, to the end of the topic."""
    root = workspace(spark, "bronze_stream_ingest")
    _run(ingest.ingest(record_stream(spark, folder), f"{root}/bronze", f"{root}/_checkpoints/bronze"))
    return spark.read.parquet(f"{root}/bronze")


def stream_silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Silver kept current by a stream: valid rows appended per micro-batch."""
    root = workspace(spark, "stream_silver_refresh")
    _run(ingest.stream_silver(record_stream(spark, folder), f"{root}/silver", f"{root}/_checkpoints/silver"))
    return spark.read.parquet(f"{root}/silver")


def stream_malformed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest with quarantine: malformed records as their own table, bronze unchanged."""
    root = workspace(spark, "stream_malformed_quarantine")
    _run(
        ingest.ingest_with_quarantine(
            record_stream(spark, folder), f"{root}/bronze", f"{root}/quarantine", f"{root}/_checkpoints/ingest"
        )
    )
    return spark.read.parquet(f"{root}/quarantine").drop("batch")


def stream_gold_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Gold maintained by a stream, read after all records are processed."""
    root = workspace(spark, "stream_gold_stats")
    _run(views.stream_gold(record_stream(spark, folder), f"{root}/gold", f"{root}/_checkpoints/gold"))
    current = views.read_current(spark, f"{root}/gold", ["vehicle_id"])
    if current is None:
        return spark.createDataFrame([], "vehicle_id string, avg_speed double, trip_count bigint")
    return current.select("vehicle_id", "avg_speed", "trip_count")


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages and distinct vehicles per event hour, maintained by a stream."""
    root = workspace(spark, "stream_hourly_counts")
    _run(views.stream_hourly_vehicles(record_stream(spark, folder), f"{root}/hv", f"{root}/_checkpoints/hv"))
    current = views.read_current(spark, f"{root}/hv", ["window_start", "vehicle_id"])
    if current is None:
        return spark.createDataFrame([], "window_start timestamp, record_count bigint, vehicle_count bigint")
    return views.hourly_counts(current)


def stream_latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's latest position, maintained by a stream."""
    root = workspace(spark, "stream_latest_positions")
    _run(views.stream_latest_positions(record_stream(spark, folder), f"{root}/latest", f"{root}/_checkpoints/latest"))
    current = views.read_current(spark, f"{root}/latest", ["vehicle_id"])
    if current is None:
        return spark.createDataFrame(
            [], "vehicle_id string, event_time timestamp, latitude double, longitude double, speed double"
        )
    return current


def ingest_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch of a bronze ingest: rows, event-time span, and planning-to-commit time."""
    root = workspace(spark, "ingest_batch_metrics")
    checkpoint = f"{root}/_checkpoints/bronze"
    _run(ingest.ingest(record_stream(spark, folder), f"{root}/bronze", checkpoint))
    return ingest.batch_metrics(spark, checkpoint, spark.read.parquet(f"{root}/bronze"))


def approx_top_vehicles(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Vehicles sending at least ``share`` of the valid messages."""
    return approx.heavy_hitters(stream_silver_refresh(spark, folder), share)


def layer_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Bring all layers up to date with the topic in one stream, and report what each then holds."""
    root = workspace(spark, "layer_sync")
    tables = sync.SyncedLayers(f"{root}/layers")
    sync.sync_layers(record_stream(spark, folder), tables, f"{root}/checkpoint").awaitTermination()
    return sync.describe_layers(spark, tables)


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The records that silver rejects at first and takes once their sender's faults are repaired."""
    root = workspace(spark, "quarantine_replay")
    store_with_quarantine(records(spark, folder), f"{root}/silver", f"{root}/quarantine")
    return replay_quarantine(spark, f"{root}/silver", f"{root}/quarantine", f"{root}/recovered", f"{root}/_changes")


def stream_reporting_gaps(spark: SparkSession, folder: str, silent_s: int = views.SILENT_AFTER_SECONDS) -> DataFrame:
    """Every span of more than ``silent_s`` seconds in which a vehicle sent no position, kept current by a stream."""
    root = workspace(spark, "stream_reporting_gaps")
    _run(views.stream_active_spans(record_stream(spark, folder), f"{root}/spans", f"{root}/_checkpoints/spans", silent_s))
    spans = views.read_current(spark, f"{root}/spans", ["vehicle_id", "slice"])
    if spans is None:
        spans = spark.createDataFrame([], "vehicle_id string, slice bigint, first_time timestamp, last_time timestamp")
    return views.silences(spans, silent_s)


# Silences of more than a day among valid rows (vehicle_id, event_time) in a view named ``silver``.
REPORTING_GAPS_SQL = """
SELECT vehicle_id, event_time AS silent_from, silent_until,
  CAST(floor((epoch_us(coalesce(silent_until, newest)) - epoch_us(event_time)) / 1e6) AS BIGINT) AS silence_s
FROM (
  SELECT vehicle_id, event_time, max(event_time) OVER () AS newest,
    lead(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS silent_until
  FROM silver
)
WHERE epoch_us(coalesce(silent_until, newest)) - epoch_us(event_time) > 86400000000"""
