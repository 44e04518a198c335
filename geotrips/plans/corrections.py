"""Changes to layers that are already loaded: erased vehicles, corrected days and recovered messages.

Bronze and silver are stored in one folder per event date, and only the folders of dates that
change are rewritten. All tables of a job change together (see :class:`TableChanges`), so a
run that broke off can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrips.functions.messages import repair_payload, with_event_parts
from geotrips.functions.timeparts import utc_date
from geotrips.operators import layers, serving, trips
from geotrips.plans.jobs import DATE_PARTITIONS, LayerPaths
from geotrips.plans.serving_table import ServingTable
from geotrips.schemas import BRONZE, BRONZE_FIELDS, GOLD, MESSAGE_FIELDS, SERVING_READ_COLUMNS
from geotrips.sources.changes import TableChanges, on_dates
from geotrips.sources.tables import overwrite_table, read_table
from geotrips.streaming.ingest import to_bronze, with_ingestion_time
from geotrips.streaming.storage import exists

_REPORT = "layer string, deleted_count bigint, kept_count bigint"
_RECORD_ID = ["topic", "partition", "offset"]


def _dates(rows: DataFrame) -> list[dt.date | None]:
    """The event dates of the rows, a list that the calendar bounds."""
    return [row[0] for row in rows.select("event_date").distinct().collect()]


def erase_vehicles(spark: SparkSession, vehicle_ids: Iterable[str], paths: LayerPaths, target: ServingTable) -> DataFrame:
    """Delete the rows of these vehicles from bronze, silver, gold and the serving table.

    Ids match without leading and trailing spaces and in any ASCII letter case. Returns per
    layer how many rows this run deleted and how many are left. Files that held an erased row are
    replaced, and the journal keeps no rows once the run is through.
    """
    changes = TableChanges(spark, paths.changes)
    changes.finish()
    lower = str.maketrans(ascii_uppercase, ascii_lowercase)
    wanted = sorted({v.strip(" ").translate(lower) for v in vehicle_ids} - {""})
    erased = F.coalesce(F.translate(F.trim("vehicle_id"), ascii_uppercase, ascii_lowercase).isin(wanted), F.lit(False))
    tables = {
        "bronze": read_table(spark, paths.bronze, schema=BRONZE),
        "silver": read_table(spark, paths.silver, schema=BRONZE),
        "gold": read_table(spark, paths.gold, schema=GOLD),
        "serving": target.read(spark).select(*SERVING_READ_COLUMNS),
    }
    report = []
    for name, table in tables.items():
        deleted, kept = table.agg(F.count_if(erased), F.count_if(~erased)).first()
        report.append((name, deleted, kept))
        if not deleted or (name == "serving" and target.url):
            continue
        dates = _dates(table.where(erased)) if name in ("bronze", "silver") else None
        left = table.where(~erased) if dates is None else table.where(on_dates(dates) & ~erased)
        changes.stage(name, target.path if name == "serving" else getattr(paths, name), left, dates)
    changes.apply()
    if target.url:
        target.delete(tables["serving"].where(erased).select("id"))
    return spark.createDataFrame(report, _REPORT)


def replace_period(
    spark: SparkSession, trip_file: DataFrame, first_day: dt.date, last_day: dt.date, paths: LayerPaths, target: ServingTable
) -> DataFrame:
    """Put the trips of a corrected file in place of all rows from ``first_day`` to ``last_day``; returns gold.

    Trips picked up in the period become bronze rows as if they had come as messages. Silver,
    gold and the serving table follow; rows of other days stay as they are, those without a time
    included. Repeating the run draws new stand-in positions but leaves every count as it is.
    """
    changes = TableChanges(spark, paths.changes)
    changes.finish()
    dates = [first_day + dt.timedelta(days=n) for n in range((last_day - first_day).days + 1)]
    pickup = F.col("pickup_datetime")
    in_period = (pickup >= F.lit(first_day)) & (pickup < F.lit(last_day + dt.timedelta(days=1)))
    messages = trips.with_standin_positions(trips.trip_to_message(trip_file.where(in_period)))
    corrected = with_ingestion_time(with_event_parts(messages)).select(*[F.col(f.name).cast(f.dataType) for f in BRONZE.fields])
    corrected = changes.stage("bronze", paths.bronze, corrected, dates)
    valid = changes.stage("silver", paths.silver, layers.clean(corrected), dates)
    others = read_table(spark, paths.silver, schema=BRONZE).where(~on_dates(dates))
    changes.stage("gold", paths.gold, layers.vehicle_stats(others.unionByName(valid)))

    served = target.read(spark).select(*SERVING_READ_COLUMNS)
    replaced = F.coalesce(utc_date("event_time").isin(dates), F.lit(False))
    rows = serving.to_serving_rows(valid, serving.next_id(served)).select(*SERVING_READ_COLUMNS)
    if target.url:
        target.delete(served.where(replaced).select("id"))
        target.append(rows)
    else:
        changes.stage("serving", target.path, served.where(~replaced).unionByName(rows))
    changes.apply()
    return read_table(spark, paths.gold, schema=GOLD)


def store_with_quarantine(records: DataFrame, silver_path: str, quarantine_path: str) -> None:
    """Store the valid rows of topic records as silver, and the records behind all others as they came."""
    silver = layers.clean(to_bronze(records))
    overwrite_table(silver.hint("rebalance", *DATE_PARTITIONS), silver_path, partition_by=DATE_PARTITIONS)
    kept = [*_RECORD_ID, "timestamp", "value"]
    overwrite_table(to_bronze(records, keep=kept).where(~layers.silver_predicate()).select(*kept), quarantine_path)


def replay_quarantine(spark: SparkSession, silver_path: str, quarantine_path: str, recovered_path: str, journal: str) -> DataFrame:
    """Read quarantined records once more with known sender faults repaired; returns all records recovered so far.

    Records that now pass silver's checks move to silver, each once; the others stay in
    quarantine. What was recovered is also listed at ``recovered_path``, with each record's
    place in the topic.
    """
    changes = TableChanges(spark, journal)
    changes.finish()
    records = spark.read.parquet(quarantine_path).withColumnRenamed("value", "sent")
    kept = [*_RECORD_ID, "timestamp", "sent"]
    # The generator keeps the repair from being repeated wherever the decoder reads the payload.
    repaired = records.select(*kept, F.inline(F.array(F.struct(repair_payload("sent").alias("value")))))
    again = to_bronze(repaired, keep=kept)
    found = changes.stage("found", None, again.where(layers.silver_predicate()).drop("timestamp", "sent"))
    failing = again.where(~layers.silver_predicate()).select(*_RECORD_ID, "timestamp", F.col("sent").alias("value"))
    changes.stage("quarantine", quarantine_path, failing)
    dates = _dates(found)
    silver = read_table(spark, silver_path, schema=BRONZE).where(on_dates(dates))
    changes.stage("silver", silver_path, silver.unionByName(found.select(*BRONZE_FIELDS)), dates)
    listed = found.select(*_RECORD_ID, *MESSAGE_FIELDS)
    if exists(spark, recovered_path):
        listed = spark.read.parquet(recovered_path).unionByName(listed)
    changes.stage("recovered", recovered_path, listed)
    changes.apply()
    return spark.read.parquet(recovered_path)
