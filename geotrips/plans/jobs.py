"""The layered pipeline as jobs: each reads what the step before stored and stores its own layer.

Paths, formats and credentials are parameters; every layer is a table by path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotrips.functions.geo import point_bytes
from geotrips.functions.timeparts import utc_date
from geotrips.operators import layers, serving
from geotrips.operators.spatial import district_hours, with_district
from geotrips.schemas import BROKER_RECORD, BRONZE
from geotrips.plans.serving_table import ServingTable
from geotrips.sources.messages import read_message_stream
from geotrips.sources.tables import overwrite_table, read_table
from geotrips.streaming import ingest as ingest_mod
from geotrips.streaming import storage
from geotrips.streaming.views import silver_rows


# Layers are stored in one folder per event date, so date-bounded reads prune files.
DATE_PARTITIONS = ["event_date"]


def refresh_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    format: str = "parquet",
    partition_by: list[str] | None = DATE_PARTITIONS,
) -> DataFrame:
    """Replace silver with the valid rows of the current bronze snapshot; a re-run gives the same table.

    Stored one folder per event date. A rebalance on the date lets adaptive
    execution size the files of each date and split a date holding most of
    the rows over many tasks, instead of every task writing a file per date.
    """
    silver = layers.clean(read_table(spark, bronze_path, format))
    if partition_by:
        silver = silver.hint("rebalance", *partition_by)
    overwrite_table(silver, silver_path, format, partition_by)
    return read_table(spark, silver_path, format, silver.schema)


# Rows per file a compacted layer aims for.
COMPACT_ROWS_PER_FILE = 5_000_000


def compact_layer(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    format: str = "parquet",
    rows_per_file: int = COMPACT_ROWS_PER_FILE,
    partition_by: list[str] | None = DATE_PARTITIONS,
) -> DataFrame:
    """Rewrite a layer of many small micro-batch files as fewer, larger files per event date.

    A rebalance on the date brings the rows of a small date to one task, and lets adaptive
    execution split a date that holds much of the data over several. Files are capped at
    ``rows_per_file`` rows and sorted by vehicle and time, so Parquet statistics let readers
    skip row groups. The rows are unchanged. The target must be a different path from the source.
    """
    layer = read_table(spark, source_path, format)
    dealt = layer.hint("rebalance", *(partition_by or []))
    laid_out = dealt.sortWithinPartitions(*(partition_by or []), "vehicle_id", "event_time")
    writer = laid_out.write.format(format).mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target_path)
    return read_table(spark, target_path, format, layer.schema)


def write_rejects(spark: SparkSession, bronze_path: str, rejects_path: str, format: str = "parquet") -> DataFrame:
    """Replace the quarantine table beside silver with the rows silver drops and why."""
    overwrite_table(layers.rejects(read_table(spark, bronze_path, format)), rejects_path, format)
    return read_table(spark, rejects_path, format)


def refresh_gold(spark: SparkSession, silver_path: str, gold_path: str, format: str = "parquet") -> DataFrame:
    """Replace gold with per-vehicle stats of the current silver snapshot."""
    overwrite_table(layers.vehicle_stats(read_table(spark, silver_path, format, BRONZE)), gold_path, format)
    return read_table(spark, gold_path, format)


def refresh_district_hours(
    spark: SparkSession, bronze_path: str, districts: DataFrame, target_path: str, format: str = "parquet"
) -> DataFrame:
    """Replace the table of traffic by district and hour with that of the current bronze snapshot's valid rows."""
    silver = layers.clean(read_table(spark, bronze_path, format))
    overwrite_table(district_hours(silver, districts), target_path, format)
    return read_table(spark, target_path, format)


def export_to_serving(spark: SparkSession, silver: DataFrame, target: ServingTable) -> DataFrame:
    """Append every silver row to the serving table with new ids; a re-run appends again.

    Returns the appended rows.
    """
    top = target.max_id(spark)
    rows = serving.to_serving_rows(silver, start_id=1 if top is None else int(top) + 1)
    target.append(rows)
    return rows


def stream_to_serving(
    records: DataFrame, target: ServingTable, checkpoint: str, name: str = "stream", available_now: bool = True
) -> StreamingQuery:
    """Append the valid rows of each micro-batch of topic records to the serving database, with fresh ids.

    Each batch is one transaction that also stores the batch's name (``name`` and its number),
    so a batch that is processed again after a failure adds nothing. Use one name per checkpoint.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, run = batch.sparkSession, f"{name}-{batch_id}"
        if not target.has_run(spark, run):
            top = target.max_id(spark)
            target.append(serving.to_serving_rows(batch, start_id=1 if top is None else int(top) + 1), run)

    writer = silver_rows(records).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def export_gold(gold: DataFrame, url: str, table: str = "vehicle_stats", write_partitions: int = 4, **options: str) -> None:
    """Replace a database table with gold's per-vehicle stats, keeping the table's definition.

    Gold has one row per vehicle, so a few connections suffice.
    """
    from geotrips.sources.jdbc import write_jdbc

    write_jdbc(gold, url, table, mode="overwrite", num_partitions=write_partitions, **options)


def reload_serving(spark: SparkSession, silver: DataFrame, target: ServingTable) -> DataFrame:
    """Replace the serving table's content with the silver rows; repeating it changes nothing but ids."""
    rows = serving.to_serving_rows(silver, start_id=1)
    target.replace(rows)
    return target.read(spark)


def merge_export(spark: SparkSession, silver: DataFrame, target: ServingTable) -> DataFrame:
    """Append only the copies of silver rows that the serving table lacks; a second run adds nothing."""
    current = target.read(spark)
    missing = serving.missing_copies(silver, current)
    top = current.agg(F.max("id")).first()[0]
    rows = serving.to_serving_rows(missing, start_id=1 if top is None else int(top) + 1)
    target.append(rows)
    return rows


def dedup_serving(spark: SparkSession, target: ServingTable) -> DataFrame:
    """Remove later copies from the serving table, keeping the smallest id of each set.

    A database deletes the surplus ids in place; a Parquet folder is rewritten without them.
    """
    current = target.read(spark).drop("geom")
    kept = serving.dedup(current)
    if target.url:
        target.delete(current.select("id").join(kept.select("id"), "id", "left_anti"))
    else:
        target.replace(kept)
    return target.read(spark).drop("geom")


def backfill_serving(spark: SparkSession, target: ServingTable, districts: DataFrame) -> DataFrame:
    """Fill the district and the point of the database's rows; returns the table afterwards.

    A missing or empty district becomes the one whose polygon contains the row's point; other
    text stays. The point always follows from the coordinates. Only rows that change are sent
    back, and all of them change in one transaction, so a second run changes nothing.
    """
    stored = with_district(target.read_stored(spark), districts, prefix="found_")
    missing = F.coalesce(F.col("district_name") == "", F.lit(True))
    filled = stored.select(
        "id",
        F.when(missing, F.coalesce("found_district_name", "district_name")).otherwise(F.col("district_name")).alias("new_name"),
        point_bytes().alias("new_geom"),
        "district_name",
        "geom",
    )
    changed = filled.where(~(F.col("new_name").eqNullSafe(F.col("district_name")) & F.col("new_geom").eqNullSafe(F.col("geom"))))
    target.update(changed.select("id", F.col("new_name").alias("district_name"), F.col("new_geom").alias("geom")))
    return target.read_stored(spark)


def reconcile_serving(silver: DataFrame, served: DataFrame, differences_path: str, format: str = "parquet") -> DataFrame:
    """Per event date: rows in silver and in the serving table, and those missing or surplus there.

    The values that differ are stored at ``differences_path``, each with its number of missing
    and surplus copies. Nothing is joined: both tables are counted in one aggregate by value,
    and the report adds up counts by date.
    """
    overwrite_table(serving.copy_differences(silver, served), differences_path, format)
    differences = read_table(silver.sparkSession, differences_path, format)
    rows = serving.signed_copies(silver, served).select("event_time", "silver_count", "serving_count")
    both = rows.unionByName(differences.select("event_time", "missing_count", "surplus_count"), allowMissingColumns=True)
    counts = ["silver_count", "serving_count", "missing_count", "surplus_count"]
    return both.groupBy(utc_date("event_time").alias("event_date")).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


@dataclass
class LayerPaths:
    """Storage layout of the layered pipeline under one root folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def changes(self) -> str:
        return f"{self.root}/_changes"

    @property
    def bronze_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/bronze"


def full_refresh(
    spark: SparkSession,
    source_format: str,
    source_path: str | None,
    source_options: dict[str, str] | None,
    paths: LayerPaths,
    target: ServingTable,
    format: str = "parquet",
) -> DataFrame:
    """Topic -> bronze (to the end of the topic) -> silver -> gold, then silver -> serving.

    Each step reads what the previous one stored. Returns gold. A second run
    with no new records leaves bronze, silver and gold unchanged and appends
    silver to the serving table again.
    """
    records = read_message_stream(spark, source_format, source_path, source_options)
    query = ingest_mod.ingest(records, paths.bronze, paths.bronze_checkpoint, format, available_now=True)
    query.awaitTermination()
    if not storage.exists(spark, paths.bronze):
        empty = ingest_mod.to_bronze(spark.createDataFrame([], BROKER_RECORD))
        overwrite_table(empty, paths.bronze, format)
    silver = refresh_silver(spark, paths.bronze, paths.silver, format)
    gold = refresh_gold(spark, paths.silver, paths.gold, format)
    export_to_serving(spark, silver, target)
    return gold


def incremental_gold(spark: SparkSession, bronze: DataFrame, state_root: str) -> DataFrame:
    """Fold bronze rows ingested since the last run into gold, merging by vehicle id.

    State per vehicle (rows, speed sum, speed count) lives in versions
    ``v=<n>`` together with the highest ``ingestion_time`` read. A run reads
    only bronze rows past that mark, aggregates them, merges them into the
    previous state with a full outer join on vehicle id, and commits version
    ``n + 1``. Vehicles without new rows keep their values; a run without new
    rows writes nothing. Returns the full gold table.
    """
    versions = storage.committed_versions(spark, state_root)
    previous = spark.read.parquet(f"{state_root}/v={versions[-1]}") if versions else None
    mark = None
    if previous is not None:
        mark = previous.agg(F.max("read_up_to")).first()[0]
    new_rows = bronze if mark is None else bronze.filter(F.col("ingestion_time") > F.lit(mark))
    new_mark = new_rows.agg(F.max("ingestion_time")).first()[0]
    if new_mark is None:
        if previous is None:
            return spark.createDataFrame([], "vehicle_id string, avg_speed double, trip_count bigint")
        return layers.finish_partials(previous)
    delta = layers.speed_partials(layers.clean(new_rows))
    if previous is None:
        merged = delta
    else:
        old = previous.drop("read_up_to")
        j = old.alias("o").join(delta.alias("d"), F.col("o.vehicle_id").eqNullSafe(F.col("d.vehicle_id")), "full")
        merged = j.select(
            F.coalesce(F.col("o.vehicle_id"), F.col("d.vehicle_id")).alias("vehicle_id"),
            (F.coalesce(F.col("o.trip_count"), F.lit(0)) + F.coalesce(F.col("d.trip_count"), F.lit(0))).alias(
                "trip_count"
            ),
            F.when(
                F.col("o.speed_sum").isNull(), F.col("d.speed_sum")
            ).when(F.col("d.speed_sum").isNull(), F.col("o.speed_sum")).otherwise(
                F.col("o.speed_sum") + F.col("d.speed_sum")
            ).alias("speed_sum"),
            (F.coalesce(F.col("o.speed_n"), F.lit(0)) + F.coalesce(F.col("d.speed_n"), F.lit(0))).alias("speed_n"),
        )
    version = (versions[-1] + 1) if versions else 0
    merged.withColumn("read_up_to", F.lit(new_mark)).write.mode("overwrite").parquet(f"{state_root}/v={version}")
    return layers.finish_partials(spark.read.parquet(f"{state_root}/v={version}"))
