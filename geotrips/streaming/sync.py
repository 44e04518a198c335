"""Bronze, quarantine, silver, serving and gold brought up to date by one stream.

Every micro-batch writes its rows to a partition of its own in each table and then one commit
record. Readers only look at committed batches, so all layers always agree, whatever a failed
run left behind. A batch that is processed again replaces what it wrote before; one that has
its record is left alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geotrips.functions.geo import point_bytes
from geotrips.operators import layers, message_quality
from geotrips.operators.ids import assign_ids
from geotrips.schemas import BRONZE, SERVING_COLUMNS, SERVING_TABLE
from geotrips.streaming import storage
from geotrips.streaming.ingest import _trigger, to_bronze

_QUARANTINE = "partition int, offset bigint, timestamp timestamp, value binary"
_GOLD = "vehicle_id string, trip_count bigint, speed_sum double, speed_n bigint"
#: The first serving id left for later batches, and the batch from which gold has to be read.
_COMMIT = "next_id bigint, gold_from int"
#: Batches after which gold is stored with all vehicles again, not only those that changed.
GOLD_EVERY = 50


@dataclass
class SyncedLayers:
    """The five tables and their commit records under one folder, in a table format of Spark's."""

    root: str
    format: str = "parquet"

    def schema(self, name: str) -> T.StructType:
        found = {"bronze": BRONZE, "silver": BRONZE, "serving": SERVING_TABLE, "quarantine": _QUARANTINE, "gold": _GOLD, "commits": _COMMIT}[name]
        fields = found if isinstance(found, T.StructType) else T.StructType.fromDDL(found)
        return T.StructType([*fields.fields, T.StructField("batch", T.IntegerType())])

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the batch's partition of a table."""
        writer = rows.withColumn("batch", F.lit(batch_id)).write.format(self.format).partitionBy("batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(f"{self.root}/{name}")

    def stored(self, spark: SparkSession, name: str) -> DataFrame:
        """A table with all that was written to it, committed or not."""
        if not storage.exists(spark, f"{self.root}/{name}"):
            return spark.createDataFrame([], self.schema(name))
        reader = spark.read.format(self.format)
        return (reader.schema(self.schema(name)) if self.format == "parquet" else reader).load(f"{self.root}/{name}")

    def last_commit(self, spark: SparkSession) -> tuple[int, int, int]:
        """Last committed batch, the next serving id and the batch from which gold is read."""
        last = self.stored(spark, "commits").agg(F.max(F.struct("batch", "next_id", "gold_from"))).first()[0]
        return (-1, 1, 0) if last is None else tuple(last)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A layer as of the last committed micro-batch."""
        last, _, gold_from = self.last_commit(spark)
        rows = self.stored(spark, name).where(F.col("batch") <= last)
        if name == "gold":
            return layers.finish_partials(_newest(rows.where(F.col("batch") >= gold_from)))
        return rows.drop("batch")


def _newest(gold: DataFrame) -> DataFrame:
    sums = F.struct("trip_count", "speed_sum", "speed_n")
    return gold.groupBy("vehicle_id").agg(F.max_by(sums, "batch").alias("sums")).select("vehicle_id", "sums.*")


def _gold_changes(tables: SyncedLayers, silver: DataFrame, gold_from: int, batch_id: int, whole: bool) -> DataFrame:
    """New sums of the vehicles in ``silver``, or of all vehicles."""
    before = tables.stored(silver.sparkSession, "gold").where(F.col("batch").between(gold_from, batch_id - 1))
    now = layers.speed_partials(silver)
    both = _newest(before).withColumn("new", F.lit(False)).unionByName(now.withColumn("new", F.lit(True)))
    sums = [F.sum(c).alias(c) for c in ("trip_count", "speed_sum", "speed_n")]
    totals = both.groupBy("vehicle_id").agg(*sums, F.max("new").alias("new"))
    return (totals if whole else totals.where("new")).drop("new")


def sync_layers(
    records: DataFrame,
    tables: SyncedLayers,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    gold_every: int = GOLD_EVERY,
) -> StreamingQuery:
    """Take new topic records into all layers; late records count like any other."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last, first_id, gold_from = tables.last_commit(spark)
        if batch_id <= last:
            return
        tables.write("bronze", to_bronze(batch), batch_id)
        tables.write("quarantine", message_quality.malformed(batch), batch_id)
        bronze = tables.stored(spark, "bronze").where(F.col("batch") == batch_id).drop("batch")
        tables.write("silver", layers.clean(bronze), batch_id)
        silver = tables.stored(spark, "silver").where(F.col("batch") == batch_id).drop("batch")
        served = assign_ids(silver.select(*SERVING_COLUMNS), start=first_id)
        served = served.select("*", F.lit(None).cast("string").alias("district_name"), point_bytes().alias("geom"))
        tables.write("serving", served, batch_id)
        whole = batch_id - gold_from >= gold_every
        tables.write("gold", _gold_changes(tables, silver, gold_from, batch_id, whole), batch_id)
        commit = (first_id + silver.count(), batch_id if whole else gold_from)
        tables.write("commits", spark.createDataFrame([commit], _COMMIT), batch_id)

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def describe_layers(spark: SparkSession, tables: SyncedLayers) -> DataFrame:
    """Per layer: rows, exact distinct vehicles, and first and last event time (none for quarantine and gold)."""
    no_time = F.lit(None).cast("timestamp")
    count = F.count(F.lit(1)).alias("row_count")
    reports = []
    for name in ("bronze", "quarantine", "silver", "gold", "serving"):
        rows = tables.read(spark, name)
        vehicles = F.lit(0).cast("long") if name == "quarantine" else F.count_distinct("vehicle_id")
        first, last = (no_time, no_time) if name in ("quarantine", "gold") else (F.min("event_time"), F.max("event_time"))
        figures = rows.agg(count, vehicles.alias("vehicle_count"), first.alias("first_time"), last.alias("last_time"))
        reports.append(figures.select(F.lit(name).alias("layer"), "*"))
    report = reports[0]
    for other in reports[1:]:
        report = report.union(other)
    return report
