"""Bronze ingest from the message topic, and the silver and quarantine streams beside it.

Each query appends under its own checkpoint: a restart resumes from the last
committed micro-batch, so records are neither lost nor written twice, and a
restart with no new records writes nothing. ``available_now`` runs a bounded
backfill to the end of the topic and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotrips.functions.messages import decode_messages, is_json_object, parse_event_time
from geotrips.functions.timeparts import utc_date
from geotrips.operators.layers import silver_predicate
from geotrips.schemas import BRONZE_FIELDS

RECORD_COLUMNS = ["partition", "offset", "timestamp"]


def with_ingestion_time(df: DataFrame, now=None) -> DataFrame:
    """Stamp ``ingestion_time``: the processing time (one value per micro-batch), or ``now`` when given."""
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn("ingestion_time", stamp)


def to_bronze(records: DataFrame, keep: list[str] | None = None, now=None) -> DataFrame:
    """Decode broker records into bronze rows, one per record however malformed.

    ``ingestion_time`` is the processing time, one value per micro-batch (or
    per batch query), or ``now`` when given. ``keep`` carries broker columns
    along for callers that need them.
    """
    keep = keep or []
    decoded = decode_messages(records, keep=keep)
    # The parsed time also goes through a one-row generator, so filters on it
    # (silver's checks) sit above the parse instead of repeating it.
    fields = [parse_event_time(c).alias(c) if c == "event_time" else F.col(c) for c in decoded.columns]
    typed = decoded.select(F.inline(F.array(F.struct(*fields))))
    bronze = with_ingestion_time(typed, now).withColumn("event_date", utc_date("event_time"))
    return bronze.select(*BRONZE_FIELDS, *keep)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append each micro-batch to a table under a checkpoint (exactly-once file sink)."""
    writer = df.writeStream.format(format).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start(path)


def ingest(records: DataFrame, bronze_path: str, checkpoint: str, format: str = "parquet", **kw) -> StreamingQuery:
    """Stream topic records into the append-only bronze table.

    Bronze is an append log: each micro-batch adds one file per task. Passing
    ``partition_by=["event_date"]`` would make every task write a file per
    date it sees, late dates included, so bronze stays unpartitioned and
    :func:`geotrips.plans.jobs.compact_layer` later rewrites it by date.
    """
    return append_stream(to_bronze(records), bronze_path, checkpoint, format, **kw)


def stream_silver(records: DataFrame, silver_path: str, checkpoint: str, format: str = "parquet", **kw) -> StreamingQuery:
    """Append the bronze rows that pass silver's checks to silver within their micro-batch."""
    return append_stream(to_bronze(records).filter(silver_predicate()), silver_path, checkpoint, format, **kw)


def ingest_with_quarantine(
    records: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Ingest into bronze and divert non-object payloads to a quarantine table as well.

    Each micro-batch is written to ``batch=<id>`` folders of both tables with
    overwrite, so a replayed batch replaces its own output and nothing is
    written twice. Bronze keeps its all-null row for every quarantined record.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            to_bronze(batch).write.mode("overwrite").parquet(f"{bronze_path}/batch={batch_id}")
            bad = batch.filter(~F.coalesce(is_json_object("value"), F.lit(False)))
            bad.select("partition", "offset", "timestamp", "value").write.mode("overwrite").parquet(
                f"{quarantine_path}/batch={batch_id}"
            )
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def batch_metrics(spark, checkpoint: str, bronze: DataFrame) -> DataFrame:
    """Per committed micro-batch of an ingest: rows, span of event times, planning-to-commit time.

    Rows and times come from bronze itself, so every batch that wrote rows is there. The
    query's checkpoint adds the batch ids, the exact commit times and the batches without rows,
    as far back as Spark keeps its logs. For older batches the id is null and the commit time is
    that of their last file.
    """
    planned = (
        spark.read.text(f"{checkpoint}/offsets")
        .select(
            F.col("_metadata.file_name").try_cast("long").alias("batch_id"),
            F.get_json_object("value", "$.batchTimestampMs").cast("long").alias("planned_ms"),
        )
        .filter(F.col("planned_ms").isNotNull() & F.col("batch_id").isNotNull())
    )
    committed = (
        spark.read.text(f"{checkpoint}/commits")
        .select(
            F.col("_metadata.file_name").try_cast("long").alias("batch_id"),
            F.col("_metadata.file_modification_time").alias("committed_at"),
        )
        .filter(F.col("batch_id").isNotNull())
        .distinct()
    )
    per_batch = bronze.groupBy("ingestion_time").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.max("_metadata.file_modification_time").alias("written_at"),
    )
    batches = planned.join(committed, "batch_id").select(
        "batch_id", F.timestamp_millis("planned_ms").alias("ingestion_time"), "committed_at"
    )
    both = batches.join(per_batch, "ingestion_time", "full").withColumn("committed_at", F.coalesce("committed_at", "written_at"))
    return both.select(
        "batch_id",
        F.col("ingestion_time").alias("planned_at"),
        "committed_at",
        ((F.unix_micros("committed_at") - F.unix_micros("ingestion_time")) / 1000).cast("long").alias("duration_ms"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "first_event_time",
        "last_event_time",
    )
