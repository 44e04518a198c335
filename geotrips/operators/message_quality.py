"""Quality reports over the raw message topic: malformed, repeated and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrips.functions.messages import decode_payload, is_json_object, parse_event_time
from geotrips.functions.timeparts import utc_date, utc_hour

LATE_AFTER_SECONDS = 3600


def malformed(records: DataFrame) -> DataFrame:
    """Records whose payload is not one JSON object (null, empty, truncated, array, scalar, text)."""
    return records.filter(~F.coalesce(is_json_object("value"), F.lit(False))).select(
        "partition", "offset", "timestamp", "value"
    )


def repeated(records: DataFrame) -> DataFrame:
    """Payloads arriving two or more times, byte for byte, with their arrival span.

    A grouped count with map-side partial aggregation: a payload repeated a
    great many times costs one partial row per task.
    """
    return (
        records.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .filter(F.col("copies") >= 2)
    )


def event_times(records: DataFrame) -> DataFrame:
    """Per record: event time text, its UTC instant, date and hour (null when unparseable).

    Text and instant each go through a one-row generator, so whatever reads them sits above
    the parse instead of repeating it.
    """
    kept = ["partition", "offset", "timestamp"]
    text = decode_payload("value")["event_time"].alias("event_time_text")
    texts = records.select(*kept, F.inline(F.array(F.struct(text))))
    instant = F.struct("event_time_text", parse_event_time("event_time_text").alias("event_time"))
    parsed = texts.select(*kept, F.inline(F.array(instant)))
    return parsed.select(
        "partition",
        "offset",
        "timestamp",
        "event_time_text",
        "event_time",
        utc_date("event_time").alias("event_date"),
        utc_hour("event_time").alias("event_hour"),
    )


def late_arrivals(records: DataFrame, late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC event date: records, records arriving over ``late_after_s`` late, worst delay (s)."""
    times = event_times(records).filter(F.col("event_time").isNotNull())
    delay_us = F.unix_micros("timestamp") - F.unix_micros("event_time")
    return times.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count(F.when(delay_us > F.lit(late_after_s * 1_000_000), True)).alias("late_count"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )
