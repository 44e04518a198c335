"""Reports over the raw monthly trip file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrips.functions.messages import WIRE_TIME_FORMAT
from geotrips.functions.timeparts import wall_hour_start

UNKNOWN_ZONE = -1
#: Days before a forecast's start that it is learned from.
HISTORY_DAYS = 24


def _present(c: str) -> Column:
    """A double with NaN turned into null."""
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(_present(c)), F.lit(0.0))


def zone_pickup_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and fare total per pickup zone, named from the zone lookup.

    Trips are aggregated first (map-side partial aggregation absorbs hot zones),
    then the small aggregate is joined with the lookup.
    """
    per_zone = trips.groupBy(F.coalesce(F.col("PULocationID"), F.lit(UNKNOWN_ZONE)).alias("location_id")).agg(
        F.count(F.lit(1)).alias("trip_count"), _sum0("base_passenger_fare").alias("fare_sum")
    )
    names = zones.select("location_id", "borough", F.col("zone").alias("zone_name"))
    return per_zone.join(names, "location_id", "left").select(
        "location_id", "borough", "zone_name", "trip_count", "fare_sum"
    )


def zone_dropoff_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and fare total per drop-off zone, named from the zone lookup (unknown zone -1)."""
    per_zone = trips.groupBy(F.coalesce(F.col("DOLocationID"), F.lit(UNKNOWN_ZONE)).alias("location_id")).agg(
        F.count(F.lit(1)).alias("trip_count"), _sum0("base_passenger_fare").alias("fare_sum")
    )
    names = zones.select("location_id", "borough", F.col("zone").alias("zone_name"))
    return per_zone.join(names, "location_id", "left").select(
        "location_id", "borough", "zone_name", "trip_count", "fare_sum"
    )


def od_zone_counts(trips: DataFrame) -> DataFrame:
    """Trips per (pickup zone, drop-off zone), unknown zones as -1."""
    return trips.groupBy(
        F.coalesce(F.col("PULocationID"), F.lit(UNKNOWN_ZONE)).alias("pickup_location_id"),
        F.coalesce(F.col("DOLocationID"), F.lit(UNKNOWN_ZONE)).alias("dropoff_location_id"),
    ).agg(F.count(F.lit(1)).alias("trip_count"))


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips and miles per clock hour of pickup (zone-less wall clock)."""
    return (
        trips.filter(F.col("pickup_datetime").isNotNull())
        .groupBy(wall_hour_start("pickup_datetime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"), _sum0("trip_miles").alias("miles_sum"))
    )


def licence_totals(trips: DataFrame) -> DataFrame:
    """Per operator licence: trips, miles, fares (refunds included) and driver pay."""
    return trips.groupBy("hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trip_count"),
        _sum0("trip_miles").alias("miles_sum"),
        _sum0("base_passenger_fare").alias("fare_sum"),
        _sum0("driver_pay").alias("pay_sum"),
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Missing zone ids become -1; missing or NaN miles, time and fare become 0.0."""
    out = df
    for c in ("pickup_location_id", "dropoff_location_id"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(UNKNOWN_ZONE)))
    for c in ("trip_miles", "trip_time", "base_passenger_fare"):
        out = out.withColumn(c, F.coalesce(_present(c), F.lit(0.0)))
    return out


def trip_to_message(trips: DataFrame) -> DataFrame:
    """Raw trip columns renamed and cast to the seven trip fields of a message.

    The licence and pickup time stay null when missing (never the text 'nan').
    """
    renamed = trips.select(
        F.col("hvfhs_license_num").cast("string").alias("vehicle_id"),
        F.date_format(F.col("pickup_datetime"), WIRE_TIME_FORMAT).alias("event_time"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("trip_miles").cast("double").alias("trip_miles"),
        F.col("trip_time").cast("double").alias("trip_time"),
        F.col("base_passenger_fare").cast("double").alias("base_passenger_fare"),
    )
    return fill_defaults(renamed)


def with_standin_positions(messages: DataFrame, seed: int = 7) -> DataFrame:
    """Add stand-in latitude, longitude and speed drawn per row, for trips published as positions.

    Values are uniform in [21, 22), [105.8, 106.8) and [20, 60); the draws are
    seeded per partition so a recomputed task gives the same values.
    """
    return (
        messages.withColumn("latitude", F.lit(21.0) + F.rand(seed))
        .withColumn("longitude", F.lit(105.8) + F.rand(seed + 1))
        .withColumn("speed", F.lit(20.0) + F.rand(seed + 2) * 40.0)
    )


def first_files(df: DataFrame, n: int) -> list[str]:
    """The first files of a Parquet scan, by path, that hold ``n`` rows between them.

    Rows are counted from the files' footers. As every file listed has a row, no more than
    ``n`` of them are looked at.
    """
    counts = df.select(F.col("_metadata.file_path").alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    files, held = [], 0
    for file, rows in counts.orderBy("file").limit(n).collect():
        if held >= n:
            break
        files.append(file)
        held += rows
    return files


def head_in_stored_order(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of a Parquet table in stored order (files by path, rows by position).

    Only the files that hold these rows are read. Rows past position ``n`` of their file are
    dropped before the top-k, so each task keeps at most ``n`` rows and no global sort runs.
    """
    path, idx = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    cols = [F.col(f"`{c}`") for c in df.columns]
    return (
        df.where(path.isin(first_files(df, n)))
        .select(*cols, path.alias("_file"), idx.alias("_row"))
        .filter(F.col("_row") < n)
        .orderBy("_file", "_row")
        .limit(n)
        .drop("_file", "_row")
    )


def head(df: DataFrame, n: int = 50_000, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows: by ``order_by`` when given, else in stored order of a Parquet scan.

    Either way a distributed top-k: each task keeps at most ``n`` rows.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return head_in_stored_order(df, n)


def fleet_demand(trips: DataFrame) -> DataFrame:
    """Per licence and calendar day: most trips under way at once, when that was first, and the hours driven.

    A trip is under way from its pickup up to its drop-off and is cut at midnight. Starts and
    ends are first added up by second, so a licence and day has a bounded number of rows to
    order, however many trips it has. Trips without a licence or with an end not after their
    start are left out.
    """
    start, end = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("pickup_datetime", "dropoff_datetime"))
    known = trips.where(F.col("hvfhs_license_num").isNotNull()).select("hvfhs_license_num", start.alias("start"), end.alias("end"))
    day = 86_400_000_000
    days = F.sequence(F.floor(F.col("start") / day), F.floor((F.col("end") - 1) / day))
    parts = known.where("end > start").select("hvfhs_license_num", "start", "end", F.explode(days).alias("day")).select(
        "hvfhs_license_num",
        "day",
        F.greatest("start", F.col("day") * day).alias("start"),
        F.least("end", (F.col("day") + 1) * day).alias("end"),
    )
    changes = parts.select(
        "hvfhs_license_num",
        "day",
        F.inline(F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("busy")),
            F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("busy")),
        )),
    )
    moments = changes.groupBy("hvfhs_license_num", "day", "at").agg(F.sum("change").alias("change"), F.sum("busy").alias("busy"))
    so_far = Window.partitionBy("hvfhs_license_num", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moments.withColumn("under_way", F.sum("change").over(so_far))
    peaks = running.groupBy("hvfhs_license_num", "day").agg(
        F.max(F.struct("under_way", (-F.col("at")).alias("before"))).alias("peak"), F.sum("busy").alias("busy")
    )
    return peaks.select(
        "hvfhs_license_num",
        F.date_from_unix_date(F.col("day").cast("int")).alias("service_day"),
        F.col("peak.under_way").alias("peak_trips"),
        F.timestamp_micros(-F.col("peak.before")).cast("timestamp_ntz").alias("peak_start"),
        (F.col("busy") / 3_600_000_000).alias("busy_hours"),
    )


def demand_forecast(trips: DataFrame, zones: DataFrame, start: dt.datetime, days: int = 7) -> DataFrame:
    """Expected and actual trips per zone and clock hour of the ``days`` days from ``start``.

    The forecast lies between a zone's mean demand and its mean at that hour of day. How far
    towards the latter is settled by least squares on the last ``days`` days before ``start``,
    forecast from the days before them. Only trips picked up before ``start`` are learned from;
    the history reaches back ``HISTORY_DAYS``.
    """
    hour = F.floor(F.unix_seconds(F.col("pickup_datetime").cast("timestamp")) / 3600)
    first = int(start.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    known = trips.select(F.col("PULocationID").alias("location_id"), hour.alias("hour"))
    counts = known.where(F.col("hour").between(first - 24 * HISTORY_DAYS, first + 24 * days - 1)).groupBy("location_id", "hour").agg(
        F.count(F.lit(1)).alias("trip_count")
    )

    def means(until: int, from_: int) -> DataFrame:
        """Per zone and hour of day: mean demand of that hour and of all hours."""
        span = (until - from_) / 24
        by_hour = counts.where(F.col("hour").between(from_, until - 1)).groupBy("location_id", (F.col("hour") % 24).alias("hour_of_day")).agg(
            (F.sum("trip_count") / span).alias("at_hour")
        )
        all_hours = zones.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
        full = all_hours.join(by_hour, ["location_id", "hour_of_day"], "left").fillna(0.0, ["at_hour"])
        return full.withColumn("at_any_hour", F.avg("at_hour").over(Window.partitionBy("location_id")))

    def table(from_: int, means_: DataFrame) -> DataFrame:
        hours = means_.withColumn("hour", F.explode(F.sequence(F.lit(from_), F.lit(from_ + 24 * days - 1), F.lit(1))))
        hours = hours.where(F.col("hour") % 24 == F.col("hour_of_day"))
        return hours.join(counts, ["location_id", "hour"], "left").fillna(0, ["trip_count"])

    tried = table(first - 24 * days, means(first - 24 * days, first - 24 * HISTORY_DAYS))
    apart = F.col("at_hour") - F.col("at_any_hour")
    fit = tried.agg(F.sum((F.col("trip_count") - F.col("at_any_hour")) * apart), F.sum(apart * apart)).first()
    share = min(max(fit[0] / fit[1], 0.0), 1.0) if fit[1] else 0.0
    return table(first, means(first, first - 24 * HISTORY_DAYS)).select(
        "location_id",
        F.timestamp_seconds(F.col("hour") * 3600).cast("timestamp_ntz").alias("pickup_hour"),
        (F.col("at_any_hour") + share * apart).alias("forecast"),
        "trip_count",
    )
