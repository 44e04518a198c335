"""Bronze to silver validation, rejects, and gold aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrips.schemas import BRONZE_FIELDS

# Silver's checks, in the order a rejected row is reported under.
REJECT_REASONS = [
    "missing_vehicle_id",
    "missing_event_time",
    "latitude_out_of_range",
    "longitude_out_of_range",
]
KEPT = "kept"


def _in_range(c: str, lo: float, hi: float) -> Column:
    x = F.col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & x.between(lo, hi), F.lit(False))


def silver_predicate() -> Column:
    """Vehicle id and event time present; latitude in [-90, 90], longitude in [-180, 180]."""
    return (
        F.col("vehicle_id").isNotNull()
        & F.col("event_time").isNotNull()
        & _in_range("latitude", -90.0, 90.0)
        & _in_range("longitude", -180.0, 180.0)
    )


def clean(bronze: DataFrame) -> DataFrame:
    """Silver: bronze rows passing the four checks, unchanged. No deduplication."""
    return bronze.filter(silver_predicate())


def reject_reason() -> Column:
    """The first silver check a row fails, or null when it passes."""
    return (
        F.when(F.col("vehicle_id").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("event_time").isNull(), F.lit(REJECT_REASONS[1]))
        .when(~_in_range("latitude", -90.0, 90.0), F.lit(REJECT_REASONS[2]))
        .when(~_in_range("longitude", -180.0, 180.0), F.lit(REJECT_REASONS[3]))
    )


def rejects(bronze: DataFrame) -> DataFrame:
    """Bronze rows silver drops, each with the first check it fails, columns unchanged."""
    return bronze.select(reject_reason().alias("reason"), *BRONZE_FIELDS).filter(F.col("reason").isNotNull())


def outcome_counts(bronze: DataFrame) -> DataFrame:
    """Rows kept by silver and rejected per reason; counts sum to the bronze row count."""
    outcome = F.coalesce(reject_reason(), F.lit(KEPT))
    return bronze.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))


def vehicle_stats(silver: DataFrame) -> DataFrame:
    """Gold: per vehicle id, mean of non-null speeds (NaN if any is NaN) and row count."""
    return silver.groupBy("vehicle_id").agg(
        F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("trip_count")
    )


def vehicle_daily_stats(silver: DataFrame) -> DataFrame:
    """Gold by day: per (vehicle id, event date) row count and mean speed."""
    return silver.groupBy("vehicle_id", "event_date").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("speed").alias("avg_speed")
    )


def speed_partials(silver: DataFrame) -> DataFrame:
    """Mergeable gold state per vehicle: row count, speed sum and count of speeds."""
    return silver.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("speed_n"),
    )


def finish_partials(state: DataFrame) -> DataFrame:
    """Gold rows from mergeable state."""
    avg = F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n"))
    return state.select("vehicle_id", avg.alias("avg_speed"), F.col("trip_count").cast("long"))
