"""Named dashboard reports over a folder of tables (``<folder>/gps_points.parquet``).

Each report takes the session and the folder and returns a DataFrame; the
parameters of the dashboard's sidebar are keyword arguments with its defaults.
The SQL constants state the same answers in plain SQL over the table names,
for checking the distributed plans against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrips.functions.geo import make_point
from geotrips.functions.labels import district_label as label_of
from geotrips.operators import approx, daily, dashboard, spatial
from geotrips.operators.filters import apply_filters
from geotrips.plans.serving_table import ServingTable
from geotrips.schemas import POINT
from geotrips.session import use_utc, workspace
from geotrips.sources.csv import write_csv
from geotrips.sources.tables import overwrite_table, read_named, read_table


def served_points(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_named(spark, folder, "gps_points")


def dashboard_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.load_points(served_points(spark, folder))


def filtered_rows(spark: SparkSession, folder: str, vehicle_id=None, speed_min=None, speed_max=None,
                  start_date=None, end_date=None) -> DataFrame:
    return apply_filters(dashboard_rows(spark, folder), vehicle_id, speed_min, speed_max, start_date, end_date)


# Served rows with coordinates, labelled by district, and those passing the default filters.
DASHBOARD_ROWS_SQL = """
base AS (
  SELECT id, vehicle_id, event_time, latitude, longitude, speed,
         CASE WHEN district_name IS NULL OR district_name = '' THEN 'Chưa gán' ELSE district_name END
           AS district_name
  FROM gps_points
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
),
filtered AS (
  SELECT * FROM base WHERE speed IS NOT NULL AND NOT isnan(speed) AND event_time IS NOT NULL
)"""


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored in the serving table, copies included (0 when empty)."""
    return dashboard.row_count(served_points(spark, folder))


SERVING_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM gps_points"


def distinct_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle picker: sorted distinct ids of the dashboard rows."""
    return dashboard.distinct_vehicles(dashboard_rows(spark, folder))


DISTINCT_VEHICLES_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT DISTINCT vehicle_id FROM base WHERE vehicle_id IS NOT NULL ORDER BY vehicle_id"""


def speed_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Default range of the speed filter."""
    return dashboard.speed_bounds(dashboard_rows(spark, folder))


SPEED_BOUNDS_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT coalesce(min(speed), 0.0) AS speed_min, coalesce(max(speed), 100.0) AS speed_max
FROM base WHERE speed IS NOT NULL AND NOT isnan(speed)"""


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Default range of the date filter (UTC dates)."""
    return dashboard.date_bounds(dashboard_rows(spark, folder))


DATE_BOUNDS_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT CAST(timezone('UTC', min(event_time)) AS DATE) AS first_date,
       CAST(timezone('UTC', max(event_time)) AS DATE) AS last_date
FROM base"""


def kpi_summary(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Headline figures of the filtered rows."""
    return dashboard.kpis(filtered_rows(spark, folder, **filters))


KPI_SUMMARY_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT count(*) AS record_count, count(DISTINCT vehicle_id) AS vehicle_count,
       coalesce(avg(speed), 0.0) AS avg_speed, max(event_time) AS latest_time
FROM filtered"""


def speed_histogram(spark: SparkSession, folder: str, nbins: int = 30, **filters) -> DataFrame:
    """Filtered rows per equal-width speed bin."""
    return dashboard.speed_histogram(filtered_rows(spark, folder, **filters), nbins)


SPEED_HISTOGRAM_SQL = f"""WITH {DASHBOARD_ROWS_SQL},
b AS (SELECT min(speed) AS lo0, (max(speed) - min(speed)) / 30 AS w FROM filtered),
binned AS (
  SELECT CASE WHEN b.w > 0
              THEN least(greatest(CAST(floor((f.speed - b.lo0) / b.w) AS BIGINT) + 1, 1), 30)
              ELSE 1 END AS bin, b.lo0, b.w
  FROM filtered f, b
)
SELECT CAST(bin AS INTEGER) AS bin, lo0 + (bin - 1) * w AS lo, lo0 + bin * w AS hi, count(*) AS record_count
FROM binned GROUP BY bin, lo0, w"""


def hourly_counts(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Filtered rows per UTC hour of day."""
    return dashboard.hourly_counts(filtered_rows(spark, folder, **filters))


HOURLY_COUNTS_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour, count(*) AS record_count
FROM filtered GROUP BY 1"""


def hourly_speed_profile(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Filtered rows and mean speed per UTC hour of day."""
    return dashboard.hourly_speed_profile(filtered_rows(spark, folder, **filters))


HOURLY_SPEED_PROFILE_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour, count(*) AS record_count,
       avg(speed) AS avg_speed
FROM filtered GROUP BY 1"""


def latest_records(spark: SparkSession, folder: str, n: int = 100, **filters) -> DataFrame:
    """The data table: newest filtered rows, 20 to 200 of them."""
    if not 20 <= n <= 200:
        raise ValueError(f"n must be from 20 to 200, not {n}")
    return dashboard.latest(filtered_rows(spark, folder, **filters), n)


LATEST_RECORDS_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT vehicle_id, event_time, latitude, longitude, speed FROM filtered
ORDER BY event_time DESC NULLS FIRST, id ASC LIMIT 100"""


def top_vehicles(spark: SparkSession, folder: str, k: int = 10, **filters) -> DataFrame:
    """The ten busiest vehicle ids among the filtered rows."""
    return dashboard.top_vehicles(filtered_rows(spark, folder, **filters), k)


TOP_VEHICLES_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT vehicle_id, count(*) AS record_count FROM filtered WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id ORDER BY record_count DESC, vehicle_id ASC LIMIT 10"""


def vehicle_speed_series(spark: SparkSession, folder: str, vehicle_id: str | None = "HV1742", **filters) -> DataFrame:
    """One vehicle's speed over time, oldest first."""
    return dashboard.speed_series(filtered_rows(spark, folder, **filters), vehicle_id)


VEHICLE_SPEED_SERIES_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT id, event_time, speed FROM filtered WHERE vehicle_id = 'HV1742'
ORDER BY event_time ASC, id ASC"""


def map_points(spark: SparkSession, folder: str, n: int = 2000, **filters) -> DataFrame:
    """The map: newest filtered rows with coordinates."""
    return dashboard.map_points(filtered_rows(spark, folder, **filters), n)


MAP_POINTS_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT vehicle_id, event_time, latitude, longitude, speed FROM filtered
ORDER BY event_time DESC NULLS FIRST, id ASC LIMIT 2000"""


def district_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, vehicles and mean speed per district label."""
    return dashboard.district_activity(dashboard_rows(spark, folder))


DISTRICT_ACTIVITY_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT district_name, count(*) AS record_count, count(DISTINCT vehicle_id) AS vehicle_count,
       avg(CASE WHEN isnan(speed) THEN NULL ELSE speed END) AS avg_speed
FROM base GROUP BY district_name"""


def latest_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's latest known position."""
    return dashboard.latest_positions(served_points(spark, folder))


LATEST_VEHICLE_POSITIONS_SQL = """
SELECT vehicle_id, id, event_time, latitude, longitude, speed FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, id ASC) AS rn
  FROM gps_points
  WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
) WHERE rn = 1"""


def dashboard_points_load(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's base frame, newest first."""
    return dashboard.newest_first(dashboard_rows(spark, folder))


def load_from_serving(spark: SparkSession, target) -> DataFrame:
    """The dashboard's base frame read from a serving table (for example over JDBC), newest first.

    The null checks on the coordinates are pushed into the database query; the
    NaN checks, the label and the ordering run in Spark.
    """
    use_utc(spark)
    return dashboard.newest_first(dashboard.load_points(target.read(spark).drop("geom")))


DASHBOARD_POINTS_LOAD_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT * FROM base ORDER BY event_time DESC NULLS FIRST, id ASC"""


def filtered_csv_export(spark: SparkSession, folder: str, out_path: str | None = None, **filters) -> DataFrame:
    """Every filtered row, newest first, written as a headed CSV folder.

    Without ``out_path`` the folder goes under the shared checkpoint folder.
    """
    rows = dashboard.newest_first(filtered_rows(spark, folder, **filters))
    write_csv(rows, out_path or f"{workspace(spark, 'filtered_csv_export')}/export_csv")
    return rows


FILTERED_CSV_EXPORT_SQL = f"""WITH {DASHBOARD_ROWS_SQL}
SELECT * FROM filtered ORDER BY event_time DESC NULLS FIRST, id ASC"""


def district_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each served row's district label."""
    return served_points(spark, folder).select("id", label_of("district_name").alias("district_label"))


DISTRICT_LABEL_SQL = """
SELECT id, CASE WHEN district_name IS NULL OR district_name = '' THEN 'Chưa gán' ELSE district_name END
  AS district_label
FROM gps_points"""


def point_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Each served row's WGS 84 point, longitude first."""
    return served_points(spark, folder).select("id", make_point("longitude", "latitude").cast(POINT).alias("geom"))


def approx_vehicle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct vehicles in the serving table."""
    return approx.approx_distinct_vehicles(served_points(spark, folder))


def vehicle_speed_outliers(spark: SparkSession, folder: str, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Served points whose speed lies outside their vehicle's 1st-99th percentile band."""
    return approx.speed_outliers(served_points(spark, folder), lower, upper)


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate speed percentiles over all served points."""
    return approx.approx_speed_quantiles(served_points(spark, folder))


def report_from_serving(
    spark: SparkSession,
    target: ServingTable,
    output: str,
    top: int = 10,
    radius: dict | None = None,
    format: str = "parquet",
    **filters,
) -> DataFrame:
    """All panels of the dashboard from the serving database: total, speed, hour, vehicle and radius.

    The filtered rows are read from the database once, with the filters it can apply, and kept
    at ``output``; the panels, the newest records (``latest_records``) and the map's points
    (``map_points``) come from there. The radius search ignores the filters and reads its
    bounding box only. Each panel has a row per item with its rows, distinct vehicles, mean
    speed and latest time.
    """
    use_utc(spark)
    served = dashboard.load_points(target.read(spark).drop("geom"))
    overwrite_table(apply_filters(served, **filters), f"{output}/filtered", format)
    rows = read_table(spark, f"{output}/filtered", format)
    overwrite_table(dashboard.latest(rows), f"{output}/latest_records", format)
    overwrite_table(dashboard.map_points(rows), f"{output}/map_points", format)
    overwrite_table(dashboard.figures_by_panel(rows), f"{output}/figures", format)
    figures = read_table(spark, f"{output}/figures", format)
    by_vehicle = figures.where(F.col("panel") == "vehicle")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("record_count", "vehicle_count", "speed_sum", "speed_n")]
    total = by_vehicle.agg(*sums, F.max("latest_time").alias("latest_time"))
    busiest = by_vehicle.where(F.col("item").isNotNull()).orderBy(F.desc("record_count"), "item").limit(top)
    others = figures.where(F.col("panel").isin("speed", "hour") & F.col("item").isNotNull())
    panels = total.select(F.lit("total").alias("panel"), F.lit("all").alias("item"), "*").union(others).union(busiest)
    near = spatial.radius_search(served, **(radius or {}))
    return dashboard.finish_panel(panels).union(dashboard.set_figures(near, "radius"))


def kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of every day and of the 7 and 28 days up to it, from stored daily summaries."""
    path = workspace(spark, "kpi_trend")
    daily.store_daily_summaries(filtered_rows(spark, folder), path)
    return daily.trend(spark, path)


KPI_TREND_SQL = f"""WITH {DASHBOARD_ROWS_SQL},
dated AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, vehicle_id, speed FROM filtered),
spans AS (SELECT DISTINCT day AS event_date, unnest([1, 7, 28]) AS days FROM dated)
SELECT event_date, days, count(*) AS record_count, count(DISTINCT vehicle_id) AS vehicle_count, avg(speed) AS avg_speed
FROM spans JOIN dated ON day BETWEEN event_date - days + 1 AND event_date GROUP BY event_date, days"""
