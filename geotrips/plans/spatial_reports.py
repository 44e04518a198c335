"""Named spatial reports over a folder of tables (``gps_points``, ``districts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrips.operators import spatial
from geotrips.plans.dashboard_reports import served_points
from geotrips.sources.tables import read_named


# Metres between (lat, lon) columns and a centre: the ellipsoid chord bent onto the mean sphere.
_CHORD_ARC_SQL = """2 * 6371008.8 * asin(least(1.0, sqrt(
    pow(6378137 / sqrt(1 - 0.00669437999014 * pow(sin(radians({lat})), 2)) * cos(radians({lat})) * cos(radians({lon}))
      - 6378137 / sqrt(1 - 0.00669437999014 * pow(sin(radians({clat})), 2)) * cos(radians({clat})) * cos(radians({clon})), 2)
  + pow(6378137 / sqrt(1 - 0.00669437999014 * pow(sin(radians({lat})), 2)) * cos(radians({lat})) * sin(radians({lon}))
      - 6378137 / sqrt(1 - 0.00669437999014 * pow(sin(radians({clat})), 2)) * cos(radians({clat})) * sin(radians({clon})), 2)
  + pow(6378137 / sqrt(1 - 0.00669437999014 * pow(sin(radians({lat})), 2)) * (1 - 0.00669437999014) * sin(radians({lat}))
      - 6378137 / sqrt(1 - 0.00669437999014 * pow(sin(radians({clat})), 2)) * (1 - 0.00669437999014) * sin(radians({clat})), 2)
) / (2 * 6371008.8)))"""

_HAS_COORDINATES_SQL = (
    "latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)"
)


def point_distance(spark: SparkSession, folder: str, lat: float = 21.0, lon: float = 106.6) -> DataFrame:
    """Metres on the WGS 84 ellipsoid from each served point to a centre."""
    return spatial.with_distance(served_points(spark, folder), lat, lon).select("id", "distance_m")


def radius_filter(
    spark: SparkSession, folder: str, lat: float = 21.5, lon: float = 106.3, radius_m: float = 5000.0
) -> DataFrame:
    """Every served point within the radius, no row limit."""
    return spatial.within_radius(served_points(spark, folder), lat, lon, radius_m).select(
        "id", "vehicle_id", "event_time", "latitude", "longitude", "speed"
    )


RADIUS_FILTER_SQL = f"""
SELECT id, vehicle_id, event_time, latitude, longitude, speed FROM gps_points
WHERE {_HAS_COORDINATES_SQL}
  AND {_CHORD_ARC_SQL.format(lat="latitude", lon="longitude", clat="21.5", clon="106.3")} <= 5000"""


def radius_search(
    spark: SparkSession,
    folder: str,
    lat: float = 21.0,
    lon: float = 106.6,
    radius_m: float = 1000.0,
    limit: int = 200,
) -> DataFrame:
    """The dashboard's radius search: newest points within the radius."""
    return spatial.radius_search(served_points(spark, folder), lat, lon, radius_m, limit)


RADIUS_SEARCH_SQL = f"""
SELECT vehicle_id, event_time, latitude, longitude, speed FROM gps_points
WHERE {_HAS_COORDINATES_SQL}
  AND {_CHORD_ARC_SQL.format(lat="latitude", lon="longitude", clat="21.0", clon="106.6")} <= 1000
ORDER BY event_time DESC NULLS FIRST, id ASC LIMIT 200"""


def nearest_points(spark: SparkSession, folder: str, lat: float = 21.0, lon: float = 106.6, k: int = 10) -> DataFrame:
    """The k served points nearest to a centre, with their distances."""
    return spatial.nearest(served_points(spark, folder), lat, lon, k)


def centre_radius_counts(spark: SparkSession, folder: str, radius_m: float = 1000.0) -> DataFrame:
    """Points within the radius of each district's centre, many searches in one pass."""
    centres = spatial.district_centres(read_named(spark, folder, "districts"))
    return spatial.centre_radius_counts(served_points(spark, folder), centres, radius_m)


CENTRE_RADIUS_COUNTS_SQL = f"""
WITH c AS (
  SELECT district_id, district_name,
         list_sum(ring_lat[1:len(ring_lat) - 1]) / (len(ring_lat) - 1) AS c_lat,
         list_sum(ring_lon[1:len(ring_lon) - 1]) / (len(ring_lon) - 1) AS c_lon
  FROM districts
),
p AS (SELECT latitude, longitude FROM gps_points WHERE {_HAS_COORDINATES_SQL}),
hits AS (
  SELECT c.district_id, count(*) AS n FROM c JOIN p
    ON {_CHORD_ARC_SQL.format(lat="p.latitude", lon="p.longitude", clat="c.c_lat", clon="c.c_lon")} <= 1000
  GROUP BY c.district_id
)
SELECT c.district_id, c.district_name, coalesce(hits.n, 0) AS point_count
FROM c LEFT JOIN hits ON hits.district_id = c.district_id"""


def district_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The district polygon containing each served point."""
    return spatial.assign_districts(served_points(spark, folder), read_named(spark, folder, "districts"))


def position_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Density of served points on a 0.01-degree grid."""
    return spatial.grid_counts(served_points(spark, folder))


POSITION_GRID_COUNTS_SQL = """
SELECT CAST(floor(latitude * 100) AS INTEGER) AS cell_lat, CAST(floor(longitude * 100) AS INTEGER) AS cell_lon,
       count(*) AS record_count, avg(CASE WHEN isnan(speed) THEN NULL ELSE speed END) AS avg_speed
FROM gps_points
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY 1, 2"""


def vehicle_track_length(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle, geodesic length of its time-ordered track."""
    return spatial.track_lengths(served_points(spark, folder))
