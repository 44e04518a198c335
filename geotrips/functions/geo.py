"""Points, geodesic distance on the WGS 84 ellipsoid and planar ring containment.

All of it is built from Spark SQL expressions, so it runs inside the JVM next to the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 ellipsoid: semi-major axis (m), flattening, and spatial reference id.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_SRID = 4326
# Shortest length of one degree of latitude (m), at the equator.
MIN_METRES_PER_DEGREE = 110574.0

# First eccentricity squared of WGS 84.
WGS84_E2 = 0.00669437999014
# Sine squared of half the arc from which two points count as nearly antipodal (about 172 degrees apart).
_NEARLY_ANTIPODAL = 0.995
#: No two points that far apart in arc are closer than this.
LEAST_ANTIPODAL_METRES = 19_000_000.0
_TINY = 1e-300


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_coordinates(lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """Both coordinates present and not NaN."""
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def make_point(lon: str | Column = "longitude", lat: str | Column = "latitude", srid: int = WGS84_SRID) -> Column:
    """A point struct (lon, lat, srid), longitude first; null without both coordinates."""
    lon, lat = _col(lon), _col(lat)
    point = F.struct(lon.alias("lon"), lat.alias("lat"), F.lit(srid).cast("int").alias("srid"))
    return F.when(has_coordinates(lat, lon), point)


def point_bytes(lon: str | Column = "longitude", lat: str | Column = "latitude", srid: int = WGS84_SRID) -> Column:
    """The point in extended well-known binary, little-endian, as spatial databases store it; null without both coordinates."""
    lon, lat = _col(lon), _col(lat)

    def little_endian(value: Column) -> Column:
        bits = F.java_method(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), value).cast("long")
        turned = F.java_method(F.lit("java.lang.Long"), F.lit("reverseBytes"), bits).cast("long")
        return F.lpad(F.hex(turned), 16, "0")

    # Byte order, the type of a point with a reference id, and that id.
    head = "01" + "01000020" + srid.to_bytes(4, "little").hex()
    return F.when(has_coordinates(lat, lon), F.unhex(F.concat(F.lit(head), little_endian(lon), little_endian(lat))))


def earth_centred(lat: str | Column, lon: str | Column) -> tuple[Column, Column, Column]:
    """Cartesian metres from the Earth's centre. The straight line between two points is never longer than the geodesic."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    n = F.lit(WGS84_A) / F.sqrt(1 - WGS84_E2 * F.sin(phi) * F.sin(phi))
    return n * F.cos(phi) * F.cos(lam), n * F.cos(phi) * F.sin(lam), n * (1 - WGS84_E2) * F.sin(phi)


def _sin2(x: Column) -> Column:
    return F.sin(x) * F.sin(x)


def _half_angles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> tuple[Column, Column, Column]:
    """Squared sines of the mean and of half the difference of the reduced latitudes, and of half the arc."""
    beta1, beta2 = (F.atan((1 - WGS84_F) * F.tan(F.radians(lat))) for lat in (lat1, lat2))
    mean, half = _sin2((beta1 + beta2) / 2), _sin2((beta2 - beta1) / 2)
    return mean, half, half + F.cos(beta1) * F.cos(beta2) * _sin2(F.radians(lon2 - lon1) / 2)


def _closed_form(mean: Column, half: Column, s: Column) -> Column:
    """Metres between two points from their half angles.

    Thomas's second-order formula: the arc on the auxiliary sphere, corrected by the first two
    powers of the flattening. It has no iterations and compiles. It is within 2 mm of Vincenty
    up to 600 km and within one part in a million of the distance short of near antipodes.
    """
    arc, sin_arc, cos_arc = 2 * F.asin(F.sqrt(s)), 2 * F.sqrt(s * (1 - s)), 1 - 2 * s
    u = 2 * mean * (1 - half) / F.greatest(1 - s, F.lit(_TINY))
    v = 2 * half * (1 - mean) / F.greatest(s, F.lit(_TINY))
    x, y, t = u + v, u - v, arc / F.greatest(sin_arc, F.lit(_TINY))
    d, e = 4 * t * t, 2 * cos_arc
    first = (t * x - y) / 4
    second = (x * (d * e + (t - (d * e - e) / 2) * x) - y * (2 * d + e * y) + d * x * y) / 64
    return WGS84_A * (arc - WGS84_F * sin_arc * (first - WGS84_F * second))


def _antipodal_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between nearly antipodal points, where no short formula holds.

    The shortest way crosses the circle a quarter turn from the first point, so it is the least
    sum of the two legs over that circle's points: first every ten degrees, then every half
    degree around the best.
    """

    def leg(*ends: Column) -> Column:
        angles = F.struct(*[c.alias(n) for c, n in zip(_half_angles(*ends), "mhs", strict=True)])
        return _let(angles, lambda k: _closed_form(k["m"], k["h"], k["s"]))

    def legs(degrees: Column) -> Column:
        turn, phi = F.radians(degrees), F.radians(lat1)
        lat = F.degrees(F.asin(F.cos(phi) * F.cos(turn)))
        lon = lon1 + F.degrees(F.atan2(F.sin(turn), -F.sin(phi) * F.cos(turn)))
        return _let(
            F.struct(lat.alias("lat"), lon.alias("lon")),
            lambda m: leg(lat1, lon1, m["lat"], m["lon"]) + leg(m["lat"], m["lon"], lat2, lon2),
        )

    def least(steps: Column, degrees) -> Column:
        return F.array_min(F.transform(steps, lambda i: F.struct(legs(degrees(i)).alias("metres"), degrees(i).alias("degrees"))))

    coarse = least(F.sequence(F.lit(0), F.lit(35)), lambda i: i * 10.0)
    return _let(coarse["degrees"], lambda best: least(F.sequence(F.lit(-20), F.lit(20)), lambda i: best + i * 0.5)["metres"])


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``."""
    return F.transform(F.array(value), body)[0]


def geodesic_distance(
    lat1: str | Column, lon1: str | Column, lat2: str | Column | float, lon2: str | Column | float
) -> Column:
    """Metres between two points on the WGS 84 ellipsoid; null when a coordinate is null or not finite.

    The closed form stands outside any condition, so that generated code computes its shared
    parts once.
    """
    near_only, far, ends = _near_distance(lat1, lon1, lat2, lon2)
    return F.nanvl(F.coalesce(near_only, F.when(far, _antipodal_distance(*ends))), F.lit(None).cast("double"))


def _near_distance(*ends: str | Column | float) -> tuple[Column, Column, list[Column]]:
    """The closed form, null for nearly antipodal points; whether the points are such; and the ends as columns."""
    ends = [F.lit(float(c)) if isinstance(c, (int, float)) else _col(c) for c in ends]
    mean, half, s = _half_angles(*ends)
    far = ~F.isnan(s) & (s > _NEARLY_ANTIPODAL)
    return _closed_form(mean, half, s) + F.when(far, F.lit(None).cast("double")).otherwise(F.lit(0.0)), far, ends


def within_distance(
    lat1: str | Column, lon1: str | Column, lat2: str | Column | float, lon2: str | Column | float, radius_m: float
) -> Column:
    """Distance on the WGS 84 ellipsoid at most ``radius_m``; false or null otherwise.

    Nearly antipodal points lie outside any radius below ``LEAST_ANTIPODAL_METRES``, so their
    distance is only worked out for larger ones.
    """
    if radius_m < LEAST_ANTIPODAL_METRES:
        return F.nanvl(_near_distance(lat1, lon1, lat2, lon2)[0], F.lit(None).cast("double")) <= F.lit(float(radius_m))
    return geodesic_distance(lat1, lon1, lat2, lon2) <= F.lit(float(radius_m))


def bounding_box(lat: float, lon: float, radius_m: float) -> tuple[float, float, float | None, float | None]:
    """Degree bounds that contain every point within ``radius_m`` of a centre.

    Returns (lat_lo, lat_hi, lon_lo, lon_hi); the longitude bounds are None when
    the box reaches a pole or crosses the antimeridian.
    """
    d_lat = 1.01 * radius_m / MIN_METRES_PER_DEGREE
    lat_lo, lat_hi = lat - d_lat, lat + d_lat
    edge = abs(lat) + d_lat
    if edge >= 89.0:
        return lat_lo, lat_hi, None, None
    d_lon = d_lat / math.cos(math.radians(edge))
    lon_lo, lon_hi = lon - d_lon, lon + d_lon
    if lon_lo < -180.0 or lon_hi > 180.0:
        return lat_lo, lat_hi, None, None
    return lat_lo, lat_hi, lon_lo, lon_hi


def within_box(lat_c: str | Column, lon_c: str | Column, box: tuple) -> Column:
    """Plain range predicates on the coordinate columns (pushed down to the scan)."""
    lat_c, lon_c = _col(lat_c), _col(lon_c)
    lat_lo, lat_hi, lon_lo, lon_hi = box
    pred = (lat_c >= lat_lo) & (lat_c <= lat_hi)
    if lon_lo is not None:
        pred = pred & (lon_c >= lon_lo) & (lon_c <= lon_hi)
    return pred


def ring_contains(
    ring_lon: str | Column, ring_lat: str | Column, lon: str | Column, lat: str | Column, eps: float = 1e-12
) -> Column:
    """True when (lon, lat) lies inside or on a closed ring, edges straight in degree space."""
    ring_lon, ring_lat, px, py = _col(ring_lon), _col(ring_lat), _col(lon), _col(lat)
    start = F.struct(F.lit(False).alias("inside"), F.lit(False).alias("edge"))

    def step(acc: Column, i: Column) -> Column:
        x1, y1 = ring_lon[i], ring_lat[i]
        x2, y2 = ring_lon[i + 1], ring_lat[i + 1]
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        on_edge = (
            (F.abs(cross) <= eps)
            & (px >= F.least(x1, x2) - eps)
            & (px <= F.greatest(x1, x2) + eps)
            & (py >= F.least(y1, y2) - eps)
            & (py <= F.greatest(y1, y2) + eps)
        )
        crosses = ((y1 > py) != (y2 > py)) & (px < (x2 - x1) * (py - y1) / F.nullif(y2 - y1, F.lit(0.0)) + x1)
        return F.struct(
            (acc["inside"] != F.coalesce(crosses, F.lit(False))).alias("inside"),
            (acc["edge"] | on_edge).alias("edge"),
        )

    result = F.aggregate(F.sequence(F.lit(0), F.size(ring_lon) - 2), start, step)
    return result["inside"] | result["edge"]
