"""Spatial reports against brute-force Python over every point."""

import math

import pytest

from geotrips.functions import geo
from geotrips.plans import spatial_reports as sp
from geotrips.sources.tables import read_named

A, F_ = 6378137.0, 1 / 298.257223563
B = (1 - F_) * A
TOL = 0.05


def vincenty(lat1, lon1, lat2, lon2):
    """Textbook Vincenty inverse formula, for checking."""
    u1 = math.atan((1 - F_) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - F_) * math.tan(math.radians(lat2)))
    big_l = math.radians(lon2 - lon1)
    lam = big_l
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(math.cos(u2) * sl, math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * cl)
        if ss == 0:
            return 0.0
        cs = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * cl
        sigma = math.atan2(ss, cs)
        sa = math.cos(u1) * math.cos(u2) * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * math.sin(u1) * math.sin(u2) / c2a if c2a else 0.0
        c = F_ / 16 * c2a * (4 + F_ * (4 - 3 * c2a))
        prev, lam = lam, big_l + (1 - c) * F_ * sa * (sigma + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-13:
            break
    u2s = c2a * (A * A - B * B) / (B * B)
    aa = 1 + u2s / 16384 * (4096 + u2s * (-768 + u2s * (320 - 175 * u2s)))
    bb = u2s / 1024 * (256 + u2s * (-128 + u2s * (74 - 47 * u2s)))
    ds = bb * ss * (c2m + bb / 4 * (cs * (-1 + 2 * c2m * c2m) - bb / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return B * aa * (sigma - ds)


def has_xy(r):
    return r.latitude is not None and r.longitude is not None and not math.isnan(r.latitude) and not math.isnan(r.longitude)


@pytest.fixture(scope="module")
def points(spark, sf001):
    return read_named(spark, sf001, "gps_points").collect()


def test_distance_cases(spark):
    cases = [
        (21, 106.6, 21.009, 106.6, 996.454),
        (21, 106.6, 21, 106.60962, 1000.195),
        (0, 179.999, 0, -179.999, 222.639),
        (89.999, 0, 89.999, 180, 223.388),
        (0, 0, 0, 1, 111319.491),
        (0, 0, 0.5, 179.5, 19936288.579),
        (0, 0, 0.5, 179.7, 19944127.421),
        (-30, 0, 29.9, 179.8, 19989832.828),
        (0, 0, 1, 0, 110574.389),
        (10, 20, 40, 70, vincenty(10, 20, 40, 70)),
        (-33.9, 151.2, 51.5, -0.1, vincenty(-33.9, 151.2, 51.5, -0.1)),
    ]
    df = spark.createDataFrame([tuple(float(x) for x in c) for c in cases], "a double, b double, c double, d double, e double")
    for r in df.select("e", geo.geodesic_distance("a", "b", "c", "d").alias("m")).collect():
        assert abs(r.m - r.e) <= TOL + 1e-6 * r.e, r


def test_point_distance_every_row(spark, sf001, points):
    got = {r.id: r.distance_m for r in sp.point_distance(spark, sf001).collect()}
    for p in points:
        if has_xy(p):
            exp = vincenty(p.latitude, p.longitude, 21.0, 106.6)
            assert abs(got[p.id] - exp) <= TOL + 1e-6 * exp
        else:
            assert got[p.id] is None


@pytest.mark.parametrize("radius", [5000.0, 25000.0])
def test_radius_filter_brute_force(spark, sf001, points, radius):
    got = {r.id for r in sp.radius_filter(spark, sf001, radius_m=radius).collect()}
    for p in points:
        if not has_xy(p):
            assert p.id not in got
            continue
        d = vincenty(p.latitude, p.longitude, 21.5, 106.3)
        if d <= radius - TOL:
            assert p.id in got
        elif d > radius + TOL:
            assert p.id not in got


def test_radius_search_newest_first(spark, sf001, points):
    got = sp.radius_search(spark, sf001, lat=21.5, lon=106.3, radius_m=25000.0).collect()
    inside = [p for p in points if has_xy(p) and vincenty(p.latitude, p.longitude, 21.5, 106.3) <= 25000.0]
    inside.sort(key=lambda p: (p.event_time is not None, -(p.event_time.timestamp() if p.event_time else 0), p.id))
    assert len(got) == min(200, len(inside))
    assert [r.vehicle_id for r in got] == [p.vehicle_id for p in inside[: len(got)]]


def test_nearest_points(spark, sf001, points):
    got = sp.nearest_points(spark, sf001).collect()
    ranked = sorted(
        ((vincenty(p.latitude, p.longitude, 21.0, 106.6), p.id) for p in points if has_xy(p))
    )[:10]
    assert [r.rank for r in got] == list(range(1, 11))
    assert [r.id for r in got] == [i for _, i in ranked]


def test_centre_radius_counts(spark, sf001, points):
    districts = read_named(spark, sf001, "districts").collect()
    got = {r.district_id: r.point_count for r in sp.centre_radius_counts(spark, sf001).collect()}
    assert set(got) == {d.district_id for d in districts}
    for d in districts:
        clat = sum(d.ring_lat[:-1]) / (len(d.ring_lat) - 1)
        clon = sum(d.ring_lon[:-1]) / (len(d.ring_lon) - 1)
        dists = [vincenty(p.latitude, p.longitude, clat, clon) for p in points if has_xy(p)]
        lo = sum(x <= 1000 - TOL for x in dists)
        hi = sum(x <= 1000 + TOL for x in dists)
        assert lo <= got[d.district_id] <= hi


def contains(ring_lon, ring_lat, x, y, eps=1e-12):
    inside = False
    for i in range(len(ring_lon) - 1):
        x1, y1, x2, y2 = ring_lon[i], ring_lat[i], ring_lon[i + 1], ring_lat[i + 1]
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if abs(cross) <= eps and min(x1, x2) - eps <= x <= max(x1, x2) + eps and min(y1, y2) - eps <= y <= max(y1, y2) + eps:
            return True
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_district_assignment(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    districts = sorted(read_named(spark, folder, "districts").collect(), key=lambda d: d.district_id)
    got = {r.id: (r.district_id, r.district_name) for r in sp.district_assignment(spark, folder).collect()}
    pts = read_named(spark, folder, "gps_points").collect()
    assert len(got) == len(pts)
    for p in pts:
        exp = (None, None)
        if has_xy(p):
            for d in districts:
                if contains(d.ring_lon, d.ring_lat, p.longitude, p.latitude):
                    exp = (d.district_id, d.district_name)
                    break
        assert got[p.id] == exp, p


def test_track_lengths(spark, sf001, points):
    tracks = {}
    for p in points:
        if p.vehicle_id is not None and p.event_time is not None and has_xy(p):
            tracks.setdefault(p.vehicle_id, []).append(p)
    got = {r.vehicle_id: r for r in sp.vehicle_track_length(spark, sf001).collect()}
    assert set(got) == set(tracks)
    for v, ps in tracks.items():
        ps.sort(key=lambda p: (p.event_time, p.id))
        length = sum(vincenty(a.latitude, a.longitude, b.latitude, b.longitude) for a, b in zip(ps, ps[1:]))
        r = got[v]
        assert r.point_count == len(ps)
        assert abs(r.track_m - length) <= TOL * len(ps) + 1e-6 * length
        assert r.first_time == ps[0].event_time and r.last_time == ps[-1].event_time


def test_bounding_box_changes_nothing(spark, sf001):
    from pyspark.sql import functions as F

    pts = read_named(spark, sf001, "gps_points")
    for lat, lon, r in [(21.5, 106.3, 5000.0), (21.0, 106.6, 1000.0), (21.9, 105.9, 60000.0)]:
        boxed = {x.id for x in sp.radius_filter(spark, sf001, lat=lat, lon=lon, radius_m=r).collect()}
        plain = {
            x.id
            for x in pts.filter(geo.has_coordinates())
            .filter(geo.geodesic_distance("latitude", "longitude", lat, lon) <= F.lit(r))
            .collect()
        }
        assert boxed == plain
