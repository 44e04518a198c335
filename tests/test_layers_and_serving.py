"""Silver, gold, ids, serving repairs and sketches: edge cases and laws on small made-up rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from geotrips.functions.labels import UNASSIGNED, district_label
from geotrips.operators import approx, dashboard, layers
from geotrips.operators.ids import assign_ids
from geotrips.plans import dashboard_reports as dash
from geotrips.plans import jobs
from geotrips.schemas import BRONZE
from geotrips.sources.tables import read_named

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def bronze_rows(spark, rows):
    full = []
    for r in rows:
        vid, t, lat, lon, speed = r
        full.append((vid, t, 1, 2, 1.0, 60.0, -3.0, lat, lon, speed, T0, t.date() if t else None))
    return spark.createDataFrame(full, BRONZE)


def test_silver_checks_and_reasons(spark):
    nan = float("nan")
    # Made-up rows with deliberately broken ids, times and coordinates.
    df = bronze_rows(
        spark,
        [
            ("a", T0, 90.0, 180.0, None),
            ("b", T0, -90.0, -180.0, 1.0),
            ("", T0, 0.0, 0.0, 1.0),
            (None, T0, 0.0, 0.0, 1.0),
            ("c", None, 0.0, 0.0, 1.0),
            ("d", T0, 90.0001, 0.0, 1.0),
            ("e", T0, nan, 0.0, 1.0),
            ("f", T0, None, 0.0, 1.0),
            ("g", T0, 0.0, -181.0, 1.0),
            ("h", T0, 0.0, nan, 1.0),
        ],
    )
    kept = [r.vehicle_id for r in layers.clean(df).collect()]
    assert kept == ["a", "b", ""]
    reasons = {r.vehicle_id: r.reason for r in layers.rejects(df).collect()}
    assert reasons == {
        None: "missing_vehicle_id",
        "c": "missing_event_time",
        "d": "latitude_out_of_range",
        "e": "latitude_out_of_range",
        "f": "latitude_out_of_range",
        "g": "longitude_out_of_range",
        "h": "longitude_out_of_range",
    }
    counts = {r.outcome: r.row_count for r in layers.outcome_counts(df).collect()}
    assert sum(counts.values()) == df.count() and counts["kept"] == 3


def test_gold_average_skips_nulls_and_spreads_nan(spark):
    # Made-up rows: null and NaN speeds.
    df = bronze_rows(
        spark,
        [("v", T0, 0.0, 0.0, 10.0), ("v", T0, 0.0, 0.0, 20.0), ("v", T0, 0.0, 0.0, None),
         ("w", T0, 0.0, 0.0, None), ("x", T0, 0.0, 0.0, float("nan")), ("x", T0, 0.0, 0.0, 1.0)],
    )
    gold = {r.vehicle_id: (r.avg_speed, r.trip_count) for r in layers.vehicle_stats(df).collect()}
    assert gold["v"] == (15.0, 3)
    assert gold["w"] == (None, 1)
    assert math.isnan(gold["x"][0]) and gold["x"][1] == 2


def test_gold_is_independent_of_partitioning(spark, sf001):
    silver = layers.clean(read_named(spark, sf001, "bronze_events"))
    a = {r.vehicle_id: (round(r.avg_speed, 9) if r.avg_speed is not None else None, r.trip_count)
         for r in layers.vehicle_stats(silver).collect()}
    b = {r.vehicle_id: (round(r.avg_speed, 9) if r.avg_speed is not None else None, r.trip_count)
         for r in layers.vehicle_stats(silver.repartition(13)).collect()}
    assert a == b and sum(v[1] for v in a.values()) == silver.count()


def test_ids_are_dense_and_continue(spark, sf001):
    silver = layers.clean(read_named(spark, sf001, "bronze_events")).repartition(7)
    n = silver.count()
    first = assign_ids(silver, start=1)
    ids = sorted(r.id for r in first.select("id").collect())
    assert ids == list(range(1, n + 1))
    second = sorted(r.id for r in assign_ids(silver, start=n + 1).select("id").collect())
    assert second == list(range(n + 1, 2 * n + 1))


def test_ids_on_empty_input(spark):
    empty = spark.createDataFrame([], "x int")
    assert assign_ids(empty, start=5).count() == 0


def test_district_labels(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("Quận 1",)], "district_name string")
    got = [r.l for r in df.select(district_label().alias("l")).collect()]
    assert got == [UNASSIGNED, UNASSIGNED, " ", "Quận 1"]


def test_empty_input_kpis_and_bounds(spark):
    empty = spark.createDataFrame([], "id long, vehicle_id string, event_time timestamp, speed double")
    assert tuple(dashboard.kpis(empty).first()) == (0, 0, 0.0, None)
    assert tuple(dashboard.speed_bounds(empty).first()) == (0.0, 100.0)
    assert dashboard.speed_histogram(empty).count() == 0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 1.0, 2.0, 3.0]], "speed double")
    got = {r.bin: r.record_count for r in dashboard.speed_histogram(df, nbins=3).collect()}
    assert got == {1: 1, 2: 1, 3: 2}
    same = spark.createDataFrame([(5.0,), (5.0,)], "speed double")
    r = dashboard.speed_histogram(same).collect()
    assert [(x.bin, x.lo, x.hi, x.record_count) for x in r] == [(1, 5.0, 5.0, 2)]


def test_approx_vehicle_count(spark, sf001):
    exact = read_named(spark, sf001, "gps_points").filter(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct().count()
    est = dash.approx_vehicle_count(spark, sf001).first().vehicle_count
    assert abs(est - exact) <= 0.05 * exact
    small = spark.createDataFrame([(f"HV{i}",) for i in range(100)] + [("",), (None,)], "vehicle_id string")
    assert approx.approx_distinct_vehicles(small).first().vehicle_count == 101


def test_approx_quantiles_rank_error(spark, sf001):
    speeds = sorted(
        r.speed for r in read_named(spark, sf001, "gps_points").collect() if r.speed is not None and not math.isnan(r.speed)
    )
    n = len(speeds)
    got = dash.approx_speed_quantiles(spark, sf001).collect()
    assert [r.p for r in got] == approx.QUANTILE_PROBABILITIES
    for r in got:
        assert r.speed in speeds
        lo = speeds.index(r.speed) + 1
        hi = n - speeds[::-1].index(r.speed)
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n
    speeds_seen = [r.speed for r in got]
    assert speeds_seen == sorted(speeds_seen)


def test_heavy_hitters(spark):
    rows = [("big",)] * 74 + [("small",)] * 26 + [(f"t{i}",) for i in range(900)]
    df = spark.createDataFrame(rows, "vehicle_id string")
    got = {r.vehicle_id: r.est_count for r in approx.heavy_hitters(df, 0.01).collect()}
    assert got == {"big": 74, "small": 26}


def test_latest_positions_tie_break(spark):
    # Made-up rows: two positions at the same time, one older.
    rows = [(3, "v", T0, 1.0, 2.0, 5.0), (2, "v", T0, 3.0, 4.0, 6.0), (1, "v", T0 - dt.timedelta(hours=1), 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id long, vehicle_id string, event_time timestamp, latitude double, longitude double, speed double")
    r = dashboard.latest_positions(df).first()
    assert (r.id, r.latitude) == (2, 3.0)


def test_incremental_gold_equals_full_rebuild(spark, odd, scratch):
    bronze = read_named(spark, odd, "bronze_events")
    cut = bronze.agg(F.percentile_approx("ingestion_time", 0.5)).first()[0]
    state = f"{scratch}/gold_state"
    jobs.incremental_gold(spark, bronze.filter(F.col("ingestion_time") <= F.lit(cut)), state)
    inc = jobs.incremental_gold(spark, bronze, state)
    again = jobs.incremental_gold(spark, bronze, state)
    full = layers.vehicle_stats(layers.clean(bronze))

    def as_map(df):
        return {
            r.vehicle_id: (None if r.avg_speed is None else ("nan" if math.isnan(r.avg_speed) else round(r.avg_speed, 6)), r.trip_count)
            for r in df.collect()
        }

    assert as_map(inc) == as_map(full)
    assert as_map(again) == as_map(full)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_heavy_hitters_bounds_on_messages(spark, data_root, folder_name):
    from geotrips.streaming.ingest import to_bronze

    silver = layers.clean(to_bronze(read_named(spark, f"{data_root}/{folder_name}", "gps_messages")))
    exact = {r.vehicle_id: r["count"] for r in silver.groupBy("vehicle_id").count().collect()}
    n = sum(exact.values())
    got = {r.vehicle_id: r.est_count for r in approx.heavy_hitters(silver.repartition(7), 0.01).collect()}
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
        if c < 0.009 * n:
            assert v not in got
    for v, est in got.items():
        assert abs(est - exact[v]) <= 0.001 * n


def test_heavy_hitters_with_a_third_of_rows_on_one_key(spark):
    # Made-up rows: one id holds a third of 30,000 rows, the rest are spread thin.
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("v"), (F.col("id") % 5000).cast("string"))).alias("vehicle_id")
    ).repartition(16)
    got = {r.vehicle_id: r.est_count for r in approx.heavy_hitters(df, 0.01).collect()}
    assert got == {"hot": 10000}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_speed_outliers_against_python(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = dash.vehicle_speed_outliers(spark, folder).collect()
    speeds = {}
    for r in read_named(spark, folder, "gps_points").collect():
        if r.vehicle_id is not None and r.speed is not None and not math.isnan(r.speed):
            speeds.setdefault(r.vehicle_id, []).append((r.id, r.speed))
    bands = {r.vehicle_id: (r.band_lo, r.band_hi, r.vehicle_rows) for r in got}
    for v, (lo, hi, n) in bands.items():
        values = sorted(s for _, s in speeds[v])
        assert n == len(values) and lo in values and hi in values
        for edge, p in ((lo, 0.01), (hi, 0.99)):
            first = values.index(edge) + 1
            last = n - values[::-1].index(edge)
            assert first - 1 <= p * n <= last + 1
    got_ids = {r.id for r in got}
    for v, (lo, hi, _) in bands.items():
        assert {i for i, s in speeds[v] if s < lo or s > hi} == {r.id for r in got if r.vehicle_id == v}
    assert all(r.speed < r.band_lo or r.speed > r.band_hi for r in got) and len(got_ids) == len(got)


def test_speed_outliers_band_on_a_hot_vehicle(spark):
    # Made-up rows: one vehicle with speeds 1..1000 spread over many partitions.
    df = spark.range(1, 1001).select(
        F.col("id"), F.lit("hot").alias("vehicle_id"), F.lit(None).cast("timestamp").alias("event_time"),
        F.col("id").cast("double").alias("speed"),
    ).repartition(16)
    got = approx.speed_outliers(df).collect()
    assert sorted(r.speed for r in got) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 991.0, 992.0, 993.0, 994.0, 995.0, 996.0, 997.0, 998.0, 999.0, 1000.0]


def test_chain_without_a_valid_row_gives_empty_layers(spark, odd, scratch):
    bronze = read_named(spark, odd, "bronze_events")
    bronze.filter("vehicle_id is null").write.parquet(f"{scratch}/bronze")
    silver = jobs.refresh_silver(spark, f"{scratch}/bronze", f"{scratch}/silver")
    assert silver.count() == 0
    assert dict(silver.dtypes) == dict(bronze.dtypes)
    assert jobs.refresh_gold(spark, f"{scratch}/silver", f"{scratch}/gold").count() == 0
