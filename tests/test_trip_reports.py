import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geotrips.operators import trips
from geotrips.operators.slices import trip_positions
from geotrips.plans import trip_reports as reports
from tests.helpers import same_rows

MIDNIGHT = dt.time()


def brute_fleet(rows):
    """Peak, first moment and hours by looking at every start within each day."""
    parts = {}
    for licence, start, end in rows:
        if licence is None or start is None or end is None or end <= start:
            continue
        day = start.date()
        while dt.datetime.combine(day, MIDNIGHT) < end:
            midnight = dt.datetime.combine(day, MIDNIGHT)
            day += dt.timedelta(1)
            parts.setdefault((licence, midnight.date()), []).append((max(start, midnight), min(end, dt.datetime.combine(day, MIDNIGHT))))
    out = []
    for key, spans in parts.items():
        peak, first = max((sum(a <= t < b for a, b in spans), -t.timestamp()) for t, _ in spans)
        at = next(t for t, _ in spans if -t.timestamp() == first)
        out.append((*key, peak, at, sum((b - a).total_seconds() for a, b in spans) / 3600))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_fleet_demand_equals_a_count_at_every_start(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = reports.trip_records(spark, folder).select("hvfhs_license_num", "pickup_datetime", "dropoff_datetime").collect()
    assert same_rows(reports.operator_fleet_demand(spark, folder).collect(), brute_fleet(map(tuple, rows)))


def test_fleet_demand_across_midnight(spark):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    rows = [("a", at(1, 22), at(3, 0)), ("a", at(1, 23), at(2, 1)), ("a", at(2, 1), at(2, 2)), ("a", at(2, 5), at(2, 5)), (None, at(1, 1), at(1, 2))]
    df = spark.createDataFrame(rows, "hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = sorted(map(tuple, trips.fleet_demand(df).collect()))
    assert got == [("a", dt.date(2026, 1, 1), 2, at(1, 23), 3.0), ("a", dt.date(2026, 1, 2), 2, at(2, 0), 26.0)]


def test_forecast_is_as_good_as_the_better_mean_and_ignores_later_trips(spark, data_root):
    folder, start = f"{data_root}/sf0.1", dt.datetime(2026, 1, 25)
    rows = reports.zone_demand_forecast(spark, folder).collect()
    assert len(rows) == 265 * 24 * 7 and all(r.forecast >= 0 for r in rows)
    records = reports.trip_records(spark, folder)
    seen = records.where((F.col("pickup_datetime") < start) & (F.col("pickup_datetime") >= start - dt.timedelta(24))).select("PULocationID", F.hour("pickup_datetime").alias("h"))
    by_hour = Counter((r.PULocationID, r.h) for r in seen.collect())
    by_zone = Counter()
    for (zone, _), n in by_hour.items():
        by_zone[zone] += n
    error = lambda guess: sum((guess(r) - r.trip_count) ** 2 for r in rows)
    best = min(error(lambda r: by_zone[r.location_id] / 24 / 24), error(lambda r: by_hour[r.location_id, r.pickup_hour.hour] / 24))
    assert error(lambda r: r.forecast) <= 1.01 * best
    zones = spark.read.parquet(f"{folder}/zones.parquet")
    before = trips.demand_forecast(records.where(F.col("pickup_datetime") < start), zones, start)
    assert {(r.location_id, r.pickup_hour): r.forecast for r in before.collect()} == {(r.location_id, r.pickup_hour): r.forecast for r in rows}


def test_a_sample_reads_only_the_first_files(spark, scratch):
    for part in range(6):
        spark.range(part * 10, part * 10 + 10).coalesce(1).write.parquet(f"{scratch}/trips/part={part}")
    spark.range(0).write.parquet(f"{scratch}/trips/part=6")
    table = spark.read.parquet(f"{scratch}/trips")
    assert [f.split("part=")[1][0] for f in trips.first_files(table, 25)] == ["0", "1", "2"]
    assert trips.first_files(table, 0) == []
    assert len(trips.first_files(table, 1000)) == 6
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sample = trips.head_in_stored_order(table, 25)
        plan = sample._jdf.queryExecution().executedPlan()
        assert [r.id for r in sample.collect()] == list(range(25))
        assert plan.collectLeaves().head().metrics().get("numFiles").get().value() == 3
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
