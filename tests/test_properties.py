"""Laws that hold for any input, checked on generated rows."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from geotrips.functions.messages import decode_messages, encode_messages
from geotrips.operators import dashboard, layers
from geotrips.schemas import BRONZE

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

text = st.one_of(st.none(), st.text(max_size=12))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64))
ints = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)).map(lambda t: t.replace(microsecond=0)),
)
bronze_row = st.tuples(text, times, ints, ints, doubles, doubles, doubles, doubles, doubles, doubles)


def to_bronze_rows(rows):
    return [(*r, dt.datetime(2026, 1, 1), r[1].date() if r[1] else None) for r in rows]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@SETTINGS
@given(st.lists(bronze_row, min_size=1, max_size=20))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(to_bronze_rows(rows), BRONZE)
    back = decode_messages(encode_messages(df)).collect()
    for src, got in zip(rows, back):
        expected = list(src)
        expected[1] = src[1].strftime("%Y-%m-%d %H:%M:%S") if src[1] else None
        assert all(same(a, b) for a, b in zip(got, expected)), (src, got)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(0, 200)), min_size=0, max_size=60), st.integers(1, 40))
def test_histogram_counts_sum_to_present_speeds(spark, speeds, nbins):
    df = spark.createDataFrame([(s,) for s in speeds], "speed double")
    hist = dashboard.speed_histogram(df, nbins=nbins).collect()
    present = [s for s in speeds if s is not None and not math.isnan(s)]
    assert sum(r.record_count for r in hist) == len(present)
    assert all(1 <= r.bin <= nbins for r in hist)


@SETTINGS
@given(st.lists(times, min_size=0, max_size=40))
def test_hourly_counts_sum_to_rows_with_time(spark, ts):
    df = spark.createDataFrame([(t,) for t in ts], "event_time timestamp")
    got = dashboard.hourly_counts(df).collect()
    assert sum(r.record_count for r in got) == sum(t is not None for t in ts)


@SETTINGS
@given(st.lists(bronze_row, min_size=0, max_size=30), st.integers(1, 9))
def test_silver_and_gold_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(to_bronze_rows(rows), BRONZE)
    a = layers.clean(df)
    b = layers.clean(df.repartition(parts))
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert sorted(map(str, layers.clean(a).collect())) == sorted(map(str, a.collect()))
    ga = {r.vehicle_id: r.trip_count for r in layers.vehicle_stats(a).collect()}
    gb = {r.vehicle_id: r.trip_count for r in layers.vehicle_stats(b).collect()}
    assert ga == gb and sum(ga.values()) == a.count()
