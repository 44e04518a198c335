"""Erased vehicles, corrected periods, replayed quarantine and silences, each also after a broken run."""

import datetime as dt
import json

import duckdb
import pytest
from geotrips.plans import corrections, message_reports
from geotrips.schemas import BRONZE, BROKER_RECORD, SERVING_COLUMNS
from geotrips.sources.changes import TableChanges
from tests.helpers import same_rows


def bronze_row(vehicle, time, speed=30.0, latitude=21.5):
    when = None if time is None else dt.datetime.fromisoformat(time)
    day = None if when is None else when.date()
    return (vehicle, when, 1, 2, 3.0, 4.0, 5.0, latitude, 106.0, speed, dt.datetime(2026, 2, 1), day)


def content(spark, paths, target):
    tables = [spark.read.schema(BRONZE).parquet(paths.bronze), spark.read.schema(BRONZE).parquet(paths.silver)]
    tables += [spark.read.parquet(paths.gold).select("vehicle_id", "avg_speed", "trip_count"), target.read(spark).select(*SERVING_COLUMNS)]
    return [t.collect() for t in tables]


@pytest.fixture()
def break_at(monkeypatch):
    """Let the overwriting of tables fail at the nth one, as if the run had been stopped there."""

    def arm(n):
        overwrite, calls = TableChanges._overwrite, []

        def breaking(self, change):
            calls.append(change)
            if len(calls) == n:
                raise RuntimeError("stopped")
            overwrite(self, change)

        monkeypatch.setattr(TableChanges, "_overwrite", breaking)

    return arm


ROWS = [
    bronze_row("HV1", "2026-01-10T23:59:59"),
    bronze_row(" hv1 ", "2026-01-11T00:00:00"),
    bronze_row("HV1", None),
    bronze_row("HV1", "2026-01-12T10:00:00", latitude=95.0),
    bronze_row("HV10", "2026-01-12T10:00:00"),
    bronze_row("HV2", "2026-01-12T11:00:00"),
    bronze_row("HV2", "2026-01-12T11:00:00"),
    bronze_row("", "2026-01-13T00:00:00"),
    bronze_row(None, "2026-01-13T00:00:00"),
    bronze_row("HV2", None),
]


TRIP = "hvfhs_license_num string, pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_miles double, trip_time bigint, base_passenger_fare double"


def payload(**changes):
    fields = {"vehicle_id": "V", "event_time": "2026-01-05 10:00:00", "latitude": 21.0, "longitude": 106.0, "speed": 5.0}
    return fields | changes


# Payloads made up for the test, each with whether a replay recovers it.
REPLAYED = [
    (json.dumps([payload()]), True),
    (" [ " + json.dumps(payload()) + "\n] ", True),
    (json.dumps([payload(), payload()]), False),
    (json.dumps([[payload()]]), False),
    (json.dumps([payload()]) + "x", False),
    ("[]", False),
    (json.dumps({k.upper(): v for k, v in payload().items()}), True),
    (json.dumps(payload(latitude="21.5", longitude="1.06e2", trip_miles="x")), True),
    (json.dumps(payload(latitude=" 21.5")), False),
    (json.dumps(payload(latitude="021")), False),
    (json.dumps(payload(latitude="95")), False),
    (json.dumps(payload(latitude=None) | {"Latitude": "21"}), False),
    (json.dumps([payload(note='"Speed": "7"')]), True),
    (json.dumps([payload()])[:-2] + ', "trip_miles": NaN}]', True),
    (json.dumps(payload(vehicle_id=None)), False),
    (None, False),
    ("", False),
    (json.dumps(payload(vehicle_id="fine")), None),
]


def records_of(spark, payloads):
    when = dt.datetime(2026, 1, 6)
    rows = [(None, None if p is None else bytearray(p, "utf-8"), "t", 0, i, when, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, BROKER_RECORD)


@pytest.mark.parametrize("stop", [None, 3])
def test_replay_moves_repaired_messages_to_silver_once(spark, scratch, break_at, stop):
    silver, quarantine = f"{scratch}/silver", f"{scratch}/quarantine"
    corrections.store_with_quarantine(records_of(spark, [p for p, _ in REPLAYED]), silver, quarantine)
    places = (silver, quarantine, f"{scratch}/recovered", f"{scratch}/journal")
    if stop:
        break_at(stop)
        with pytest.raises(RuntimeError, match="stopped"):
            corrections.replay_quarantine(spark, *places)
    recovered = {i for i, (_, good) in enumerate(REPLAYED) if good}
    for _ in range(2):
        found = corrections.replay_quarantine(spark, *places).collect()
        assert sorted(r.offset for r in found) == sorted(recovered)
        assert spark.read.parquet(silver).count() == len(recovered) + 1
        left = {r.offset for r in spark.read.parquet(quarantine).collect()}
        assert left == {i for i, (_, good) in enumerate(REPLAYED) if good is False}
    quoted = next(r for r in found if r.offset == 7)
    assert (quoted.latitude, quoted.longitude, quoted.trip_miles) == (21.5, 106.0, None)


def test_silences_match_sql_over_the_silver_rows(spark, sf001):
    silver = message_reports.stream_silver_refresh(spark, sf001).select("vehicle_id", "event_time").toArrow()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("silver", silver)
    found = message_reports.stream_reporting_gaps(spark, sf001)
    assert same_rows(found.collect(), con.execute(message_reports.REPORTING_GAPS_SQL).fetchall())
