"""Readers and writers round-trip the rows they are given."""

import math

from pyspark.sql import functions as F
from geotrips.plans import trip_reports as trip
from geotrips.sources.csv import read_csv, write_csv
from geotrips.sources.tables import read_named, table_path


def norm(r):
    return tuple(None if isinstance(x, float) and math.isnan(x) else x for x in r)


def test_csv_round_trip_keeps_rows_spaces_and_empty_text(spark, odd, scratch):
    trips = read_named(spark, odd, "trip_records")
    extra = spark.createDataFrame(
        # Made-up licences with a quote, a comma, an empty string and a single space.
        [('say "hi", ok',), ("",), (" ",)], "hvfhs_license_num string"
    )
    for c in trips.columns[1:]:
        extra = extra.withColumn(c, F.lit(None).cast(trips.schema[c].dataType))
    rows = trips.unionByName(extra)
    write_csv(rows, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", trips.schema)
    assert sorted(map(norm, back.collect()), key=str) == sorted(map(norm, rows.collect()), key=str)
    header = open(next(p for p in __import__("glob").glob(f"{scratch}/csv/part-*.csv")), encoding="utf-8").readline()
    assert header.strip().split(",") == trips.columns


def test_trip_sample_is_first_rows_in_stored_order(spark, odd, scratch):
    path = table_path(odd, "trip_records")
    sample = trip.sample_trip_file(spark, path, f"{scratch}/sample", n=100)
    first = spark.read.parquet(path).limit(0)
    stored = __import__("pyarrow.parquet", fromlist=["x"]).read_table(path).slice(0, 100).to_pylist()
    got = [r.asDict() for r in sample.collect()]
    assert len(got) == 100 and first.columns == list(stored[0].keys())
    for g, s in zip(got, stored):
        assert g["hvfhs_license_num"] == s["hvfhs_license_num"] and g["pickup_datetime"] == s["pickup_datetime"]


def test_trip_csv_has_the_trip_schema_and_keeps_line_breaks(spark, odd, scratch):
    trips = read_named(spark, odd, "trip_records").limit(20).withColumn("originating_base_num", F.lit('one\ntwo, "three"'))
    write_csv(trips, f"{scratch}/csv")
    back = trip.read_trip_csv(spark, f"{scratch}/csv")
    assert back.dtypes == trips.dtypes
    assert sorted(map(norm, back.collect()), key=str) == sorted(map(norm, trips.collect()), key=str)


def test_compaction_writes_fewer_date_folders_with_same_rows(spark, odd, scratch):
    import glob
    import os

    from geotrips.plans import jobs

    src = f"{scratch}/bronze"
    bronze = read_named(spark, odd, "bronze_events")
    bronze.repartition(40).write.parquet(src)
    out = jobs.compact_layer(spark, src, f"{scratch}/compacted", rows_per_file=1000)
    assert sorted(map(norm, out.collect()), key=str) == sorted(map(norm, bronze.collect()), key=str)
    folders = {os.path.basename(os.path.dirname(p)) for p in glob.glob(f"{scratch}/compacted/*/*.parquet")}
    assert all(f.startswith("event_date=") for f in folders)
    n_dates = bronze.select("event_date").distinct().count()
    assert len(folders) == n_dates
    files = glob.glob(f"{scratch}/compacted/*/*.parquet")
    assert len(files) <= min(40, n_dates + bronze.count() // 1000)
    per_file = spark.read.parquet(f"{scratch}/compacted").groupBy(F.col("_metadata.file_path")).count()
    assert per_file.agg(F.max("count")).first()[0] <= 1000


def test_head_by_key_and_in_stored_order(spark, odd):
    from geotrips.operators.trips import head

    trips = read_named(spark, odd, "trip_records")
    by_time = head(trips, 5, ["pickup_datetime", "hvfhs_license_num"]).collect()
    times = [r.pickup_datetime for r in by_time]
    assert times == sorted(times, key=lambda t: (t is not None, t or 0))
    stored = head(trips, 5).collect()
    assert len(stored) == 5 and stored[0].asDict() == trips.first().asDict()
