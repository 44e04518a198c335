"""Physical plans: filters reach the scan, top-k avoids a global sort, nothing runs in Python."""

from geotrips.plans import dashboard_reports as dash
from geotrips.plans import message_reports as msg
from geotrips.plans import spatial_reports as sp
from geotrips.plans import trip_reports as trip


def plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(dash.kpi_summary(spark, sf001, vehicle_id="HV1742", speed_min=30.0, speed_max=50.0))
    pushed = p.split("PushedFilters:")[1].split("\n")[0]
    assert "GreaterThanOrEqual(speed,30.0)" in pushed and "EqualTo(vehicle_id,HV1742)" in pushed
    assert "district_name" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_radius_box_reaches_the_scan(spark, sf001):
    p = plan(sp.radius_filter(spark, sf001))
    assert "GreaterThanOrEqual(latitude" in p and "LessThanOrEqual(longitude" in p


def test_top_k_has_no_global_sort(spark, sf001):
    for df in (dash.latest_records(spark, sf001), dash.top_vehicles(spark, sf001), sp.nearest_points(spark, sf001)):
        p = plan(df)
        assert "TakeOrderedAndProject" in p


def test_no_python_in_plans(spark, sf001):
    for df in (
        dash.district_activity(spark, sf001),
        sp.district_assignment(spark, sf001),
        sp.vehicle_track_length(spark, sf001),
        trip.zone_pickup_counts(spark, sf001),
    ):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_lookup_join_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(trip.zone_pickup_counts(spark, sf001))
    assert "BroadcastHashJoin" in plan(sp.district_assignment(spark, sf001))


def _catalog():
    import inspect

    from geotrips.plans import layer_reports as layer
    from geotrips.plans import message_reports as msg

    helpers = {"served_points", "dashboard_rows", "filtered_rows", "trip_records", "bronze", "silver", "records",
               "record_stream", "sample_trip_file", "publish_trip_messages", "read_trip_csv", "load_from_serving", "report_from_serving"}
    for module in (dash, sp, trip, layer, msg):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in helpers:
                yield name, fn


def test_no_cartesian_or_nested_loop_joins(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name, fn in _catalog():
        p = plan(fn(spark, folder))
        assert "CartesianProduct" not in p and "NestedLoopJoin" not in p, name


def test_per_vehicle_aggregates_combine_before_the_shuffle(spark, sf001):
    from geotrips.operators import layers
    from geotrips.plans import layer_reports as layer

    gold = layers.vehicle_stats(layer.silver(spark, sf001))
    for df in (gold, dash.top_vehicles(spark, sf001), dash.latest_vehicle_positions(spark, sf001)):
        tree = df._jdf.queryExecution().executedPlan().toString()
        below_shuffle = tree[tree.index("Exchange hashpartitioning(vehicle_id"):]
        assert "partial_" in below_shuffle, tree


def test_each_payload_is_parsed_once_under_silver_checks(spark, sf001):
    from geotrips.operators import layers
    from geotrips.sources.tables import read_named
    from geotrips.streaming.ingest import to_bronze

    df = layers.clean(to_bronze(read_named(spark, sf001, "gps_messages")))
    tree = df._jdf.queryExecution().executedPlan().toString()
    assert tree.count("from_json(") == 1, tree
    assert tree.count("as timestamp)") == 1, tree


def test_late_arrivals_parse_each_payload_once(spark, sf001):
    p = plan(msg.late_arrival_counts(spark, sf001))
    assert p.count("from_json(") == 1


def test_small_radius_has_no_antipodal_search(spark, sf001):
    assert "sequence(" not in plan(sp.radius_filter(spark, sf001)).lower()
