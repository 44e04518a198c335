"""Each report equals its plain-SQL statement, run by DuckDB over the same tables."""

import pytest

from geotrips.plans import dashboard_reports as dash
from geotrips.plans import layer_reports as layer
from geotrips.plans import message_reports as msg
from geotrips.plans import spatial_reports as geo
from geotrips.plans import trip_reports as trip
from tests.helpers import duck, same_rows

CASES = [
    (dash.row_count, dash.SERVING_ROW_COUNT_SQL),
    (dash.distinct_vehicles, dash.DISTINCT_VEHICLES_SQL),
    (dash.speed_bounds, dash.SPEED_BOUNDS_SQL),
    (dash.date_bounds, dash.DATE_BOUNDS_SQL),
    (dash.kpi_summary, dash.KPI_SUMMARY_SQL),
    (dash.speed_histogram, dash.SPEED_HISTOGRAM_SQL),
    (dash.hourly_counts, dash.HOURLY_COUNTS_SQL),
    (dash.hourly_speed_profile, dash.HOURLY_SPEED_PROFILE_SQL),
    (dash.latest_records, dash.LATEST_RECORDS_SQL),
    (dash.top_vehicles, dash.TOP_VEHICLES_SQL),
    (dash.vehicle_speed_series, dash.VEHICLE_SPEED_SERIES_SQL),
    (dash.map_points, dash.MAP_POINTS_SQL),
    (dash.district_activity, dash.DISTRICT_ACTIVITY_SQL),
    (dash.latest_vehicle_positions, dash.LATEST_VEHICLE_POSITIONS_SQL),
    (dash.dashboard_points_load, dash.DASHBOARD_POINTS_LOAD_SQL),
    (dash.filtered_csv_export, dash.FILTERED_CSV_EXPORT_SQL),
    (dash.district_label, dash.DISTRICT_LABEL_SQL),
    (dash.kpi_trend, dash.KPI_TREND_SQL),
    (trip.trip_position_match, trip.TRIP_POSITION_MATCH_SQL),
    (geo.position_grid_counts, geo.POSITION_GRID_COUNTS_SQL),
    (geo.radius_filter, geo.RADIUS_FILTER_SQL),
    (geo.radius_search, geo.RADIUS_SEARCH_SQL),
    (geo.centre_radius_counts, geo.CENTRE_RADIUS_COUNTS_SQL),
    (trip.trip_sample_csv, trip.TRIP_SAMPLE_CSV_SQL),
    (trip.zone_pickup_counts, trip.ZONE_PICKUP_COUNTS_SQL),
    (trip.od_zone_counts, trip.OD_ZONE_COUNTS_SQL),
    (trip.zone_dropoff_counts, trip.ZONE_DROPOFF_COUNTS_SQL),
    (layer.bronze_compaction, layer.BRONZE_COMPACTION_SQL),
    (trip.trip_hourly_demand, trip.TRIP_HOURLY_DEMAND_SQL),
    (trip.licence_trip_totals, trip.LICENCE_TRIP_TOTALS_SQL),
    (trip.trip_to_message, trip.TRIP_TO_MESSAGE_SQL),
    (layer.silver_refresh, layer.SILVER_REFRESH_SQL),
    (layer.silver_rejects, layer.SILVER_REJECTS_SQL),
    (layer.silver_reject_counts, layer.SILVER_REJECT_COUNTS_SQL),
    (layer.gold_refresh, layer.GOLD_REFRESH_SQL),
    (layer.vehicle_daily_stats, layer.VEHICLE_DAILY_STATS_SQL),
    (msg.repeated_messages, msg.REPEATED_MESSAGES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_equals_sql(spark, data_root, folder_name, report, sql):
    folder = f"{data_root}/{folder_name}"
    got = report(spark, folder).collect()
    expected = duck(folder).execute(sql).fetchall()
    assert same_rows(got, expected)


def test_ordered_reports_keep_their_order(spark, sf001):
    got = dash.dashboard_points_load(spark, sf001).collect()
    expected = duck(sf001).execute(dash.DASHBOARD_POINTS_LOAD_SQL).fetchall()
    assert [r[0] for r in got] == [r[0] for r in expected]
    series = dash.vehicle_speed_series(spark, sf001).collect()
    assert [r[0] for r in series] == [r[0] for r in duck(sf001).execute(dash.VEHICLE_SPEED_SERIES_SQL).fetchall()]
