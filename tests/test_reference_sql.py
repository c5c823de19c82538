"""Every job with reference SQL matches it on the sf0.01 tables and on odd rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck
from tripflow.plans import monthly, planning, raw_trips, reports

CASES = {
    "station_daily_net_flow": (reports.station_daily_net_flow, reports.STATION_DAILY_NET_FLOW_SQL),
    "station_flow_ledger": (reports.station_flow_ledger, reports.STATION_FLOW_LEDGER_SQL),
    "station_imbalance": (reports.station_imbalance, reports.STATION_IMBALANCE_SQL),
    "station_hourly_net_flow": (reports.station_hourly_net_flow, reports.STATION_HOURLY_NET_FLOW_SQL),
    "station_hourly_matrix": (reports.station_hourly_matrix, reports.STATION_HOURLY_MATRIX_SQL),
    "morning_peak_demand": (reports.morning_peak_demand, reports.MORNING_PEAK_DEMAND_SQL),
    "hourly_demand": (reports.hourly_demand, reports.HOURLY_DEMAND_SQL),
    "rider_segment_summary": (reports.rider_segment_summary, reports.RIDER_SEGMENT_SUMMARY_SQL),
    "day_of_week_behavior": (reports.day_of_week_behavior, reports.DAY_OF_WEEK_BEHAVIOR_SQL),
    "cross_river_summary": (reports.cross_river_summary, reports.CROSS_RIVER_SUMMARY_SQL),
    "overspeed_trips": (reports.overspeed_trips, reports.OVERSPEED_TRIPS_SQL),
    "round_trips": (reports.round_trips, reports.ROUND_TRIPS_SQL),
    "metric_percentiles": (reports.metric_percentiles, reports.METRIC_PERCENTILES_SQL),
    "start_station_dim": (reports.start_station_dim, reports.START_STATION_DIM_SQL),
    "end_station_dim": (reports.end_station_dim, reports.END_STATION_DIM_SQL),
    "first_stations": (reports.first_stations, reports.FIRST_STATIONS_SQL),
    "network_kpis": (reports.network_kpis, reports.NETWORK_KPIS_SQL),
    "station_flow_map": (reports.station_flow_map, reports.STATION_FLOW_MAP_SQL),
    "deficit_stations": (reports.deficit_stations, reports.DEFICIT_STATIONS_SQL),
    "chronic_deficit_trend": (reports.chronic_deficit_trend, reports.CHRONIC_DEFICIT_TREND_SQL),
    "segment_contrast": (reports.segment_contrast, reports.SEGMENT_CONTRAST_SQL),
    "filter_month": (raw_trips.filter_month, raw_trips.FILTER_MONTH_SQL),
    "backfill_end_station_id": (raw_trips.backfill_end_station_id, raw_trips.BACKFILL_END_STATION_ID_SQL),
    "trip_duration": (raw_trips.trip_duration, raw_trips.TRIP_DURATION_SQL),
    "calendar_features": (raw_trips.calendar_features, raw_trips.CALENDAR_FEATURES_SQL),
    "flag_incomplete": (raw_trips.flag_incomplete, raw_trips.FLAG_INCOMPLETE_SQL),
    "trip_distance": (raw_trips.trip_distance, raw_trips.TRIP_DISTANCE_SQL),
    "trip_speed": (raw_trips.trip_speed, raw_trips.TRIP_SPEED_SQL),
    "flag_round_trip": (raw_trips.flag_round_trip, raw_trips.FLAG_ROUND_TRIP_SQL),
    "flag_cross_river": (raw_trips.flag_cross_river, raw_trips.FLAG_CROSS_RIVER_SQL),
    "station_region": (raw_trips.station_region, raw_trips.STATION_REGION_SQL),
    "column_profile": (raw_trips.column_profile, raw_trips.COLUMN_PROFILE_SQL),
    "numeric_summary": (raw_trips.numeric_summary, raw_trips.NUMERIC_SUMMARY_SQL),
    "duplicate_row_count": (raw_trips.duplicate_row_count, raw_trips.DUPLICATE_ROW_COUNT_SQL),
    "flag_duplicate_keys": (raw_trips.flag_duplicate_keys, raw_trips.FLAG_DUPLICATE_KEYS_SQL),
    "quality_audit": (raw_trips.quality_audit, raw_trips.QUALITY_AUDIT_SQL),
    "backfill_audit": (raw_trips.backfill_audit, raw_trips.BACKFILL_AUDIT_SQL),
    "station_cardinality": (raw_trips.station_cardinality, raw_trips.STATION_CARDINALITY_SQL),
    "common_stations": (raw_trips.common_stations, raw_trips.COMMON_STATIONS_SQL),
    "start_only_stations": (raw_trips.start_only_stations, raw_trips.START_ONLY_STATIONS_SQL),
    "end_only_stations": (raw_trips.end_only_stations, raw_trips.END_ONLY_STATIONS_SQL),
    "station_lookup": (raw_trips.station_lookup, raw_trips.STATION_LOOKUP_SQL),
    "distinct_stations": (raw_trips.distinct_stations, raw_trips.DISTINCT_STATIONS_SQL),
    "first_trips": (raw_trips.first_trips, raw_trips.FIRST_TRIPS_SQL),
    "load_monthly_trips": (monthly.load_monthly_trips, monthly.LOAD_MONTHLY_TRIPS_SQL),
    "station_daily_net_flow_from_raw": (
        monthly.station_daily_net_flow_from_raw, monthly.STATION_DAILY_NET_FLOW_FROM_RAW_SQL),
    "monthly_station_imbalance_from_raw": (
        monthly.monthly_station_imbalance_from_raw, monthly.MONTHLY_STATION_IMBALANCE_FROM_RAW_SQL),
    "rider_segment_summary_from_raw": (
        monthly.rider_segment_summary_from_raw, monthly.RIDER_SEGMENT_SUMMARY_FROM_RAW_SQL),
    "export_station_dimensions": (
        monthly.export_station_dimensions, monthly.EXPORT_STATION_DIMENSIONS_SQL),
    "replace_trip_table_jdbc": (monthly.replace_trip_table_jdbc, monthly.REPLACE_TRIP_TABLE_JDBC_SQL),
    "scan_trip_table": (monthly.scan_trip_table, monthly.SCAN_TRIP_TABLE_SQL),
    "monthly_load_report": (monthly.monthly_load_report, monthly.MONTHLY_LOAD_REPORT_SQL),
    "station_opening_stock": (monthly.station_opening_stock, monthly.STATION_OPENING_STOCK_SQL),
    "station_imbalance_change": (monthly.station_imbalance_change, monthly.STATION_IMBALANCE_CHANGE_SQL),
    "origin_destination_flows": (reports.origin_destination_flows, reports.ORIGIN_DESTINATION_FLOWS_SQL),
    "rebalancing_plan": (planning.rebalancing_plan, planning.REBALANCING_PLAN_SQL),
    "idle_time_before_departure": (
        planning.idle_time_before_departure, planning.IDLE_TIME_BEFORE_DEPARTURE_SQL),
    "rides_under_way": (planning.rides_under_way, planning.RIDES_UNDER_WAY_SQL),
    "departure_subtotals": (planning.departure_subtotals, planning.DEPARTURE_SUBTOTALS_SQL),
    "daily_imbalance_recovery": (planning.daily_imbalance_recovery, planning.DAILY_IMBALANCE_RECOVERY_SQL),
    "station_name_variants": (planning.station_name_variants, planning.STATION_NAME_VARIANTS_SQL),
    "load_late_rides": (planning.load_late_rides, planning.LOAD_LATE_RIDES_SQL),
    "station_history": (planning.station_history, planning.STATION_HISTORY_SQL),
    "repair_stored_end_ids": (monthly.repair_stored_end_ids, monthly.REPAIR_STORED_END_IDS_SQL),
}

ORDERED = {"first_trips", "first_stations"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    where = data_dir(folder)
    df = job(spark, where)
    assert_same_rows(df, duck(where), sql, ordered=name in ORDERED)
