"""A ten-ride month worked out by hand, plus invariants of the flow reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.functions.calendar import HOUR_LABELS
from tripflow.operators import clean, flows, riders
from tripflow.schema import RAW_SCHEMA

T = dt.datetime

# Made-up rides for the test. 2025-09-01 is a Monday; r10 starts in August.
RIDES = [
    ("r01", T(2025, 9, 1, 7, 0), T(2025, 9, 1, 7, 10), "Alder", "JC001", "Birch", "HB001", 40.70, -74.05, 40.72, -74.05, "member"),
    ("r02", T(2025, 9, 1, 9, 59, 59), T(2025, 9, 1, 10, 14, 59), "Alder", "JC001", "Birch", None, 40.70, -74.05, 40.72, -74.05, "member"),
    ("r03", T(2025, 9, 1, 10, 0), T(2025, 9, 1, 12, 0), "Birch", "HB001", "Birch", "HB001", 40.72, -74.05, 40.72, -74.05, "casual"),
    ("r04", T(2025, 9, 1, 8, 0), T(2025, 9, 1, 10, 0, 1), "Alder", "JC001", None, None, 40.70, -74.05, None, None, "casual"),
    ("r05", T(2025, 9, 1, 8, 30), T(2025, 9, 1, 9, 0), "Birch", "HB001", "Pier", "6100.10", 40.72, -74.05, 40.76, -74.05, "member"),
    ("r06", T(2025, 9, 5, 23, 50), T(2025, 9, 6, 0, 10), "Birch", "HB001", "Alder", "JC001", 40.72, -74.05, 40.70, -74.05, "member"),
    ("r07", T(2025, 9, 6, 12, 0), T(2025, 9, 6, 12, 0), "Cedar", "JC002", "Alder", "JC001", 40.71, -74.05, 40.70, -74.05, "casual"),
    ("r08", T(2025, 9, 7, 12, 0), T(2025, 9, 7, 12, 2), "Alder", "JC001", "Birch", "HB001", 40.70, -74.05, 40.73, -74.05, "member"),
    ("r09", T(2025, 9, 7, 13, 0), T(2025, 9, 7, 13, 30), "Alder", "JC001", "Quay", None, 40.70, -74.05, None, None, "casual"),
    ("r10", T(2025, 8, 31, 23, 55), T(2025, 9, 1, 0, 5), "Pier", "6100.10", "Alder", "JC001", 40.76, -74.05, 40.70, -74.05, "member"),
]


@pytest.fixture(scope="module")
def trips(spark):
    rows = [(r[0], "classic_bike") + r[1:] for r in RIDES]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    return clean.clean_trips(raw).cache()


def _by_id(df):
    return {r.ride_id: r for r in df.collect()}


def test_features(trips):
    got = _by_id(trips)
    assert "r10" not in got
    expected = {
        "r01": (10.0, 2.22, 13.32), "r02": (15.0, 2.22, 8.88), "r03": (120.0, 0.0, 0.0),
        "r04": (120.02, None, None), "r05": (30.0, 4.45, 8.9), "r06": (20.0, 2.22, 6.66),
        "r07": (0.0, 1.11, None), "r08": (2.0, 3.34, 100.2), "r09": (30.0, None, None),
    }
    for ride, values in expected.items():
        row = got[ride]
        assert (row.duration_min, row.distance_km, row.speed_kmh) == values, ride
    assert got["r02"].end_station_id == "HB001"
    assert got["r05"].end_station_id == "6100.10"
    assert got["r03"].round_trip and not got["r03"].duration_outlier
    assert got["r04"].duration_outlier and got["r04"].ride_incomplete
    assert got["r05"].cross_river_trip and got["r09"].cross_river_trip
    assert not any(got[r].cross_river_trip for r in ("r01", "r02", "r06", "r07", "r08"))
    assert (got["r06"].day_name, got["r06"].day_of_week, got["r06"].hour_of_day) == ("Friday", 4, 23)
    assert got["r06"].date == dt.date(2025, 9, 5)
    assert not got["r07"].is_weekday and got["r01"].is_weekday


def test_daily_net_flow(trips):
    got = [tuple(r) for r in flows.station_daily_net_flow(trips).collect()]
    d = dt.date
    expected = sorted([
        ("JC001", "Alder", d(2025, 9, 1), 3, 0, -3), ("6100.10", "Pier", d(2025, 9, 1), 0, 1, 1),
        ("HB001", "Birch", d(2025, 9, 1), 2, 3, 1), ("HB001", "Birch", d(2025, 9, 5), 1, 0, -1),
        ("JC001", "Alder", d(2025, 9, 5), 0, 1, 1), ("JC002", "Cedar", d(2025, 9, 6), 1, 0, -1),
        ("JC001", "Alder", d(2025, 9, 6), 0, 1, 1), ("JC001", "Alder", d(2025, 9, 7), 2, 0, -2),
        (None, "Quay", d(2025, 9, 7), 0, 1, 1), ("HB001", "Birch", d(2025, 9, 7), 0, 1, 1),
    ], key=str)
    assert sorted(got, key=str) == expected


def test_imbalance(trips):
    got = [tuple(r) for r in flows.station_imbalance(trips).collect()]
    assert got == [
        ("JC002", "Cedar", -1.0, -1, -1, 1, "Balanced"),
        ("JC001", "Alder", -0.5, -2, 1, 4, "Balanced"),
        ("HB001", "Birch", 0.33, -1, 1, 3, "Balanced"),
    ]


def test_morning_peak(trips):
    got = sorted(tuple(r) for r in flows.morning_peak_demand(trips).collect())
    assert got == [("HB001", "Birch", 8, 1, 100.0), ("JC001", "Alder", 7, 1, 50.0),
                   ("JC001", "Alder", 9, 1, 50.0)]


def test_hourly_demand(trips):
    got = [tuple(r) for r in riders.hourly_demand(trips).collect()]
    assert got == [(7, "member", 1, 10.0), (8, "member", 1, 30.0), (9, "member", 1, 15.0),
                   (10, "casual", 1, 120.0), (12, "casual", 1, 0.0), (12, "member", 1, 2.0),
                   (13, "casual", 1, 30.0), (23, "member", 1, 20.0)]


def test_segment_summary(trips):
    got = {r.member_casual: tuple(r) for r in riders.rider_segment_summary(trips).collect()}
    assert got["casual"] == ("casual", 4, 44.4, 67.5, 50.0, 1.11, 1.11, 0.0, 1, 25.0, 100.0, 1, 25.0, 50.0)
    assert got["member"] == ("member", 5, 55.6, 15.4, 15.4, 2.89, 14.45, 27.59, 0, 0.0, 0.0, 1, 20.0, 50.0)


def test_day_of_week(trips):
    got = [tuple(r) for r in riders.day_of_week_behavior(trips).collect()]
    assert got == [("Monday", 0, "casual", 2, 120.0, None), ("Monday", 0, "member", 3, 18.3, 2.96),
                   ("Friday", 4, "member", 1, 20.0, 2.22), ("Saturday", 5, "casual", 1, 0.0, 1.11),
                   ("Sunday", 6, "casual", 1, 30.0, None), ("Sunday", 6, "member", 1, 2.0, 3.34)]


def test_cross_river_ties_round_away_from_zero(trips):
    got = [tuple(r) for r in riders.cross_river_summary(trips).collect()]
    assert got == [(False, "casual", 3, 33.33, 75.0, 42.86, 60.0, 0.56),
                   (False, "member", 4, 44.44, 80.0, 57.14, 11.8, 2.5),
                   (True, "casual", 1, 11.11, 25.0, 50.0, 30.0, None),
                   (True, "member", 1, 11.11, 20.0, 50.0, 30.0, 4.45)]


def test_hour_matrix(trips):
    got = {r.station: r.asDict() for r in flows.station_hourly_matrix(
        flows.station_hourly_net_flow(trips)).collect()}
    alder, birch = got["Alder"], got["Birch"]
    assert (alder["total_daily_net_flow"], alder["worst_hour_net_flow"], alder["worst_hour"]) == (-1, -1, "7 AM")
    assert (birch["total_daily_net_flow"], birch["worst_hour_net_flow"], birch["worst_hour"]) == (0, -1, "8 AM")
    cells = lambda row: {k: row[k] for k in HOUR_LABELS if row[k] is not None}
    assert cells(alder) == {"7 AM": -1, "9 AM": -1, "11 PM": 1}
    assert cells(birch) == {"7 AM": 1, "8 AM": -1, "9 AM": 1, "10 AM": 0, "11 PM": -1}


def test_daily_flow_sums_to_minus_incomplete(trips):
    # Holds when every id has one name; the hand-made month has no renamed station.
    daily = flows.station_daily_net_flow(trips, ordered=False)
    incomplete = trips.where("ride_incomplete").count()
    assert daily.agg(F.sum("net_flow")).first()[0] == -incomplete


def test_flow_invariants(spark):
    from tests.conftest import data_dir

    trips = spark.read.parquet(data_dir("sf0.01") + "/trip_store.parquet")
    ledger = flows.station_flow_ledger(trips)
    cross = trips.where("cross_river_trip AND NOT ride_incomplete").count()
    assert ledger.agg(F.sum("net_flow")).first()[0] == -cross
    matrix = flows.station_hourly_matrix(flows.station_hourly_net_flow(trips), ordered=False)
    for row in matrix.collect():
        cells = [row[k] for k in HOUR_LABELS if row[k] is not None]
        assert min(cells) >= row["worst_hour_net_flow"]
    shares = riders.cross_river_summary(trips).agg(F.sum("pct_of_all_rides")).first()[0]
    assert abs(shares - 100) < 0.05


def test_repartitioning_changes_nothing(spark):
    from tests.conftest import data_dir

    raw = spark.read.parquet(data_dir("odd") + "/rides.parquet")
    a = flows.station_imbalance(clean.clean_trips(raw), ordered=False)
    b = flows.station_imbalance(clean.clean_trips(raw.repartition(13, "ride_id")), ordered=False)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_backfill_is_idempotent(spark):
    from tests.conftest import data_dir

    raw = spark.read.parquet(data_dir("odd") + "/rides.parquet")
    once = clean.backfill_end_station_id(raw)
    twice = clean.backfill_end_station_id(once)
    assert once.count() == raw.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
