"""Hot keys holding a third of the rows, and CSV files read by header name."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir, duck
from tripflow.operators import flows, profile
from tripflow.plans import reports
from tripflow.schema import RAW_COLUMNS


def test_hot_ride_id_holding_a_third_of_rows(spark):
    rides = spark.read.parquet(data_dir("sf0.01") + "/rides.parquet")
    n = rides.count()
    # Copies of real rows relabelled with one shared ride id, for the test.
    hot = rides.limit(n // 2).withColumn("ride_id", F.lit("HOTKEY0000000000"))
    skewed = rides.unionByName(hot)
    flagged = profile.flag_duplicate_keys(skewed).cache()
    assert flagged.count() == skewed.count()
    firsts = flagged.where(~F.col("repeat_of_key")).count()
    assert firsts == skewed.select("ride_id").distinct().count()
    hot_first = flagged.where((F.col("ride_id") == "HOTKEY0000000000") & ~F.col("repeat_of_key"))
    expected_first = hot.orderBy(*[F.col(c).asc_nulls_first() for c in RAW_COLUMNS[1:]]).first()
    assert [tuple(r) for r in hot_first.select(*RAW_COLUMNS).collect()] == [tuple(expected_first)]


def test_hot_station_reports_stay_exact(spark, tmp_path: Path):
    stored = spark.read.parquet(data_dir("sf0.01") + "/trip_store.parquet")
    hub = stored.where(F.col("start_station_id") == "HB00000")
    # The hub's rides repeated until they are about a third of the table, for the test.
    skewed = stored
    while skewed.where(F.col("start_station_id") == "HB00000").count() * 3 < skewed.count():
        skewed = skewed.unionByName(hub)
    folder = tmp_path / "skewed"
    folder.mkdir()
    skewed.write.parquet(str(folder / "trip_store.parquet"))
    assert_same_rows(
        reports.station_imbalance(spark, str(folder)), duck(str(folder)),
        reports.STATION_IMBALANCE_SQL,
    )
    assert_same_rows(
        reports.station_daily_net_flow(spark, str(folder)), duck(str(folder)),
        reports.STATION_DAILY_NET_FLOW_SQL,
    )


def test_parse_timestamps_and_station_sets_by_id(spark):
    import datetime as dt

    import pytest

    from tripflow.operators import clean, stations

    # Made-up text times for the test.
    good = spark.createDataFrame([("2026-09-01 08:00:00.5", "2026-09-01 09:00:00")],
                                 "started_at string, ended_at string")
    row = clean.parse_timestamps(good).first()
    assert row.started_at == dt.datetime(2026, 9, 1, 8, 0, 0, 500000)
    bad = spark.createDataFrame([("yesterday", "2026-09-01 09:00:00")],
                                "started_at string, ended_at string")
    with pytest.raises(Exception):
        clean.parse_timestamps(bad).collect()
    rides = clean.filter_month(spark.read.parquet(data_dir("odd") + "/rides.parquet"))
    con = duck(data_dir("odd"))
    kept = "(SELECT * FROM rides WHERE month(started_at) = 9)"
    starts = f"SELECT DISTINCT start_station_id FROM {kept} WHERE start_station_id IS NOT NULL"
    ends = f"SELECT DISTINCT end_station_id FROM {kept} WHERE end_station_id IS NOT NULL"
    for job, sql in (
        (stations.common_stations, f"{starts} INTERSECT {ends}"),
        (stations.start_only_stations, f"{starts} EXCEPT {ends}"),
        (stations.end_only_stations, f"{ends} EXCEPT {starts}"),
    ):
        got = sorted(r.value for r in job(rides, by="id").collect())
        assert got == sorted(v for (v,) in con.execute(sql).fetchall())


def test_station_csvs_round_trip(spark, tmp_path: Path):
    from tripflow.operators import clean, stations
    from tripflow.plans import monthly

    trips = clean.clean_trips(spark.read.parquet(data_dir("odd") + "/rides.parquet"))
    paths = monthly.write_station_csvs(trips, str(tmp_path))
    back = monthly.read_station_csvs(spark, paths)
    expected = [
        (role, *row)
        for role, build in (("start", stations.start_station_dim), ("end", stations.end_station_dim))
        for row in spark_rows(build(trips))
    ]
    assert sorted(spark_rows(back), key=str) == sorted(expected, key=str)
