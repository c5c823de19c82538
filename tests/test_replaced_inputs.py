"""Inputs that change under an open session, folder tables, and damaged lines."""

from __future__ import annotations

import pandas as pd
import pytest

from tripflow.operators.stations import approx_station_cardinality
from tripflow.plans import raw_trips, reports
from tripflow.sources.csv_lines import parse_export_lines
from conftest import data_dir


@pytest.mark.parametrize("job", [raw_trips.flag_cross_river, raw_trips.flag_duplicate_keys, raw_trips.backfill_audit])
def test_replaced_file_gives_new_answers(spark, tmp_path, job):
    rides = pd.read_parquet(data_dir("sf0.001") + "/rides.parquet")
    path = tmp_path / "rides.parquet"

    def answer(table):
        table.to_parquet(path)  # written without Spark, so its caches don't notice
        return sorted(map(str, job(spark, str(tmp_path)).collect()))

    half = answer(rides.head(len(rides) // 2))
    whole = answer(rides)
    spark.catalog.clearCache()
    assert whole == answer(rides) != half


def test_damaged_lines_are_set_aside(spark):
    # Made-up export lines: bad coordinates, and very many quoted parts.
    header = "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"
    good = "r,classic_bike,2026-09-02 10:00:00,2026-09-02 10:05:00,A,JC1,B,JC2,{},-74.0,40.7,-74.1,member"
    lines = [header] + [good.format(x) for x in ("40.7", "NaN", "Infinity", "40.7d", "40.7f", "-1e1", "")]
    lines.append('"a",' * 200_000)
    table = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string")
    parsed = parse_export_lines(table)
    assert sorted(r.line_no for r in parsed.rejects.select("line_no").collect()) == [3, 4, 5, 6, 9]
    assert parsed.rows.count() == 3


def test_small_end_only_set_beside_many_starts(spark):
    ends = "CASE WHEN id < 200 THEN concat('e', id) ELSE concat('s', id) END"
    rides = spark.range(20_000).selectExpr("concat('s', id) AS start_station_id", f"{ends} AS end_station_id")
    assert tuple(approx_station_cardinality(rides).first()) == (20_000, 20_000, 200)


@pytest.mark.parametrize("job", [reports.station_daily_net_flow, reports.station_hourly_matrix])
def test_flow_reports_scan_the_trips_once(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().simpleString()
    assert plan.count("FileScan") == 1
