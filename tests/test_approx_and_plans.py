"""Sketch-based queries within their error bounds; plan shape; stored outputs."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir, duck
from tripflow.operators import clean, dashboard, flows, stations
from tripflow.plans import monthly, raw_trips, reports
from tripflow.schema import CLEAN_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentiles_within_rank_error(spark, folder):
    where = data_dir(folder)
    got = {r.metric: r for r in reports.approx_metric_percentiles(spark, where).collect()}
    exact = {r.metric: r for r in reports.metric_percentiles(spark, where).collect()}
    con = duck(where)
    for metric, row in got.items():
        values = sorted(v for (v,) in con.execute(
            f"SELECT {metric} FROM trip_store WHERE {metric} IS NOT NULL").fetchall())
        n = len(values)
        assert row["count"] == n == exact[metric]["count"]
        assert row["min"] == exact[metric]["min"] and row["max"] == exact[metric]["max"]
        assert row["mean"] == pytest.approx(exact[metric]["mean"], rel=1e-9)
        assert row["std"] == pytest.approx(exact[metric]["std"], rel=1e-9)
        for p in (0.25, 0.5, 0.75, 0.85, 0.9):
            v = row[f"p{int(p * 100)}"]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_cardinality_within_five_percent(spark, folder):
    where = data_dir(folder)
    got = raw_trips.approx_station_cardinality(spark, where).first()
    start, end, end_only = duck(where).execute(
        """WITH k AS (SELECT * FROM rides WHERE month(started_at) = 9)
        SELECT (SELECT count(DISTINCT start_station_id) FROM k),
               (SELECT count(DISTINCT end_station_id) FROM k),
               (SELECT count(*) FROM (SELECT end_station_id FROM k WHERE end_station_id IS NOT NULL
                 EXCEPT SELECT start_station_id FROM k))"""
    ).fetchone()
    for estimate, true in ((got.start_ids, start), (got.end_ids, end), (got.end_only_ids, end_only)):
        assert estimate >= 0
        assert estimate == true if true == 0 else abs(estimate - true) <= 0.05 * true


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_plan(spark):
    where = data_dir("sf0.001")
    jobs = [
        reports.station_imbalance, reports.rider_segment_summary, reports.station_hourly_matrix,
        reports.deficit_stations, reports.segment_contrast, reports.metric_percentiles,
        raw_trips.flag_duplicate_keys, raw_trips.quality_audit, raw_trips.column_profile,
        monthly.monthly_station_imbalance_from_raw,
    ]
    for job in jobs:
        plan = _plan(job(spark, where))
        assert "Python" not in plan, job.__name__


def test_station_lookup_is_broadcast_and_scan_pruned(spark):
    raw = spark.read.parquet(data_dir("sf0.01") + "/rides.parquet")
    plan = _plan(clean.clean_trips(raw))
    assert "BroadcastHashJoin" in plan
    trips = spark.read.parquet(data_dir("sf0.01") + "/trip_store.parquet")
    imbalance = flows.station_imbalance(trips)
    imbalance.collect()
    scan = [line for line in imbalance._jdf.queryExecution().simpleString().splitlines()
            if "FileScan" in line]
    assert scan and all("rideable_type" not in line for line in scan)


def test_station_tables_flow_map_and_deficit_trend_scan_the_trips_once(spark):
    trips = spark.read.parquet(data_dir("sf0.01") + "/trip_store.parquet")
    for table in (
        stations.station_dimensions(trips),
        dashboard.station_flow_map(trips),
        flows.chronic_deficit_trend(trips),
    ):
        assert _plan(table).count("FileScan parquet") == 1


def test_load_writes_table_csv_and_report(spark):
    out = tempfile.mkdtemp(prefix="load-")
    raw = spark.read.parquet(data_dir("odd") + "/rides.parquet")
    result = monthly.store_clean_trips(raw, out)
    stored = result.table
    assert stored.columns == CLEAN_COLUMNS
    back = monthly.read_clean_export(spark, result.csv_path)
    assert sorted(spark_rows(back), key=str) == sorted(spark_rows(stored), key=str)
    report = result.report.first()
    audit = raw_trips.quality_audit(spark, data_dir("odd")).first()
    assert report.out_of_month_rows_dropped == audit.out_of_month_rows
    kept = stored.count()
    assert report.rows_kept == kept
    backfill = raw_trips.backfill_audit(spark, data_dir("odd")).first()
    assert report.end_ids_recovered == backfill.recovered
    again = monthly.store_clean_trips(raw, out).table
    assert again.count() == kept


def test_report_pack_writes_eight_outputs(spark):
    out = tempfile.mkdtemp(prefix="pack-")
    summary = monthly.monthly_report_pack(spark, data_dir("sf0.01"), out).collect()
    assert len(summary) == 8 and all(r.rows > 0 for r in summary)
    imbalance = spark.read.parquet(f"{out}/avg_net_flow_per_station")
    expected = reports.station_imbalance(spark, data_dir("sf0.01"))
    assert sorted(spark_rows(imbalance), key=str) == sorted(spark_rows(expected), key=str)


def test_jdbc_rerun_replaces_table(spark):
    url = monthly.derby_memory_url("tripflow_rerun")
    out = tempfile.mkdtemp(prefix="jdbc-")
    first = monthly.replace_trip_table_jdbc(spark, data_dir("sf0.001"), url=url, output_dir=out)
    n = first.count()
    second = monthly.replace_trip_table_jdbc(spark, data_dir("sf0.001"), url=url, output_dir=out)
    assert second.count() == n
    assert second.where(F.col("started_at").isNull()).count() == 0


def _linear_percentile(values, p):
    """Linear interpolation at position p*(n-1) of the sorted values."""
    ordered = sorted(values)
    pos = p * (len(ordered) - 1)
    low = int(pos)
    high = min(low + 1, len(ordered) - 1)
    return ordered[low] + (ordered[high] - ordered[low]) * (pos - low)


def test_exact_percentiles_from_value_counts(spark):
    from tripflow.operators import profile

    # Heavy repeats of one value, NULLs, a single-valued column and an
    # all-NULL column, spread over several partitions.
    a = [1.5] * 40 + [0.25, 3.0, 3.0, -2.0, 7.75, None, None]
    b = [4.0] * len(a)
    rows = [(x, y, None) for x, y in zip(a, b)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    percentiles = (0.0, 0.1, 0.25, 0.5, 0.85, 1.0)
    got = {
        r.metric: r
        for r in profile.metric_percentiles(df, percentiles, ("a", "b", "c")).collect()
    }
    for name, column in (("a", a), ("b", b)):
        values = [v for v in column if v is not None]
        row = got[name]
        assert row["count"] == len(values)
        for p in percentiles:
            assert row[profile._percentile_name(p)] == pytest.approx(
                _linear_percentile(values, p), abs=1e-12
            )
    assert got["c"]["count"] == 0
    assert got["c"]["p50"] is None and got["c"]["min"] is None
    assert list(got) == ["a", "b", "c"]
