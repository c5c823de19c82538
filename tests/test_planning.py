"""Catalog tables that are replaced, opening stock by hand, and lines without a header."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tripflow.operators.balances import station_opening_stock
from tripflow.operators.clean import parse_timestamps
from tripflow.operators.shifts import best_cuts, station_demand_shifts
from tripflow.plans import monthly, planning
from tripflow.sources.catalog import store_named_table
from tripflow.sources.tables import read_rides

from tests.conftest import data_dir


def test_named_table_shows_new_rows_after_replacement(spark):
    table = "replaced_rows"
    store_named_table(spark.range(5), table)
    store_named_table(spark.table(table).where("id < 2"), table)
    assert sorted(r.id for r in spark.table(table).collect()) == [0, 1]


def test_repair_fills_the_table_itself(spark):
    rows = [("r1", "A", "JC1"), ("r2", "A", None), ("r3", "B", None), ("r4", None, None)]
    columns = "ride_id string, end_station_name string, end_station_id string"
    store_named_table(spark.createDataFrame(rows, columns), "repaired_rows")
    for _ in range(2):
        monthly.repair_trip_table(spark, "repaired_rows")
        got = sorted(tuple(r)[::2] for r in spark.table("repaired_rows").collect())
        assert got == [("r1", "JC1"), ("r2", "JC1"), ("r3", None), ("r4", None)]


def test_opening_stock_across_hours(spark):
    def at(hour, minute):
        return datetime(2026, 9, 1, hour, minute)

    # A's balance: -1 at 8:00, still -1 at 9:30 (one leaves, one comes), -2 at 9:50. X is across the river.
    rides = [
        ("A", at(8, 0), "B", at(9, 0), False), ("A", at(9, 30), "X", at(9, 40), True),
        ("B", at(9, 10), "A", at(9, 30), False), ("A", at(9, 50), "A", at(10, 0), False),
        (None, at(9, 0), "A", at(10, 5), False),
    ]
    trips = spark.createDataFrame(
        [(*r, False) for r in rides],
        "start_station_id string, started_at timestamp_ntz, end_station_id string, "
        "ended_at timestamp_ntz, cross_river_trip boolean, ride_incomplete boolean",
    )
    got = {r[0]: tuple(r)[1:] for r in station_opening_stock(trips).collect()}
    assert got == {"A": (3, 3, 0, 2, at(9, 50)), "B": (1, 1, 0, 0, None)}


@pytest.mark.parametrize("text", ["2026", "2026-09-02", "2026-09-02 10:00:00+05:00", "2026-09-31 08:00:00"])
def test_text_that_is_no_full_time_is_an_error(spark, text):
    rows = [("2026-09-02 10:00:00.5", None), (text, None)]
    table = spark.createDataFrame(rows, "started_at string, ended_at string")
    assert parse_timestamps(table.limit(1)).first().started_at == datetime(2026, 9, 2, 10, 0, 0, 500000)
    with pytest.raises(PySparkException):
        parse_timestamps(table).collect()


def cuts_by_trial(counts: list[int]) -> tuple[int, ...]:
    """The cheapest of all ways to cut the series."""
    n = len(counts)
    price = 5 * sum((a - b) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) / 2 * math.log(n)

    def cost(cuts) -> float:
        parts = [counts[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
        return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + price * len(cuts)

    ways = [c for size in range(n) for c in itertools.combinations(range(1, n), size)]
    least = min(map(cost, ways))
    return min((len(c), c) for c in ways if cost(c) <= least * (1 + 1e-9) + 1e-12)[1]


def test_cuts_equal_those_of_trying_all():
    rng = random.Random(5)
    for _ in range(150):
        counts, level = [], rng.randint(0, 9)
        for _ in range(rng.randint(2, 10)):
            level = rng.randint(0, 40) if rng.random() < 0.2 else level
            counts.append(max(0, level + rng.randint(-1, 1)))
        assert tuple(best_cuts(np.array(counts))) == cuts_by_trial(counts), counts


def test_a_station_that_closes_shifts_once(spark):
    days = [date(2026, 8, 3) + timedelta(i) for i in range(26)]
    rides = [("A", d) for i, d in enumerate(days) for _ in range(20 if i < 14 else 1)]
    rides += [("B", d) for d in days for _ in range(5)] + [(None, days[0])]
    trips = spark.createDataFrame(rides, "start_station_id string, date date")
    got = [tuple(r) for r in station_demand_shifts(trips).collect()]
    assert got == [("A", date(2026, 8, 17), 20.0, 1.0)]
    assert station_demand_shifts(trips.where("false")).count() == 0


def test_late_rides_rewrite_their_days_only_and_once(spark, tmp_path):
    where = data_dir("sf0.01")
    before = planning.load_late_rides(spark, where, str(tmp_path)).collect()
    rides = read_rides(spark, where)
    changes = {f: f.stat().st_mtime_ns for f in (tmp_path / "trips").glob("date=*/*.parquet")}
    assert sorted(map(str, planning.add_late_rides(spark, str(tmp_path / "trips"), rides).collect())) == sorted(map(str, before))
    late = rides.limit(1).selectExpr("* EXCEPT (ride_id, started_at, ended_at)", "'new' AS ride_id",
                                     "TIMESTAMP_NTZ '2026-08-05 08:00:00' AS started_at", "TIMESTAMP_NTZ '2026-08-05 08:10:00' AS ended_at")
    after = planning.add_late_rides(spark, str(tmp_path / "trips"), late)
    assert after.count() == len(before) + 1 and after.where("ride_id = 'new'").first().duration_min == 10.0
    now = {f: f.stat().st_mtime_ns for f in (tmp_path / "trips").glob("date=*/*.parquet")}
    assert {f.parent.name for f, _ in set(now.items()) ^ set(changes.items())} == {"date=2026-08-05"}


def test_trips_of_one_month_stay_spread_over_tasks(spark):
    trips = spark.range(0, 1000, 1, 4).selectExpr("id", "DATE '2026-09-01' AS month")
    periods = spark.sql("SELECT DATE '2026-09-01' AS month UNION ALL SELECT DATE '2026-09-01'")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for a stored table that is too large to be taken for a small one.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = planning.within(trips, periods, "month").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(row["count"] for row in tasks) == [250] * 4
