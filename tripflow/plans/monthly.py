"""The monthly load and the jobs that store or export its results.

Writes replace their target (``mode("overwrite")``), so a rerun after a
failure leaves the same table rather than a doubled one. Jobs return what
they stored, read back, so a caller sees exactly the persisted rows.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import balances, clean, flows, riders, stations
from tripflow.operators.clean import (
    DEFAULT_CUTOFF_MIN,
    DEFAULT_MONTH,
    attach_station_names,
    filter_month,
    station_names,
)
from tripflow.operators.sizing import broadcast_if_small
from tripflow.plans import sqltext as q
from tripflow.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, STATION_DIM_COLUMNS
from tripflow.session import shared_dir
from tripflow.sources.catalog import store_named_table
from tripflow.sources.csv_files import CSV_OPTIONS, read_clean_csv, write_trips_csv
from tripflow.sources.jdbc import DEFAULT_BATCH_SIZE, Split, read_jdbc_table, write_jdbc_table
from tripflow.sources.tables import read_rides, read_trip_store

log = logging.getLogger(__name__)

TRIP_TABLE = "trip_data"
STORED_TRIPS = "stored_trips"


@dataclass
class LoadResult:
    """The stored clean table, its CSV export and the load counts."""

    table: DataFrame
    report: DataFrame
    table_path: str
    csv_path: str | None


def load_report(
    raw: DataFrame, month: int = DEFAULT_MONTH, names: DataFrame | None = None
) -> DataFrame:
    """Rows read, dropped as out of month, kept, and end ids recovered by name."""
    kept = F.coalesce(F.month("started_at") == month, F.lit(False))
    if names is None:
        names = broadcast_if_small(station_names(filter_month(raw, month)))
    missing = F.col("end_station_name").isNotNull() & F.col("end_station_id").isNull()
    return attach_station_names(raw, names).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~kept).alias("out_of_month_rows_dropped"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(kept & missing & F.col("_fill_id").isNotNull()).alias("end_ids_recovered"),
    )


def store_clean_trips(
    raw: DataFrame,
    output_dir: str,
    month: int = DEFAULT_MONTH,
    cutoff_min: float = DEFAULT_CUTOFF_MIN,
    export_csv: bool = True,
) -> LoadResult:
    """Clean ``raw`` and store it under ``output_dir``.

    Writes ``trip_data`` (Parquet, replacing an earlier load), optionally
    ``trip_data_csv`` (header, microsecond times) and ``load_report``.
    """
    spark = raw.sparkSession
    table_path = f"{output_dir}/{TRIP_TABLE}"
    names = broadcast_if_small(station_names(filter_month(raw, month)))
    clean.clean_trips(raw, month, cutoff_min, names=names).write.mode("overwrite").parquet(
        table_path
    )
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(table_path).select(*CLEAN_COLUMNS)
    csv_path = None
    if export_csv:
        csv_path = f"{output_dir}/{TRIP_TABLE}_csv"
        write_trips_csv(stored, csv_path)
    report_path = f"{output_dir}/load_report"
    load_report(raw, month, names).write.mode("overwrite").parquet(report_path)
    return LoadResult(stored, spark.read.parquet(report_path), table_path, csv_path)


def load_monthly_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Clean the raw month into the stored trip table and return it."""
    out = output_dir or shared_dir(spark, "load_monthly_trips")
    return store_clean_trips(read_rides(spark, data_dir), out, month).table


def monthly_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the monthly load reads, drops, keeps and repairs, without storing the trips."""
    return load_report(read_rides(spark, data_dir))


def read_clean_export(spark: SparkSession, csv_path: str) -> DataFrame:
    """The clean CSV export read back with the stored table's types."""
    return read_clean_csv(spark, csv_path, CLEAN_SCHEMA)


def _clean_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_trips(read_rides(spark, data_dir))


def station_daily_net_flow_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw month to daily station flows in one job."""
    return flows.station_daily_net_flow(_clean_rides(spark, data_dir))


def monthly_station_imbalance_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw month to the chronic-imbalance table in one job."""
    return flows.station_imbalance(_clean_rides(spark, data_dir))


def rider_segment_summary_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw month to the member-versus-casual table in one job."""
    return riders.rider_segment_summary(_clean_rides(spark, data_dir))


def station_opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw month to the bikes each station needs at the start, and when it is lowest."""
    return balances.station_opening_stock(_clean_rides(spark, data_dir))


def station_imbalance_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored month's station imbalance against the new raw month's."""
    stored = clean.repair_end_station_id(read_trip_store(spark, data_dir))
    return balances.station_imbalance_change(
        flows.station_imbalance(stored, ordered=False),
        flows.station_imbalance(_clean_rides(spark, data_dir), ordered=False),
    )


STATION_DIM_SCHEMA = "station_id string, station_name string, lat double, lng double, region string"


def write_station_csvs(trips: DataFrame, output_dir: str) -> dict[str, str]:
    """Write the origin and destination station tables as CSV with a header.

    Each table is sorted by region and name, as the station lists are
    read; returns the folder of each role. Both come from one pass over the
    trips, whose few rows are stored first.
    """
    spark = trips.sparkSession
    found = shared_dir(spark, "station-tables", uuid.uuid4().hex)
    stations.station_dimensions(trips).write.parquet(found)
    paths = {}
    for role in ("start", "end"):
        path = f"{output_dir}/{role}_stations"
        (
            spark.read.parquet(found)
            .where(F.col("role") == role)
            .drop("role")
            .orderBy("region", "station_name", "station_id")
            .write.mode("overwrite")
            .options(**CSV_OPTIONS)
            .csv(path)
        )
        paths[role] = path
    return paths


def read_station_csvs(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Both station tables read back, with a ``role`` column."""
    parts = [
        spark.read.options(**CSV_OPTIONS)
        .schema(STATION_DIM_SCHEMA)
        .csv(path)
        .select(F.lit(role).alias("role"), *STATION_DIM_COLUMNS)
        for role, path in paths.items()
    ]
    return parts[0].unionByName(parts[1])


def export_station_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write origin and destination station tables as CSV; return both, read back."""
    out = output_dir or shared_dir(spark, "export_station_dimensions")
    paths = write_station_csvs(_clean_rides(spark, data_dir), out)
    return read_station_csvs(spark, paths)


def derby_memory_url(name: str = "tripflow") -> str:
    """An in-process Derby database, visible only inside this JVM."""
    return f"jdbc:derby:memory:{name};create=true"


def replace_trip_table_jdbc(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = TRIP_TABLE,
    batch_size: int = DEFAULT_BATCH_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Replace a database table with the clean month and return it, read back.

    The clean rows are first stored as Parquet, so the database load and
    the row-count check read the same fixed input, and a retried load does
    not redo the cleaning. A count mismatch raises.
    """
    out = output_dir or shared_dir(spark, "replace_trip_table_jdbc")
    staged = store_clean_trips(read_rides(spark, data_dir), out, export_csv=False).table
    url = url or derby_memory_url()
    write_jdbc_table(staged, url, table, batch_size)
    first, last, expected = staged.agg(F.min("date"), F.max("date"), F.count("*")).first()
    days = Split("date", first, last) if first else None
    stored = read_jdbc_table(spark, url, table, CLEAN_SCHEMA, split=days)
    found = stored.count()
    if expected != found:
        raise RuntimeError(f"{table}: stored {found} rows, expected {expected}")
    return stored


def scan_trip_table(spark: SparkSession, data_dir: str, table: str = STORED_TRIPS) -> DataFrame:
    """Keep the stored trips as a catalog table, log its row count and read it by name."""
    trips = store_named_table(read_trip_store(spark, data_dir), table)
    log.info("%s: %d rows", table, trips.count())
    return trips


def repair_trip_table(spark: SparkSession, table: str) -> DataFrame:
    """Fill missing end ids of a catalog table from its own arrivals, in that table."""
    return store_named_table(clean.repair_end_station_id(spark.table(table)), table)


def repair_stored_end_ids(
    spark: SparkSession, data_dir: str, table: str = STORED_TRIPS
) -> DataFrame:
    """Keep the stored trips as a catalog table and repair its end ids there."""
    store_named_table(read_trip_store(spark, data_dir), table)
    return repair_trip_table(spark, table)


# The eight rebalancing and rider reports, by output name. Written tables
# carry no row order, so the reports are built without their final sort.
REPORT_PACK = (
    ("net_flow_per_station_per_day", lambda t: flows.station_daily_net_flow(t, ordered=False)),
    ("avg_net_flow_per_station", lambda t: flows.station_imbalance(t, ordered=False)),
    ("morning_peak_demand", lambda t: flows.morning_peak_demand(t, ordered=False)),
    ("hourly_demand_by_member_type", lambda t: riders.hourly_demand(t, ordered=False)),
    ("member_vs_casual_behavior", riders.rider_segment_summary),
    ("member_casual_by_day_of_week", lambda t: riders.day_of_week_behavior(t, ordered=False)),
    ("cross_river_analysis", lambda t: riders.cross_river_summary(t, ordered=False)),
    (
        "deficit_stations_by_hour",
        lambda t: flows.station_hourly_matrix(flows.station_hourly_net_flow(t), ordered=False),
    ),
)


def write_report_pack(trips: DataFrame, output_dir: str) -> DataFrame:
    """Write each report to ``output_dir/<name>``; return (report, path, rows)."""
    spark = trips.sparkSession
    summary = None
    for name, build in REPORT_PACK:
        path = f"{output_dir}/{name}"
        build(trips).write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
        )
        summary = rows if summary is None else summary.unionByName(rows)
    return summary


def monthly_report_pack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the eight reports on the stored trips and write each to its own output."""
    out = output_dir or shared_dir(spark, "monthly_report_pack")
    return write_report_pack(read_trip_store(spark, data_dir), out)


# --- reference SQL (DuckDB, over the tables as views) ------------------------

LOAD_MONTHLY_TRIPS_SQL = f"WITH {q.CLEAN_CTES}\nSELECT * FROM trip_data"

REPLACE_TRIP_TABLE_JDBC_SQL = LOAD_MONTHLY_TRIPS_SQL

STATION_DAILY_NET_FLOW_FROM_RAW_SQL = q.daily_flow_sql(q.FROM_RAW)

MONTHLY_STATION_IMBALANCE_FROM_RAW_SQL = q.imbalance_sql(q.FROM_RAW)

RIDER_SEGMENT_SUMMARY_FROM_RAW_SQL = q.segment_summary_sql(q.FROM_RAW)

EXPORT_STATION_DIMENSIONS_SQL = f"""WITH {q.FROM_RAW}, {q.start_dim_cte()}, {q.end_dim_cte()}
SELECT 'start' AS role, * FROM sdim UNION ALL SELECT 'end' AS role, * FROM edim"""

REPAIR_STORED_END_IDS_SQL = """WITH fix AS (
  SELECT end_station_name AS name, max(end_station_id) AS repair_id FROM trip_store
  WHERE end_station_name IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1)
SELECT t.* REPLACE (coalesce(t.end_station_id, fix.repair_id) AS end_station_id)
FROM trip_store t LEFT JOIN fix ON t.end_station_name = fix.name"""

SCAN_TRIP_TABLE_SQL = "SELECT * FROM trip_store"

MONTHLY_LOAD_REPORT_SQL = """WITH kept AS (SELECT * FROM rides WHERE month(started_at) = 9),
known AS (SELECT start_station_name AS name FROM kept WHERE start_station_id IS NOT NULL
  UNION SELECT end_station_name FROM kept WHERE end_station_id IS NOT NULL)
SELECT (SELECT count(*) FROM rides) AS rows_read,
  (SELECT count(*) FROM rides) - (SELECT count(*) FROM kept) AS out_of_month_rows_dropped,
  (SELECT count(*) FROM kept) AS rows_kept,
  (SELECT count(*) FROM kept SEMI JOIN known ON end_station_name = name
   WHERE end_station_id IS NULL) AS end_ids_recovered"""

STATION_OPENING_STOCK_SQL = f"""WITH {q.FROM_RAW},
events AS (
  SELECT start_station_id AS id, started_at AS moment, 1 AS gone, 0 AS come FROM trips WHERE NOT ride_incomplete
  UNION ALL
  SELECT end_station_id, ended_at, 0, 1 FROM trips WHERE NOT ride_incomplete AND NOT cross_river_trip
),
levels AS (
  SELECT *, sum(come - gone) OVER (PARTITION BY id ORDER BY moment) AS level FROM events WHERE id IS NOT NULL
),
lows AS (SELECT *, min(level) OVER (PARTITION BY id) AS lowest FROM levels)
SELECT id AS station_id, CAST(sum(gone) AS BIGINT) AS departures, CAST(sum(come) AS BIGINT) AS arrivals,
  CAST(sum(come - gone) AS BIGINT) AS net_flow,
  CAST(greatest(0, -min(lowest)) AS BIGINT) AS opening_bikes_needed,
  min(moment) FILTER (level = lowest AND lowest < 0) AS lowest_at
FROM lows GROUP BY id"""

STATION_IMBALANCE_CHANGE_SQL = f"""WITH old AS ({q.imbalance_sql(f"trips AS ({REPAIR_STORED_END_IDS_SQL})")}),
new AS ({q.imbalance_sql(q.FROM_RAW)})
SELECT CASE WHEN new.days_observed IS NULL THEN old.station_id ELSE new.station_id END AS station_id,
  CASE WHEN new.days_observed IS NULL THEN old.station ELSE new.station END AS station,
  old.avg_daily_net_flow AS previous_avg_daily_net_flow,
  new.avg_daily_net_flow AS current_avg_daily_net_flow,
  round(new.avg_daily_net_flow - old.avg_daily_net_flow, 2) AS change,
  old.station_type AS previous_station_type, new.station_type AS current_station_type,
  coalesce(new.station_type, 'Balanced') != 'Balanced'
    AND new.station_type IS DISTINCT FROM old.station_type AS newly_chronic
FROM old FULL JOIN new ON old.station_id IS NOT DISTINCT FROM new.station_id
  AND old.station IS NOT DISTINCT FROM new.station"""
