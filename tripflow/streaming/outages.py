"""Alerts for stations that no bike leaves for long, while rides stream in.

Rides may arrive in any order, so a silence is only known from all departures around
it. The state keeps the first and the last departure of each station and hour: no
silence of an hour or more lies between them. After every batch the alerts are worked
out again from these few rows and replace the earlier ones, so a late ride corrects or
withdraws an alert, and a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.schema import RAW_SCHEMA
from tripflow.sources.tables import RIDES
from tripflow.streaming.jobs import StreamPaths, job_paths, read_stream, source_files

PERIOD = (datetime(2026, 9, 1), datetime(2026, 10, 1))
LIMIT = timedelta(hours=24)


def departure_hours(rides: DataFrame, period: tuple[datetime, datetime] = PERIOD) -> DataFrame:
    """First and last departure of each station and hour within the period."""
    at = F.col("started_at")
    inside = (at >= F.lit(period[0]).cast("timestamp_ntz")) & (at < F.lit(period[1]).cast("timestamp_ntz"))
    return (
        rides.where(F.col("start_station_id").isNotNull() & inside)
        .groupBy(F.col("start_station_id").alias("station_id"), F.to_date(at).alias("day"), F.hour(at).alias("hour"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"))
    )


def silences(hours: DataFrame, until: Column, limit: timedelta = LIMIT) -> DataFrame:
    """Silences longer than ``limit`` (an hour at least), the last ones up to ``until``."""
    order = Window.partitionBy("station_id").orderBy("day", "hour")
    gaps = hours.select(
        "station_id", F.col("last").alias("last_departure_at"),
        F.lead("first").over(order).alias("next_departure_at"), until.alias("until"),
    )
    microseconds = F.timestamp_diff(
        "MICROSECOND", F.col("last_departure_at"), F.coalesce("next_departure_at", "until")
    )
    return gaps.where(microseconds > int(limit / timedelta(microseconds=1))).select(
        "station_id", "last_departure_at", "next_departure_at", (microseconds / 3.6e9).alias("silent_hours")
    )


def run_outage_alerts(
    rides: DataFrame, paths: StreamPaths, period: tuple[datetime, datetime] = PERIOD, limit: timedelta = LIMIT
) -> DataFrame:
    """Read what has arrived; ``output/alerts`` holds the alerts as of the latest departure.

    Returns the hours known so far.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.output}/hours")
        hours = batch.sparkSession.read.schema(batch.schema).parquet(f"{paths.output}/hours")
        # The stream's clock is the latest departure anywhere.
        latest = hours.agg(F.max("last").alias("latest"))
        current = silences(hours.join(F.broadcast(latest)), F.col("latest"), limit)
        current.write.mode("overwrite").parquet(f"{paths.output}/alerts")

    query = (
        departure_hours(rides, period).writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return rides.sparkSession.read.parquet(f"{paths.output}/hours")


def stream_station_outages(
    spark: SparkSession, data_dir: str, file_glob: str = f"{RIDES}.parquet",
    period: tuple[datetime, datetime] = PERIOD, limit: timedelta = LIMIT,
) -> DataFrame:
    """All silences of the period, which counts as over once the stream has been read."""
    files = source_files(spark, data_dir, file_glob)
    paths = job_paths(spark, "stream_station_outages", f"{data_dir}|{file_glob}|{period}|{limit}", files)
    hours = run_outage_alerts(read_stream(spark, data_dir, RAW_SCHEMA, file_glob), paths, period, limit)
    return silences(hours, F.lit(period[1]).cast("timestamp_ntz"), limit)


# --- reference SQL (DuckDB, over the tables as views) ------------------------

STREAM_STATION_OUTAGES_SQL = """WITH departures AS (
  SELECT DISTINCT start_station_id AS station_id, started_at FROM rides
  WHERE start_station_id IS NOT NULL AND started_at >= '2026-09-01' AND started_at < '2026-10-01'),
gaps AS (
  SELECT station_id, started_at AS last_departure_at,
    lead(started_at) OVER (PARTITION BY station_id ORDER BY started_at) AS next_departure_at FROM departures),
lengths AS (
  SELECT *, date_diff('microsecond', last_departure_at,
    coalesce(next_departure_at, TIMESTAMP '2026-10-01')) / 3.6e9 AS silent_hours FROM gaps)
SELECT * FROM lengths WHERE silent_hours > 24"""
