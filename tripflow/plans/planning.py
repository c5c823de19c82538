"""Planning jobs: where to fetch bikes, how stations fare over time, and their history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import clean, flows, history, name_variants, nearest, occupancy, shifts, stations
from tripflow.operators.sizing import broadcast_if_small
from tripflow.plans import sqltext as q
from tripflow.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS
from tripflow.session import shared_dir
from tripflow.sources.tables import read_rides, read_trip_store


def plan_rebalancing(trips: DataFrame, threshold: float = flows.DEFAULT_THRESHOLD) -> DataFrame:
    """Each chronic-deficit station with the nearest chronic-surplus station.

    Stations without coordinates take no part. A surplus station may serve several.
    """
    dim = stations.start_station_dim(trips).select("station_id", "lat", "lng")
    chronic = (
        flows.station_imbalance(trips, threshold, ordered=False)
        .where("station_type != 'Balanced'").join(dim, "station_id").where("lat IS NOT NULL AND lng IS NOT NULL")
        .select("station_id", "station", "avg_daily_net_flow", "lat", "lng", "station_type")
    )
    found = nearest.nearest(
        chronic.where("station_type = 'Chronic Deficit'"), chronic.where("station_type = 'Chronic Surplus'")
    )
    columns = ["station_id", "station", "avg_daily_net_flow"]
    return found.select(
        *[F.col(f"place.{c}") for c in columns], *[F.col(f"other.{c}").alias(f"surplus_{c}") for c in columns], "distance_km"
    )


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw month to the nearest surplus station of each station that runs short.

    The cleaned trips are stored once, as flows and coordinates are both taken from them.
    """
    path = shared_dir(spark, "rebalancing_plan", uuid.uuid4().hex)
    trips = clean.clean_trips(read_rides(spark, data_dir)).select(
        "ride_id", "started_at", "start_station_id", "start_station_name", "end_station_id", "end_station_name",
        "start_lat", "start_lng", "ride_incomplete", "cross_river_trip", "date",
    )
    trips.write.parquet(path)
    return plan_rebalancing(spark.read.schema(trips.schema).parquet(path))


def idle_time_before_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the last bike to arrive had stood when each ride left its station."""
    return occupancy.idle_time_before_departure(read_trip_store(spark, data_dir))


def rides_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes on the road in each quarter-hour and region of the stored month."""
    return occupancy.rides_under_way(read_trip_store(spark, data_dir))


def departure_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures from network to station and from month to hour."""
    return history.departure_subtotals(read_trip_store(spark, data_dir))


def daily_imbalance_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stations' imbalance corrects itself by the end of the day."""
    return history.daily_imbalance_recovery(read_trip_store(spark, data_dir))


def station_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the station names with their periods over both months, and read them back."""
    columns = ["started_at", "start_station_id", "start_station_name", "end_station_id", "end_station_name"]
    rides = read_trip_store(spark, data_dir).select(columns).unionByName(read_rides(spark, data_dir).select(columns))
    table = history.station_history(rides)
    path = f"{output_dir or shared_dir(spark, 'station_history')}/stations"
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names of the raw month that probably mean the same station."""
    return name_variants.station_name_variants(read_rides(spark, data_dir))


def station_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a station's weekday departures changed lastingly."""
    return shifts.station_demand_shifts(read_trip_store(spark, data_dir))


def within(trips: DataFrame, periods: DataFrame, column: str) -> DataFrame:
    """The trips whose day or month occurs in ``periods``.

    The calendar has few of them, so they are broadcast: a shuffle would send all
    trips of a month to one task.
    """
    return trips.join(F.broadcast(periods.select(column).distinct()), column, "left_semi")


def add_late_rides(spark: SparkSession, table_path: str, rides: DataFrame) -> DataFrame:
    """Add rides that a stored table of their month lacks; return the table.

    ``table_path`` holds clean trips in folders by date. Only the days with late rides
    are written again, all at once, so a rerun after a stop, or of the same rides, leaves
    the same table. Rows already there keep their values.
    """
    def read() -> DataFrame:
        return spark.read.schema(CLEAN_SCHEMA).parquet(table_path).select(*CLEAN_COLUMNS)

    stored = read()
    months = stored.select(F.trunc("date", "month").alias("month"))
    dated = rides.select(*RAW_COLUMNS, F.trunc(F.to_date("started_at"), "month").alias("month"))
    late = within(dated, months, "month").join(stored.select("ride_id"), "ride_id", "left_anti").select(*RAW_COLUMNS)
    names = clean.station_names(stored.select(*RAW_COLUMNS).unionByName(late))
    staged = f"{shared_dir(spark, 'late_rides', uuid.uuid4().hex)}"
    clean.add_features(late, names=broadcast_if_small(names)).select(*CLEAN_COLUMNS).write.parquet(f"{staged}/late")
    late = spark.read.schema(CLEAN_SCHEMA).parquet(f"{staged}/late")
    # The days are put together beside the table, as they can't replace what is being read.
    within(stored, late.select("date"), "date").select(*CLEAN_COLUMNS).unionByName(late).write.parquet(f"{staged}/days")
    _write_by_date(spark.read.schema(CLEAN_SCHEMA).parquet(f"{staged}/days"), table_path, "dynamic")
    return read()


def _write_by_date(trips: DataFrame, path: str, replaced: str) -> None:
    """Write folders by date: replace all (``static``) or only the days given (``dynamic``)."""
    (
        trips.repartitionByRange("date", "ride_id").write.mode("overwrite")
        .option("partitionOverwriteMode", replaced).partitionBy("date").parquet(path)
    )


def load_late_rides(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The stored month with the rides that only the new export holds."""
    path = f"{output_dir or shared_dir(spark, 'load_late_rides', uuid.uuid4().hex)}/trips"
    _write_by_date(read_trip_store(spark, data_dir).select(*CLEAN_COLUMNS), path, "static")
    return add_late_rides(spark, path, read_rides(spark, data_dir))


# --- reference SQL (DuckDB, over the tables as views) ------------------------

REBALANCING_PLAN_SQL = f"""WITH {q.FROM_RAW},{q.ledger_ctes()}, {q.start_dim_cte()},
placed AS (
  SELECT i.station_id, station, avg_daily_net_flow, station_type, lat, lng
  FROM ({q.imbalance_select()}) i JOIN sdim USING (station_id) WHERE lat IS NOT NULL AND lng IS NOT NULL
),
pairs AS (
  SELECT d.station_id, d.station, d.avg_daily_net_flow, s.station_id AS surplus_station_id,
    s.station AS surplus_station, s.avg_daily_net_flow AS surplus_avg_daily_net_flow,
    {q.round2(q.haversine('d.lat', 'd.lng', 's.lat', 's.lng'))} AS distance_km
  FROM placed d LEFT JOIN placed s ON s.station_type = 'Chronic Surplus' AND s.station_id != d.station_id
  WHERE d.station_type = 'Chronic Deficit'
)
SELECT * FROM pairs QUALIFY row_number() OVER (
  PARTITION BY station_id, station ORDER BY distance_km, surplus_station_id, surplus_station NULLS FIRST) = 1"""

IDLE_TIME_BEFORE_DEPARTURE_SQL = """WITH arrivals AS (
  SELECT DISTINCT end_station_id AS id, ended_at FROM trip_store
  WHERE NOT ride_incomplete AND end_station_id IS NOT NULL AND ended_at > started_at)
SELECT ride_id, start_station_id AS station_id, started_at, a.ended_at AS last_arrival_at,
  date_diff('microsecond', a.ended_at, started_at) / 6e7 AS idle_min
FROM (SELECT ride_id, start_station_id, started_at FROM trip_store WHERE start_station_id IS NOT NULL) t
ASOF LEFT JOIN arrivals a ON a.id = t.start_station_id AND t.started_at >= a.ended_at"""

RIDES_UNDER_WAY_SQL = f"""WITH r AS (
  SELECT {q.region('start_station_id')} AS region, started_at, ended_at FROM trip_store WHERE ended_at > started_at),
touched AS (
  SELECT *, unnest(generate_series(time_bucket(INTERVAL 15 minutes, started_at),
    ended_at - INTERVAL 1 microsecond, INTERVAL 15 minutes)) AS quarter_start FROM r),
moments AS (SELECT DISTINCT region, quarter_start, greatest(started_at, quarter_start) AS moment FROM touched),
levels AS (
  SELECT m.region, m.quarter_start, moment, count(*) AS n FROM moments m JOIN touched t
    ON t.region IS NOT DISTINCT FROM m.region AND t.quarter_start = m.quarter_start
    AND t.started_at <= moment AND t.ended_at > moment GROUP BY ALL),
peaks AS (SELECT region, quarter_start, max(n) AS peak_rides FROM levels GROUP BY ALL)
SELECT t.quarter_start, t.region, count(*) AS rides, any_value(peak_rides) AS peak_rides
FROM touched t JOIN peaks p ON t.region IS NOT DISTINCT FROM p.region AND t.quarter_start = p.quarter_start
GROUP BY t.quarter_start, t.region"""


def _subtotal_sql(place: str, time: str) -> str:
    region = q.region("start_station_id") if place != "network" else "CAST(NULL AS VARCHAR)"
    station = "start_station_id" if place == "station" else "CAST(NULL AS VARCHAR)"
    date = "date" if time != "period" else "CAST(NULL AS DATE)"
    hour = "hour_of_day" if time == "hour" else "CAST(NULL AS INTEGER)"
    return f"""SELECT '{place}' AS place_level, {region} AS region, {station} AS station_id,
  '{time}' AS time_level, {date} AS date, {hour} AS hour_of_day, count(*) AS rides,
  count(*) FILTER (member_casual = 'member') AS member_rides,
  {q.mean('duration_min', 'NOT duration_outlier', 1)} AS avg_duration_min
FROM trip_store GROUP BY 1, 2, 3, 4, 5, 6"""


DEPARTURE_SUBTOTALS_SQL = "\nUNION ALL ".join(
    _subtotal_sql(place, time) for place in history.PLACES for time in history.TIMES
)

DAILY_IMBALANCE_RECOVERY_SQL = f"""WITH entries AS (
  SELECT start_station_id AS station_id, date, hour_of_day, -1 AS w FROM trip_store WHERE is_weekday AND NOT ride_incomplete
  UNION ALL SELECT end_station_id, date, hour_of_day, 1 FROM trip_store
  WHERE is_weekday AND NOT ride_incomplete AND NOT cross_river_trip),
levels AS (
  SELECT station_id, date, w, abs(sum(w) OVER (PARTITION BY station_id, date ORDER BY hour_of_day)) AS off
  FROM entries WHERE station_id IS NOT NULL),
days AS (SELECT station_id, date, max(off) AS peak, abs(sum(w)) AS closing FROM levels GROUP BY ALL)
SELECT station_id, count(*) AS days_observed, {q.ratio('sum(peak)', 'count(*)', 2)} AS avg_peak_imbalance,
  {q.ratio('sum(closing)', 'count(*)', 2)} AS avg_closing_imbalance,
  {q.ratio('100 * (sum(peak) - sum(closing))', 'sum(peak)', 2)} AS recovered_pct
FROM days GROUP BY station_id"""

STATION_HISTORY_SQL = """WITH both_months AS (
  SELECT started_at, start_station_id, start_station_name, end_station_id, end_station_name FROM trip_store
  UNION ALL SELECT started_at, start_station_id, start_station_name, end_station_id, end_station_name FROM rides),
seen AS (
  SELECT CAST(started_at AS DATE) AS day, start_station_id AS station_id, trim(start_station_name) AS name FROM both_months
  UNION ALL SELECT CAST(started_at AS DATE), end_station_id, trim(end_station_name) FROM both_months),
daily AS (
  SELECT station_id, day, name FROM seen WHERE station_id IS NOT NULL AND name IS NOT NULL
  GROUP BY station_id, day, name
  QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY count(*) DESC, name) = 1),
firsts AS (
  SELECT * FROM daily
  QUALIFY lag(name) OVER (PARTITION BY station_id ORDER BY day) IS DISTINCT FROM name)
SELECT station_id, name AS station_name, day AS valid_from,
  CAST(lead(day) OVER (PARTITION BY station_id ORDER BY day) - 1 AS DATE) AS valid_to FROM firsts"""


STATION_NAME_VARIANTS_SQL = f"""WITH ends AS (
  SELECT start_station_name AS name, start_station_id AS id, start_lat AS lat, start_lng AS lng FROM rides
  UNION ALL SELECT end_station_name, end_station_id, end_lat, end_lng FROM rides),
names AS (
  SELECT name, count(*) AS uses, avg(lat) FILTER (lng IS NOT NULL) AS lat, avg(lng) FILTER (lat IS NOT NULL) AS lng,
    list(DISTINCT id) FILTER (id IS NOT NULL) AS ids,
    trim(regexp_replace(lower(strip_accents(name)), '\\s+', ' ', 'g')) AS text
  FROM ends WHERE name IS NOT NULL GROUP BY name),
pieces AS (
  SELECT *, list_distinct(CASE WHEN length(text) < 3 THEN [text]
    ELSE list_transform(range(1, length(text) - 1), lambda i: substring(text, i, 3)) END) AS p
  FROM names WHERE lat IS NOT NULL),
pairs AS (
  SELECT a.name AS station_name, b.name AS variant_name,
    len(list_intersect(a.p, b.p)) / (len(a.p) + len(b.p) - len(list_intersect(a.p, b.p))) AS similarity,
    {q.round2(q.haversine('a.lat', 'a.lng', 'b.lat', 'b.lng'))} AS distance_km,
    coalesce(list_has_any(a.ids, b.ids), false) AS same_id
  FROM pieces a JOIN pieces b ON a.uses > b.uses OR (a.uses = b.uses AND a.name < b.name))
SELECT * FROM pairs WHERE similarity >= 0.5 AND distance_km <= 0.2"""

LOAD_LATE_RIDES_SQL = f"""WITH late AS (
  SELECT * FROM rides WHERE date_trunc('month', started_at) IN (SELECT date_trunc('month', date) FROM trip_store)
    AND ride_id NOT IN (SELECT ride_id FROM trip_store)),
seen AS (SELECT {q.RAW} FROM trip_store UNION ALL SELECT {q.RAW} FROM late),
known AS (
  SELECT name, max(id) AS id, bool_or(origin) AS origin FROM (
    SELECT start_station_name AS name, start_station_id AS id, true AS origin FROM seen
    UNION ALL SELECT end_station_name, end_station_id, false FROM seen) GROUP BY name),
filled AS (
  SELECT late.* REPLACE (CASE WHEN end_station_name IS NOT NULL THEN coalesce(end_station_id, known.id)
      ELSE end_station_id END AS end_station_id),
    {q.duration()} AS d, end_station_name IS NULL AS open, end_station_name IS NOT NULL AND NOT coalesce(origin, false) AS river,
    {q.round2(q.haversine('start_lat', 'start_lng', 'end_lat', 'end_lng'))} AS km
  FROM late LEFT JOIN known ON name = end_station_name)
SELECT * FROM trip_store UNION ALL
SELECT {q.RAW}, d, d > 120, open, river, CAST(started_at AS DATE), CAST(hour(started_at) AS INTEGER),
  CAST(isodow(started_at) - 1 AS INTEGER), dayname(started_at), isodow(started_at) < 6,
  CASE WHEN NOT open THEN km END, CASE WHEN NOT open AND d > 0 THEN {q.round2('km / (d / 60.0)')} END,
  coalesce(start_station_name = end_station_name, false)
FROM filled"""
