"""Jobs over the raw monthly export: single cleaning steps, profiles, station sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import clean, peek, profile, stations
from tripflow.plans import sqltext as q
from tripflow.schema import RAW_COLUMNS, RAW_FIELDS
from tripflow.sources.tables import RIDES, read_rides, read_with_row_identity, table_path


def filter_month(spark: SparkSession, data_dir: str, month: int = 9) -> DataFrame:
    """Raw rides starting in ``month`` of any year."""
    return clean.filter_month(read_rides(spark, data_dir), month)


def backfill_end_station_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rides with missing end ids filled from names seen at either end."""
    return clean.backfill_end_station_id(read_rides(spark, data_dir))


def trip_duration(spark: SparkSession, data_dir: str, cutoff_min: float = 120.0) -> DataFrame:
    """Raw rides with duration in minutes and the long-ride flag."""
    return clean.trip_duration(read_rides(spark, data_dir), cutoff_min)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rides with start date, hour, day number, day name and weekday flag."""
    return clean.calendar_features(read_rides(spark, data_dir))


def flag_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rides flagged when they never ended at a station."""
    return clean.flag_incomplete(read_rides(spark, data_dir))


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rides with the completeness flag and great-circle distance."""
    return clean.trip_distance(clean.flag_incomplete(read_rides(spark, data_dir)))


def trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rides with completeness, rounded duration and distance, and speed."""
    rides = clean.flag_incomplete(read_rides(spark, data_dir)).withColumn(
        "duration_min", clean.duration_minutes(F.col("started_at"), F.col("ended_at"))
    )
    return clean.trip_speed(clean.trip_distance(rides))


def flag_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rides with the completeness and round-trip flags."""
    return clean.flag_round_trip(clean.flag_incomplete(read_rides(spark, data_dir)))


def flag_cross_river(spark: SparkSession, data_dir: str, month: int = 9) -> DataFrame:
    """Month rides flagged when their destination is never an origin."""
    return clean.flag_cross_river(clean.filter_month(read_rides(spark, data_dir), month))


def station_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of every station id in the raw rides."""
    return stations.station_region(read_rides(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, counts and naming check per raw column."""
    return profile.column_profile(read_rides(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the numeric raw columns."""
    return profile.numeric_summary(read_rides(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row copies in the raw table."""
    return profile.duplicate_row_count(read_rides(spark, data_dir))


def flag_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that repeat an earlier row's ride id, flagged."""
    rides = read_with_row_identity(spark, table_path(data_dir, RIDES))
    flagged = profile.flag_duplicate_keys(rides, "ride_id", row_id=("_file", "_row"))
    return flagged.select(*RAW_COLUMNS, "repeat_of_key")


def quality_audit(spark: SparkSession, data_dir: str, month: int = 9) -> DataFrame:
    """One-row audit of the raw month."""
    return profile.quality_audit(read_rides(spark, data_dir), month)


def backfill_audit(spark: SparkSession, data_dir: str, month: int = 9) -> DataFrame:
    """Missing end ids before and after the name-based repair."""
    return profile.backfill_audit(read_rides(spark, data_dir), month)


def _month(spark: SparkSession, data_dir: str, month: int = 9) -> DataFrame:
    return clean.filter_month(read_rides(spark, data_dir), month)


def station_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of origin, destination, shared and one-sided station names."""
    return stations.station_cardinality(_month(spark, data_dir))


def approx_station_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based counts of origin, destination and destination-only ids."""
    return stations.approx_station_cardinality(_month(spark, data_dir))


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (id, name) pairs of the month."""
    return stations.station_lookup(_month(spark, data_dir))


def common_stations(spark: SparkSession, data_dir: str, by: str = "name") -> DataFrame:
    """Stations that are both origins and destinations in the month."""
    return stations.common_stations(_month(spark, data_dir), by)


def start_only_stations(spark: SparkSession, data_dir: str, by: str = "name") -> DataFrame:
    """Origins that are never destinations in the month."""
    return stations.start_only_stations(_month(spark, data_dir), by)


def end_only_stations(spark: SparkSession, data_dir: str, by: str = "name") -> DataFrame:
    """Destinations that are never origins in the month."""
    return stations.end_only_stations(_month(spark, data_dir), by)


def distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names and ids at each end, NULL included."""
    return stations.distinct_stations(_month(spark, data_dir))


def first_trips(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The earliest raw trips."""
    return peek.first_trips(read_rides(spark, data_dir), n)


# --- reference SQL (DuckDB, over the tables as views) ------------------------

_KEPT = "kept AS (SELECT * FROM rides WHERE month(started_at) = 9)"
_START_NAMES = "starts AS (SELECT DISTINCT start_station_name AS name FROM kept WHERE start_station_name IS NOT NULL)"


def _names_cte(source: str) -> str:
    return f"""names AS (
  SELECT name, max(id) AS fill_id FROM (
    SELECT start_station_name AS name, start_station_id AS id FROM {source}
    UNION ALL SELECT end_station_name, end_station_id FROM {source}
  ) WHERE name IS NOT NULL GROUP BY name
)"""


FILTER_MONTH_SQL = "SELECT * FROM rides WHERE month(started_at) = 9"

BACKFILL_END_STATION_ID_SQL = f"""WITH {_names_cte('rides')}
SELECT r.ride_id, r.rideable_type, r.started_at, r.ended_at, r.start_station_name,
  r.start_station_id, r.end_station_name,
  CASE WHEN r.end_station_id IS NULL AND r.end_station_name IS NOT NULL THEN n.fill_id
       ELSE r.end_station_id END AS end_station_id,
  r.start_lat, r.start_lng, r.end_lat, r.end_lng, r.member_casual
FROM rides r LEFT JOIN names n ON r.end_station_name = n.name"""

TRIP_DURATION_SQL = f"""SELECT *, {q.duration()} AS duration_min,
  coalesce({q.duration()} > 120, false) AS duration_outlier FROM rides"""

CALENDAR_FEATURES_SQL = """SELECT *, CAST(started_at AS DATE) AS date,
  CAST(hour(started_at) AS INTEGER) AS hour_of_day,
  CAST(isodow(started_at) - 1 AS INTEGER) AS day_of_week, dayname(started_at) AS day_name,
  coalesce(isodow(started_at) <= 5, false) AS is_weekday FROM rides"""

FLAG_INCOMPLETE_SQL = "SELECT *, end_station_name IS NULL AS ride_incomplete FROM rides"

_DISTANCE = q.round2(q.haversine("start_lat", "start_lng", "end_lat", "end_lng"))

TRIP_DISTANCE_SQL = f"""SELECT *, end_station_name IS NULL AS ride_incomplete,
  CASE WHEN end_station_name IS NOT NULL THEN {_DISTANCE} END AS distance_km FROM rides"""

TRIP_SPEED_SQL = f"""WITH d AS (
  SELECT *, end_station_name IS NULL AS ride_incomplete, {q.duration()} AS duration_min,
    CASE WHEN end_station_name IS NOT NULL THEN {_DISTANCE} END AS distance_km FROM rides)
SELECT *, CASE WHEN NOT ride_incomplete AND duration_min > 0
  THEN {q.round2('distance_km / (duration_min / 60.0)')} END AS speed_kmh FROM d"""

FLAG_ROUND_TRIP_SQL = """SELECT *, end_station_name IS NULL AS ride_incomplete,
  end_station_name IS NOT NULL AND coalesce(start_station_name = end_station_name, false)
    AS round_trip FROM rides"""

FLAG_CROSS_RIVER_SQL = f"""WITH {_KEPT}, {_START_NAMES}
SELECT kept.*, kept.end_station_name IS NOT NULL AND starts.name IS NULL AS cross_river_trip
FROM kept LEFT JOIN starts ON kept.end_station_name = starts.name"""

STATION_REGION_SQL = f"""SELECT station_id, {q.region('station_id')} AS region FROM (
  SELECT start_station_id AS station_id FROM rides UNION SELECT end_station_id FROM rides
) WHERE station_id IS NOT NULL"""


def _column_profile_sql() -> str:
    parts = []
    for i, (name, dtype) in enumerate(RAW_FIELDS):
        snake = "true" if profile.is_snake_case(name) else "false"
        parts.append(
            f"SELECT '{name}' AS column_name, {i + 1} AS ordinal, "
            f"'{dtype.simpleString()}' AS data_type, count(*) AS row_count, "
            f"count({name}) AS non_null_count, count(*) - count({name}) AS null_count, "
            f"{snake} AS snake_case FROM rides"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS p25, "
    f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM rides"
    for c in ("start_lat", "start_lng", "end_lat", "end_lng")
)

DUPLICATE_ROW_COUNT_SQL = """SELECT count(*) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM rides)) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rides)) AS duplicate_rows
FROM rides"""

FLAG_DUPLICATE_KEYS_SQL = """SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY
  rideable_type NULLS FIRST, started_at NULLS FIRST, ended_at NULLS FIRST,
  start_station_name NULLS FIRST, start_station_id NULLS FIRST, end_station_name NULLS FIRST,
  end_station_id NULLS FIRST, start_lat NULLS FIRST, start_lng NULLS FIRST,
  end_lat NULLS FIRST, end_lng NULLS FIRST, member_casual NULLS FIRST) > 1 AS repeat_of_key
FROM rides"""

QUALITY_AUDIT_SQL = f"""WITH {_KEPT}, {_START_NAMES},
k AS (SELECT kept.*, {q.duration('kept.started_at', 'kept.ended_at')} AS d,
        kept.end_station_name IS NOT NULL AND starts.name IS NULL AS is_cross
      FROM kept LEFT JOIN starts ON kept.end_station_name = starts.name)
SELECT (SELECT count(*) FROM rides) AS raw_rows,
  (SELECT count(*) FROM rides) - count(*) AS out_of_month_rows,
  count(*) AS kept_rows,
  count_if(d <= 0) AS nonpositive_durations,
  count_if(d > 120) AS duration_outliers,
  count_if(end_station_name IS NULL) AS incomplete_rides,
  count_if(end_station_name IS NULL AND d > 120) AS incomplete_outliers,
  count_if(is_cross) AS cross_river_rides,
  count_if(end_station_name IS NOT NULL AND start_station_name = end_station_name) AS round_trips
FROM k"""

BACKFILL_AUDIT_SQL = f"""WITH {_KEPT}, {_names_cte('kept')},
m AS (SELECT n.fill_id FROM kept LEFT JOIN names n ON kept.end_station_name = n.name
      WHERE kept.end_station_name IS NOT NULL AND kept.end_station_id IS NULL)
SELECT count(*) AS missing_before, count_if(fill_id IS NULL) AS missing_after,
  count(*) - count_if(fill_id IS NULL) AS recovered FROM m"""

_ROLE_SETS = f"""{_KEPT},
s AS (SELECT DISTINCT start_station_name AS value FROM kept WHERE start_station_name IS NOT NULL),
e AS (SELECT DISTINCT end_station_name AS value FROM kept WHERE end_station_name IS NOT NULL)"""

STATION_CARDINALITY_SQL = f"""WITH {_ROLE_SETS}
SELECT (SELECT count(*) FROM s) AS start_names, (SELECT count(*) FROM e) AS end_names,
  (SELECT count(*) FROM (SELECT value FROM s INTERSECT SELECT value FROM e)) AS common_names,
  (SELECT count(*) FROM (SELECT value FROM s EXCEPT SELECT value FROM e)) AS start_only_names,
  (SELECT count(*) FROM (SELECT value FROM e EXCEPT SELECT value FROM s)) AS end_only_names"""

COMMON_STATIONS_SQL = f"WITH {_ROLE_SETS} SELECT value FROM s INTERSECT SELECT value FROM e"

START_ONLY_STATIONS_SQL = f"WITH {_ROLE_SETS} SELECT value FROM s EXCEPT SELECT value FROM e"

END_ONLY_STATIONS_SQL = f"WITH {_ROLE_SETS} SELECT value FROM e EXCEPT SELECT value FROM s"

STATION_LOOKUP_SQL = f"""WITH {_KEPT}
SELECT start_station_id AS station_id, start_station_name AS station_name FROM kept
WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL
UNION
SELECT end_station_id, end_station_name FROM kept
WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL"""

DISTINCT_STATIONS_SQL = f"""WITH {_KEPT}
SELECT DISTINCT 'start' AS role, 'name' AS attribute, start_station_name AS value FROM kept
UNION SELECT DISTINCT 'start', 'id', start_station_id FROM kept
UNION SELECT DISTINCT 'end', 'name', end_station_name FROM kept
UNION SELECT DISTINCT 'end', 'id', end_station_id FROM kept"""

FIRST_TRIPS_SQL = "SELECT * FROM rides ORDER BY started_at, ride_id, member_casual LIMIT 5"
