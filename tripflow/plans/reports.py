"""Reports over the stored trip table.

The stored table already carries the flags and features, so each report is
one scan of the columns it needs followed by small aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import balances, clean, dashboard, flows, peek, profile, riders, stations
from tripflow.plans import sqltext as q
from tripflow.sources.tables import read_trip_store


def station_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station id and start date."""
    return flows.station_daily_net_flow(read_trip_store(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides between each pair of stations beside those that came back."""
    return balances.origin_destination_flows(read_trip_store(spark, data_dir))


def station_flow_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net flow per station from departures and same-side arrivals."""
    return flows.station_flow_ledger(read_trip_store(spark, data_dir))


def station_imbalance(spark: SparkSession, data_dir: str, threshold: float = 5) -> DataFrame:
    """Chronic deficit and surplus stations from their mean daily net flow."""
    return flows.station_imbalance(read_trip_store(spark, data_dir), threshold)


def station_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday net flow per station and start hour."""
    return flows.station_hourly_net_flow(read_trip_store(spark, data_dir))


def station_hourly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday net flow pivoted to 24 hour columns, with each station's worst hour."""
    trips = read_trip_store(spark, data_dir)
    return flows.station_hourly_matrix(flows.station_hourly_net_flow(trips))


def morning_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday 7-9 AM departures per origin and hour with each hour's share."""
    return flows.morning_peak_demand(read_trip_store(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean duration by start hour and rider segment."""
    return riders.hourly_demand(read_trip_store(spark, data_dir))


def rider_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen behaviour measures per rider segment."""
    return riders.rider_segment_summary(read_trip_store(spark, data_dir))


def day_of_week_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, duration and distance per day of week and rider segment."""
    return riders.day_of_week_behavior(read_trip_store(spark, data_dir))


def cross_river_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-river and local rides by rider segment, with shares."""
    return riders.cross_river_summary(read_trip_store(spark, data_dir))


def overspeed_trips(spark: SparkSession, data_dir: str, limit_kmh: float = 28.0) -> DataFrame:
    """Stored rides at or above the speed limit."""
    return clean.overspeed_trips(read_trip_store(spark, data_dir), limit_kmh)


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rides that returned to their start station."""
    return clean.round_trips(read_trip_store(spark, data_dir))


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distribution of duration, distance and speed."""
    return profile.metric_percentiles(read_trip_store(spark, data_dir))


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distribution of duration, distance and speed."""
    return profile.approx_metric_percentiles(read_trip_store(spark, data_dir))


def start_station_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin station table: name and coordinates of each id's earliest ride."""
    return stations.start_station_dim(read_trip_store(spark, data_dir))


def end_station_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination station table from each id's northernmost arrival."""
    return stations.end_station_dim(read_trip_store(spark, data_dir))


def first_stations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first origin stations by region and name."""
    return peek.first_stations(read_trip_store(spark, data_dir), n)


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the month."""
    return dashboard.network_kpis(read_trip_store(spark, data_dir))


def station_flow_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station imbalance with origin coordinates and region."""
    return dashboard.station_flow_map(read_trip_store(spark, data_dir))


def deficit_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronic-deficit stations with their worst weekday hour."""
    return dashboard.deficit_stations(read_trip_store(spark, data_dir))


def chronic_deficit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flows of the chronic-deficit stations."""
    return flows.chronic_deficit_trend(read_trip_store(spark, data_dir))


def segment_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casual against member: longer rides and more round trips."""
    return dashboard.segment_contrast(read_trip_store(spark, data_dir))


# --- reference SQL (DuckDB, over the tables as views) ------------------------

STATION_DAILY_NET_FLOW_SQL = q.daily_flow_sql(q.STORED)

ORIGIN_DESTINATION_FLOWS_SQL = f"""WITH pairs AS (
  SELECT start_station_id AS a, end_station_id AS b, count(*) AS rides,
    count_if(member_casual = 'member') AS member_rides,
    {q.mean('duration_min', 'NOT duration_outlier', 1)} AS avg_duration_min
  FROM trip_store
  WHERE NOT ride_incomplete AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL)
SELECT p.a AS start_station_id, p.b AS end_station_id, p.rides, p.member_rides, p.avg_duration_min,
  coalesce(back.rides, 0) AS return_rides, p.rides - coalesce(back.rides, 0) AS net_rides
FROM pairs p LEFT JOIN pairs back ON p.a = back.b AND p.b = back.a"""

STATION_FLOW_LEDGER_SQL = f"WITH {q.STORED},{q.ledger_ctes()}\nSELECT * FROM daily"

STATION_IMBALANCE_SQL = q.imbalance_sql(q.STORED)

STATION_HOURLY_NET_FLOW_SQL = f"""WITH {q.STORED},{q.hourly_flow_ctes()}
SELECT station_id, station, hour_of_day, CAST(outbound AS BIGINT) AS outbound,
  CAST(inbound AS BIGINT) AS inbound, CAST(inbound - outbound AS BIGINT) AS net_flow
FROM flows"""

STATION_HOURLY_MATRIX_SQL = (
    f"WITH {q.STORED},{q.hourly_flow_ctes()}\n{q.hour_matrix_select()}\n"
    "ORDER BY total_daily_net_flow"
)

MORNING_PEAK_DEMAND_SQL = f"""WITH {q.STORED},
g AS (SELECT start_station_id AS station_id, start_station_name AS station, hour_of_day,
        count(*) AS rides FROM trips
      WHERE NOT ride_incomplete AND is_weekday AND hour_of_day BETWEEN 7 AND 9 GROUP BY ALL)
SELECT station_id, station, hour_of_day, rides,
  {q.pct('rides', 'sum(rides) OVER (PARTITION BY station_id)', 1)} AS percentage_of_station_rides
FROM g ORDER BY rides DESC"""

HOURLY_DEMAND_SQL = f"""WITH {q.STORED}
SELECT hour_of_day, member_casual, count(*) AS rides,
  {q.mean('duration_min', 'true', 1)} AS avg_duration_min
FROM trips WHERE NOT ride_incomplete AND NOT duration_outlier
GROUP BY ALL ORDER BY hour_of_day, member_casual"""

RIDER_SEGMENT_SUMMARY_SQL = q.segment_summary_sql(q.STORED)

DAY_OF_WEEK_BEHAVIOR_SQL = f"""WITH {q.STORED}
SELECT day_name, day_of_week, member_casual, count(*) AS rides,
  {q.mean('duration_min', 'NOT duration_outlier', 1)} AS avg_duration_min,
  {q.mean('distance_km', 'NOT ride_incomplete AND NOT round_trip', 2)} AS avg_distance_km
FROM trips GROUP BY ALL ORDER BY day_of_week, member_casual"""

CROSS_RIVER_SUMMARY_SQL = f"""WITH {q.STORED},
g AS (
  SELECT cross_river_trip, member_casual, count(*) AS rides,
    {q.mean('duration_min', 'NOT duration_outlier', 1)} AS avg_duration_min,
    {q.mean('distance_km', 'NOT ride_incomplete', 2)} AS avg_distance_km
  FROM trips GROUP BY ALL
)
SELECT cross_river_trip, member_casual, rides,
  {q.pct('rides', 'sum(rides) OVER ()', 2)} AS pct_of_all_rides,
  {q.pct('rides', 'sum(rides) OVER (PARTITION BY member_casual)', 2)} AS pct_of_rider_type,
  {q.pct('rides', 'sum(rides) OVER (PARTITION BY cross_river_trip)', 2)} AS pct_of_cross_river_group,
  avg_duration_min, avg_distance_km
FROM g ORDER BY cross_river_trip, member_casual"""

OVERSPEED_TRIPS_SQL = "SELECT * FROM trip_store WHERE speed_kmh >= 28"

ROUND_TRIPS_SQL = "SELECT * FROM trip_store WHERE round_trip"


def _percentile_sql(metrics, percentiles, label="metric", table="trip_store") -> str:
    parts = []
    for m in metrics:
        ps = ", ".join(
            f"quantile_cont({m}, {p}) AS p{int(round(p * 100))}" for p in percentiles
        )
        parts.append(
            f"SELECT '{m}' AS {label}, count({m}) AS count, avg({m}) AS mean, "
            f"stddev_samp({m}) AS std, min({m}) AS min, {ps}, max({m}) AS max FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


METRIC_PERCENTILES_SQL = _percentile_sql(
    ("duration_min", "distance_km", "speed_kmh"), (0.25, 0.5, 0.75, 0.85, 0.9)
)

START_STATION_DIM_SQL = f"WITH {q.STORED}, {q.start_dim_cte()} SELECT * FROM sdim"

END_STATION_DIM_SQL = f"WITH {q.STORED}, {q.end_dim_cte()} SELECT * FROM edim"

FIRST_STATIONS_SQL = (
    f"WITH {q.STORED}, {q.start_dim_cte()} SELECT * FROM sdim "
    "ORDER BY region, station_name, station_id LIMIT 5"
)

NETWORK_KPIS_SQL = f"""WITH {q.STORED}
SELECT count(*) AS total_rides, count(DISTINCT start_station_id) AS origin_stations,
  {q.pct("count_if(member_casual = 'member')", 'count(*)', 1)} AS member_share_pct,
  {q.mean('duration_min', 'NOT duration_outlier', 1)} AS avg_duration_min,
  {q.mean('distance_km', 'NOT ride_incomplete AND NOT round_trip', 2)} AS avg_distance_km
FROM trips"""

STATION_FLOW_MAP_SQL = f"""WITH {q.STORED},{q.ledger_ctes()},
imb AS ({q.imbalance_select()}),
{q.start_dim_cte()}
SELECT imb.*, sdim.lat, sdim.lng, sdim.region
FROM imb LEFT JOIN sdim ON imb.station_id = sdim.station_id"""

DEFICIT_STATIONS_SQL = f"""WITH {q.STORED},{q.ledger_ctes()},
imb AS ({q.imbalance_select()}),{q.hourly_flow_ctes()},
mat AS ({q.hour_matrix_select()})
SELECT imb.station_id, imb.station, imb.avg_daily_net_flow, imb.days_observed,
  mat.worst_hour, mat.worst_hour_net_flow, mat.total_daily_net_flow
FROM imb LEFT JOIN mat ON imb.station_id = mat.station_id AND imb.station = mat.station
WHERE imb.station_type = 'Chronic Deficit'"""

CHRONIC_DEFICIT_TREND_SQL = f"""WITH {q.STORED},{q.ledger_ctes()},
imb AS ({q.imbalance_select()}),{q.aligned_flows('date', 'true', 'NOT ride_incomplete')}
SELECT station_id, station, date, CAST(outbound AS BIGINT) AS outbound,
  CAST(inbound AS BIGINT) AS inbound, CAST(inbound - outbound AS BIGINT) AS net_flow
FROM flows
WHERE station_id IN (SELECT station_id FROM imb WHERE station_type = 'Chronic Deficit')"""

_CASUAL = "member_casual = 'casual'"
_MEMBER = "member_casual = 'member'"

SEGMENT_CONTRAST_SQL = f"""WITH {q.STORED},
a AS (
  SELECT
    {q.mean_sum('duration_min', _CASUAL + ' AND NOT duration_outlier')} AS sc,
    {q.mean_count('duration_min', _CASUAL + ' AND NOT duration_outlier')} AS ncd,
    {q.mean_sum('duration_min', _MEMBER + ' AND NOT duration_outlier')} AS sm,
    {q.mean_count('duration_min', _MEMBER + ' AND NOT duration_outlier')} AS nmd,
    count_if({_CASUAL}) AS nc, count_if({_MEMBER}) AS nm,
    count_if({_CASUAL} AND round_trip) AS rc, count_if({_MEMBER} AND round_trip) AS rm
  FROM trips
)
SELECT {q.ratio('sc', 'ncd * 100', 1)} AS casual_avg_duration_min,
  {q.ratio('sm', 'nmd * 100', 1)} AS member_avg_duration_min,
  CASE WHEN ncd > 0 THEN
    {q.ratio('(CAST(sc AS HUGEINT) * nmd - CAST(ncd AS HUGEINT) * sm) * 100', 'CAST(ncd AS HUGEINT) * sm', 1)}
  END AS duration_pct_longer,
  {q.pct('rc', 'nc', 2)} AS casual_round_trip_pct,
  {q.pct('rm', 'nm', 2)} AS member_round_trip_pct,
  {q.ratio('CAST(rc AS HUGEINT) * nm', 'CAST(nc AS HUGEINT) * rm', 2)} AS round_trip_rate_ratio
FROM a"""
