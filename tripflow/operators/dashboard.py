"""Tables behind the operations dashboard.

Each is a small composition of the station and rider reports; the joins here
are between station-level aggregates, never between trip rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.regions import region_of
from tripflow.functions.rounding import percent, round_ratio
from tripflow.operators.flows import (
    DEFAULT_THRESHOLD,
    station_hourly_matrix,
    station_hourly_net_flow,
    station_imbalance,
    summarize_imbalance,
)
from tripflow.operators.riders import conditional_mean, finish_mean, normal, one_way


def network_kpis(trips: DataFrame) -> DataFrame:
    """One row of headline figures for the month."""
    agg = trips.agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.count_distinct("start_station_id").alias("origin_stations"),
        F.count_if(F.col("member_casual") == "member").alias("_members"),
        *conditional_mean("duration_min", normal(), 1, "avg_duration_min"),
        *conditional_mean("distance_km", one_way(), 2, "avg_distance_km"),
    )
    return agg.select(
        "total_rides",
        F.col("origin_stations").cast("long").alias("origin_stations"),
        percent(F.col("_members"), F.col("total_rides"), 1).alias("member_share_pct"),
        finish_mean("avg_duration_min", 1),
        finish_mean("avg_distance_km", 2),
    )


def station_flow_map(trips: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Chronic-imbalance figures with the origin coordinates and region.

    Coordinates are those of the station id's earliest departure. It is carried
    along with the daily flows, so the trips are scanned once.
    """
    complete = ~F.col("ride_incomplete")
    same_side = ~F.coalesce("cross_river_trip", F.lit(False))
    departure = F.struct(
        "started_at", "ride_id", "start_station_name",
        F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"),
    )
    named = F.col("start_station_id").isNotNull() & F.col("start_station_name").isNotNull()

    def end(role: str, flow: Column, first: Column) -> Column:
        return F.struct(
            F.col(f"{role}_station_id").alias("station_id"),
            F.col(f"{role}_station_name").alias("station"),
            flow.alias("net_flow"),
            first.alias("first"),
        )

    ends = F.array(
        end("start", F.when(complete, -1), F.when(named, departure)),
        end("end", F.when(complete & same_side, 1), F.when(F.lit(False), departure)),
    )
    daily = (
        trips.select("date", F.inline(ends))
        .where("net_flow is not null or first is not null")
        .groupBy("station_id", "station", "date")
        .agg(F.sum("net_flow").alias("net_flow"), F.min("first").alias("first"))
    )
    figures = summarize_imbalance(daily, threshold, F.min("first").alias("first"))
    first = F.min("first").over(Window.partitionBy("station_id"))
    return figures.withColumn("first", first).where("days_observed > 0").select(
        "station_id",
        "station",
        "avg_daily_net_flow",
        "worst_deficit_day",
        "best_surplus_day",
        "days_observed",
        "station_type",
        "first.lat",
        "first.lng",
        F.when(F.col("first").isNotNull(), region_of(F.col("station_id"))).alias("region"),
    )


def deficit_stations(trips: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Chronic-deficit stations with their worst weekday hour."""
    deficit = station_imbalance(trips, threshold, ordered=False).where(
        F.col("station_type") == "Chronic Deficit"
    )
    matrix = station_hourly_matrix(station_hourly_net_flow(trips), ordered=False).select(
        F.col("station_id").alias("_m_id"),
        F.col("station").alias("_m_name"),
        "worst_hour",
        "worst_hour_net_flow",
        "total_daily_net_flow",
    )
    cond = (deficit["station_id"] == matrix["_m_id"]) & (deficit["station"] == matrix["_m_name"])
    return deficit.join(matrix, cond, "left").select(
        "station_id",
        "station",
        "avg_daily_net_flow",
        "days_observed",
        "worst_hour",
        "worst_hour_net_flow",
        "total_daily_net_flow",
    )


def segment_contrast(trips: DataFrame) -> DataFrame:
    """Casual against member riders: duration and round-trip contrasts.

    Ratios use the unrounded means and rates, formed exactly from integer
    sums; a value is NULL when its denominator is zero or missing.
    """
    seg = F.col("member_casual")
    casual = seg == "casual"
    member = seg == "member"
    agg = trips.agg(
        *conditional_mean("duration_min", casual & normal(), 1, "casual_avg_duration_min"),
        *conditional_mean("duration_min", member & normal(), 1, "member_avg_duration_min"),
        F.count_if(casual).alias("_nc"),
        F.count_if(member).alias("_nm"),
        F.count_if(casual & F.col("round_trip")).alias("_rc"),
        F.count_if(member & F.col("round_trip")).alias("_rm"),
    )

    def big(name):
        return F.col(name).cast("decimal(38,0)")

    sc, nc = big("_casual_avg_duration_min_sum"), big("_casual_avg_duration_min_n")
    sm, nm = big("_member_avg_duration_min_sum"), big("_member_avg_duration_min_n")
    longer = round_ratio((sc * nm - nc * sm) * 100, nc * sm, 1)
    ratio = round_ratio(big("_rc") * big("_nm"), big("_nc") * big("_rm"), 2)
    return agg.select(
        finish_mean("casual_avg_duration_min", 1),
        finish_mean("member_avg_duration_min", 1),
        F.when(nc > 0, longer).alias("duration_pct_longer"),
        percent(F.col("_rc"), F.col("_nc"), 2).alias("casual_round_trip_pct"),
        percent(F.col("_rm"), F.col("_nm"), 2).alias("member_round_trip_pct"),
        ratio.alias("round_trip_rate_ratio"),
    )

