"""Rider-segment reports: how members and casual riders use the network.

The reports look alike but filter differently; each measure states its own
subset. Means are taken over integer hundredths and rounded half away from
zero on the exact ratio (see ``tripflow.functions.rounding``), so results do
not depend on how rows are spread over partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.rounding import hundredths, mean_of_hundredths, percent, round_ratio


def sum_hundredths(column: str, where: Column | None = None) -> Column:
    """Sum of a two-decimal column in hundredths, over rows meeting ``where``."""
    value = hundredths(F.col(column))
    return F.sum(value if where is None else F.when(where, value))


def count_values(column: str, where: Column | None = None) -> Column:
    """Number of values that ``sum_hundredths`` adds up."""
    value = hundredths(F.col(column))
    return F.count(value if where is None else F.when(where, value))


def conditional_mean(column: str, where: Column | None, places: int, alias: str) -> list[Column]:
    """Aggregates for a filtered mean: the summed hundredths and the count."""
    return [
        sum_hundredths(column, where).alias(f"_{alias}_sum"),
        count_values(column, where).alias(f"_{alias}_n"),
    ]


def finish_mean(alias: str, places: int) -> Column:
    return mean_of_hundredths(F.col(f"_{alias}_sum"), F.col(f"_{alias}_n"), places).alias(alias)


def normal() -> Column:
    """Rides of normal length (not above the duration cutoff)."""
    return ~F.col("duration_outlier")


def complete() -> Column:
    """Rides that ended at a station."""
    return ~F.col("ride_incomplete")


def one_way() -> Column:
    """Complete rides that are not round trips."""
    return complete() & ~F.col("round_trip")


def hourly_demand(trips: DataFrame, ordered: bool = True) -> DataFrame:
    """Rides and mean duration by start hour and segment, complete normal rides only."""
    kept = trips.where(complete() & normal())
    agg = kept.groupBy("hour_of_day", "member_casual").agg(
        F.count(F.lit(1)).alias("rides"),
        *conditional_mean("duration_min", None, 1, "avg_duration_min"),
    )
    table = agg.select(
        "hour_of_day", "member_casual", "rides", finish_mean("avg_duration_min", 1)
    )
    return table.orderBy("hour_of_day", "member_casual") if ordered else table


def rider_segment_summary(trips: DataFrame) -> DataFrame:
    """Thirteen behaviour measures per segment, three of them shares of grand totals."""
    agg = trips.groupBy("member_casual").agg(
        F.count(F.lit(1)).alias("total_rides"),
        *conditional_mean("duration_min", None, 1, "avg_duration_min"),
        *conditional_mean("duration_min", normal(), 1, "avg_duration_excl_outliers"),
        *conditional_mean("distance_km", one_way(), 2, "avg_distance_km"),
        *conditional_mean("speed_kmh", complete() & normal(), 2, "avg_speed_kmh"),
        F.count_if(F.col("round_trip")).alias("round_trips"),
        F.count_if(F.col("cross_river_trip")).alias("cross_river_rides"),
    )
    everyone = Window.partitionBy()
    total = F.col("total_rides")
    return agg.select(
        "member_casual",
        "total_rides",
        percent(total, F.sum(total).over(everyone), 1).alias("pct_of_total"),
        finish_mean("avg_duration_min", 1),
        finish_mean("avg_duration_excl_outliers", 1),
        finish_mean("avg_distance_km", 2),
        round_ratio(F.col("_avg_distance_km_sum"), F.lit(100), 2).alias("total_distance_km"),
        finish_mean("avg_speed_kmh", 2),
        "round_trips",
        percent(F.col("round_trips"), total, 2).alias("round_trip_pct"),
        percent(F.col("round_trips"), F.sum("round_trips").over(everyone), 2).alias(
            "pct_of_all_round_trips"
        ),
        "cross_river_rides",
        percent(F.col("cross_river_rides"), total, 2).alias("cross_river_pct"),
        percent(F.col("cross_river_rides"), F.sum("cross_river_rides").over(everyone), 2).alias(
            "pct_of_all_cross_river_rides"
        ),
    )


def day_of_week_behavior(trips: DataFrame, ordered: bool = True) -> DataFrame:
    """Rides, mean duration (normal rides) and mean distance (one-way complete rides)."""
    agg = trips.groupBy("day_name", "day_of_week", "member_casual").agg(
        F.count(F.lit(1)).alias("rides"),
        *conditional_mean("duration_min", normal(), 1, "avg_duration_min"),
        *conditional_mean("distance_km", one_way(), 2, "avg_distance_km"),
    )
    table = agg.select(
        "day_name",
        "day_of_week",
        "member_casual",
        "rides",
        finish_mean("avg_duration_min", 1),
        finish_mean("avg_distance_km", 2),
    )
    return table.orderBy("day_of_week", "member_casual") if ordered else table


def cross_river_summary(trips: DataFrame, ordered: bool = True) -> DataFrame:
    """Cross-river and local rides by segment, with three kinds of share.

    Distance uses complete rides, round trips included.
    """
    agg = trips.groupBy("cross_river_trip", "member_casual").agg(
        F.count(F.lit(1)).alias("rides"),
        *conditional_mean("duration_min", normal(), 1, "avg_duration_min"),
        *conditional_mean("distance_km", complete(), 2, "avg_distance_km"),
    )
    rides = F.col("rides")
    table = agg.select(
        "cross_river_trip",
        "member_casual",
        "rides",
        percent(rides, F.sum(rides).over(Window.partitionBy()), 2).alias("pct_of_all_rides"),
        percent(rides, F.sum(rides).over(Window.partitionBy("member_casual")), 2).alias(
            "pct_of_rider_type"
        ),
        percent(rides, F.sum(rides).over(Window.partitionBy("cross_river_trip")), 2).alias(
            "pct_of_cross_river_group"
        ),
        finish_mean("avg_duration_min", 1),
        finish_mean("avg_distance_km", 2),
    )
    return table.orderBy("cross_river_trip", "member_casual") if ordered else table
