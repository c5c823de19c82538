"""Stations and their figures over days: names with history, recovery, drill-down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.regions import region_of
from tripflow.functions.rounding import hundredths, mean_of_hundredths, round_ratio


def station_history(rides: DataFrame) -> DataFrame:
    """Which name each station id bore from when to when.

    A day's name is the one seen most often that day at either end of a ride, the
    smallest if equal. A period lasts until the day before the next name's first day;
    the last one is open.
    """
    ends = F.array(*[
        F.struct(F.col(f"{end}_station_id").alias("station_id"), F.trim(f"{end}_station_name").alias("station_name"))
        for end in ("start", "end")
    ])
    names = (
        rides.select(F.to_date("started_at").alias("day"), F.inline(ends))
        .where("station_id IS NOT NULL AND station_name IS NOT NULL AND day IS NOT NULL")
        .groupBy("station_id", "day", "station_name").agg((-F.count("*")).alias("less"))
        .groupBy("station_id", "day").agg(F.min(F.struct("less", "station_name")).alias("most"))
        .select("station_id", "day", "most.station_name")
    )
    days = Window.partitionBy("station_id").orderBy("day")
    changes = names.withColumn("before", F.lag("station_name").over(days)).where(
        "before IS NULL OR before != station_name"
    )
    return changes.select(
        "station_id", "station_name", F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(days), 1).alias("valid_to"),
    )


def daily_imbalance_recovery(trips: DataFrame) -> DataFrame:
    """How far out of balance each station gets on weekdays, and what is left at night.

    Complete rides take a bike from their origin and, on this side of the river, bring
    one to their destination, both in the hour they start. ``recovered_pct`` is the part
    of the greatest imbalance that is gone after the last hour.
    """
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.lit(-1).alias("change")),
        F.struct(F.when(~F.col("cross_river_trip"), F.col("end_station_id")).alias("station_id"), F.lit(1).alias("change")),
    )
    hours = (
        trips.where("is_weekday AND NOT ride_incomplete")
        .select("date", "hour_of_day", F.inline(ends))
        .where("station_id IS NOT NULL")
        .groupBy("station_id", "date", "hour_of_day").agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("station_id", "date").orderBy("hour_of_day").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        hours.withColumn("balance", F.sum("change").over(so_far))
        .groupBy("station_id", "date")
        .agg(F.max(F.abs("balance")).alias("peak"), F.abs(F.sum("change")).alias("closing"))
    )
    sums = days.groupBy("station_id").agg(
        F.count("*").alias("days_observed"), F.sum("peak").alias("peak"), F.sum("closing").alias("closing")
    )
    n, peak, closing = F.col("days_observed"), F.col("peak"), F.col("closing")
    return sums.select(
        "station_id", "days_observed",
        round_ratio(peak, n, 2).alias("avg_peak_imbalance"), round_ratio(closing, n, 2).alias("avg_closing_imbalance"),
        round_ratio(100 * (peak - closing), peak, 2).alias("recovered_pct"),
    )


PLACES = {"network": [], "region": ["region"], "station": ["region", "station_id"]}
TIMES = {"period": [], "day": ["date"], "hour": ["date", "hour_of_day"]}


def departure_subtotals(trips: DataFrame) -> DataFrame:
    """Departures at every level of place and time, for drilling down.

    Rides are counted per station and hour first, so only these counts are repeated for
    the nine combinations of levels. Columns that a level doesn't use are NULL.
    """
    station = F.col("start_station_id").alias("station_id")
    usual = F.when(~F.col("duration_outlier"), hundredths(F.col("duration_min")))
    counts = trips.groupBy(station, "date", "hour_of_day").agg(
        F.count("*").alias("rides"), F.count_if(F.col("member_casual") == "member").alias("member_rides"),
        F.sum(usual).alias("duration"), F.count(usual).alias("timed"),
    ).withColumn("region", region_of(F.col("station_id")))
    columns = ["region", "station_id", "date", "hour_of_day"]
    levels = [[*place, *time] for place in PLACES.values() for time in TIMES.values()]

    def level(deepest: str, middle: str, names: dict) -> F.Column:
        top, mid, low = names
        return F.when(F.grouping(deepest) == 0, low).when(F.grouping(middle) == 0, mid).otherwise(top)

    totals = counts.groupingSets(levels, *columns).agg(
        F.sum("rides").alias("rides"), F.sum("member_rides").alias("member_rides"),
        mean_of_hundredths(F.sum("duration"), F.sum("timed"), 1).alias("avg_duration_min"),
        level("station_id", "region", PLACES).alias("place_level"), level("hour_of_day", "date", TIMES).alias("time_level"),
    )
    return totals.select(
        "place_level", "region", "station_id", "time_level", "date", "hour_of_day",
        "rides", "member_rides", "avg_duration_min",
    )
