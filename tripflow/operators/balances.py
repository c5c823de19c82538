"""Planning bikes between stations: pair flows, opening stock, month against month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.rounding import hundredths, mean_of_hundredths


def origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Complete rides of each ordered pair of station ids, and the rides that came back.

    Rides are counted once per pair; the two directions then meet in a window
    of at most two rows, so no join is needed.
    """
    origin, destination = F.col("start_station_id"), F.col("end_station_id")
    usual = F.when(~F.col("duration_outlier"), F.col("duration_min"))
    pairs = (
        trips.where(~F.col("ride_incomplete") & origin.isNotNull() & destination.isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(F.col("member_casual") == "member").alias("member_rides"),
            mean_of_hundredths(F.sum(hundredths(usual)), F.count(usual), 1).alias("avg_duration_min"),
        )
    )
    both_ways = Window.partitionBy(F.least(origin, destination), F.greatest(origin, destination))
    rides = F.col("rides")
    returned = F.when(origin == destination, rides).otherwise(F.sum(rides).over(both_ways) - rides)
    return pairs.withColumn("return_rides", returned).withColumn(
        "net_rides", rides - F.col("return_rides")
    )


def station_opening_stock(trips: DataFrame) -> DataFrame:
    """Bikes each station id must hold at the start so that it never runs empty.

    A departure takes a bike when the ride starts, an arrival on this side of
    the river adds one when it ends; events of one instant count together. The
    balance is summed within each hour first and then over the hours, so a
    busy station's events are never sorted in one task.
    """
    events = F.array(
        F.struct(
            F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"),
            F.lit(1).alias("departures"), F.lit(0).alias("arrivals"),
        ),
        F.struct(
            F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"),
            F.lit(0).alias("departures"), (~F.col("cross_river_trip")).cast("int").alias("arrivals"),
        ),
    )
    counts = [F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")]
    change = F.col("arrivals") - F.col("departures")
    hour = ["station_id", "day", "hour"]
    within_hour = Window.partitionBy(*hour).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier_hours = (
        Window.partitionBy("station_id").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    )
    hours = (
        trips.where(~F.col("ride_incomplete"))
        .select(F.inline(events))
        .where("station_id IS NOT NULL AND departures + arrivals > 0")
        .groupBy("station_id", "at")
        .agg(*counts)
        .select("*", F.to_date("at").alias("day"), F.hour("at").alias("hour"))
        .withColumn("level", F.sum(change).over(within_hour))
        .groupBy(*hour)
        .agg(*counts, F.min(F.struct("level", "at")).alias("low"))
        .withColumn("before", F.coalesce(F.sum(change).over(earlier_hours), F.lit(0)))
    )
    lowest = F.min(F.struct((F.col("before") + F.col("low.level")).alias("level"), F.col("low.at")))
    short = F.col("low.level") < 0
    return hours.groupBy("station_id").agg(*counts, lowest.alias("low")).select(
        "station_id", "departures", "arrivals", change.alias("net_flow"),
        F.when(short, -F.col("low.level")).otherwise(0).alias("opening_bikes_needed"),
        F.when(short, F.col("low.at")).alias("lowest_at"),
    )


def station_imbalance_change(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Two months' imbalance tables side by side, and which stations became chronic.

    A station is an (id, name) pair, where NULL equals NULL; one that is
    missing from a month has NULL there.
    """
    measures = ["avg_daily_net_flow", "station_type"]

    def of_month(table: DataFrame, month: str) -> DataFrame:
        return table.select("station_id", "station", *[F.col(m).alias(f"{month}_{m}") for m in measures])

    both = of_month(previous, "previous").unionByName(
        of_month(current, "current"), allowMissingColumns=True
    )
    columns = [f"{month}_{m}" for m in measures for month in ("previous", "current")]
    rows = both.groupBy("station_id", "station").agg(*[F.max(c).alias(c) for c in columns])
    before, now = F.col("previous_station_type"), F.col("current_station_type")
    difference = hundredths(F.col(columns[1])) - hundredths(F.col(columns[0]))
    chronic = F.coalesce(now.isin("Chronic Deficit", "Chronic Surplus"), F.lit(False))
    return rows.select(
        "station_id", "station", *columns[:2], (difference / 100.0).alias("change"), *columns[2:],
        (chronic & ~now.eqNullSafe(before)).alias("newly_chronic"),
    )
