"""Bikes over time: how long they stood before a departure, and how many are on the road.

Both jobs put rides in order of time. To keep a busy station or region from being
sorted in one task, events are ordered within an hour or quarter-hour only, and what
is known at its end is carried on over the few rows that sum up each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.regions import region_of

QUARTER_US = 15 * 60 * 1_000_000
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def idle_time_before_departure(trips: DataFrame) -> DataFrame:
    """For every departure, the last arrival at its station and the minutes since then.

    An arrival is a complete ride's end, if later than its own start. One at the very
    moment of the departure counts. NULL where no bike has arrived before.
    """
    arrives = ~F.col("ride_incomplete") & (F.col("ended_at") > F.col("started_at"))
    nothing = F.lit(None)
    events = F.array(
        F.struct(
            F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"),
            F.col("ride_id").alias("ride_id"), F.lit(True).alias("leaves"),
            nothing.cast("timestamp_ntz").alias("arrived_at"),
        ),
        F.struct(
            F.when(arrives, F.col("end_station_id")).alias("station_id"), F.col("ended_at").alias("at"),
            nothing.cast("string").alias("ride_id"), F.lit(False).alias("leaves"),
            F.col("ended_at").alias("arrived_at"),
        ),
    )
    hour = ["station_id", "day", "hour"]
    moves = (
        trips.select(F.inline(events)).where("station_id IS NOT NULL")
        .withColumns({"day": F.to_date("at"), "hour": F.hour("at")})
    )
    earlier = Window.partitionBy("station_id").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        moves.groupBy(*hour).agg(F.max("arrived_at").alias("last"))
        .withColumn("arrived_at", F.max("last").over(earlier))
        .where("arrived_at IS NOT NULL")
        .select(*hour, F.col("arrived_at").alias("at"), "arrived_at", F.lit(False).alias("leaves"))
    )
    # The frame ends with all events of the same moment.
    so_far = Window.partitionBy(*hour).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max("arrived_at").over(so_far)
    minutes = F.timestamp_diff("MICROSECOND", F.col("last_arrival_at"), F.col("started_at")) / 6e7
    return (
        moves.unionByName(carried, allowMissingColumns=True)
        .withColumn("last_arrival_at", last)
        .where("leaves")
        .select("ride_id", "station_id", F.col("at").alias("started_at"), "last_arrival_at")
        .withColumn("idle_min", minutes)
    )


def rides_under_way(trips: DataFrame) -> DataFrame:
    """Rides on the road in each quarter-hour and region, and the most at one moment.

    A ride is under way from its start up to, not including, its end. Its region is that
    of the station it started from, NULL without one. Rides aren't copied into the
    quarter-hours they touch: starts and ends are counted and summed up over time.
    """
    def quarter(time: str, earlier_us: int = 0):
        since = F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col(time)) - earlier_us
        return F.floor(since / QUARTER_US)

    # An end on the boundary belongs to the quarter-hour before it.
    events = F.array(
        F.struct(quarter("started_at").alias("quarter"), F.col("started_at").alias("at"), F.lit(1).alias("started"), F.lit(1).alias("change")),
        F.struct(quarter("ended_at", 1).alias("quarter"), F.col("ended_at").alias("at"), F.lit(0).alias("started"), F.lit(-1).alias("change")),
    )
    moments = (
        trips.where("ended_at > started_at")
        .select(region_of(F.col("start_station_id")).alias("region"), F.inline(events))
        .groupBy("region", "quarter", "at")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
    )
    within = Window.partitionBy("region", "quarter").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    quarters = (
        moments.withColumn("level", F.sum("change").over(within))
        .groupBy("region", "quarter")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"), F.max("level").alias("highest"))
    )
    order = Window.partitionBy("region").orderBy("quarter")
    after = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0))
    levels = quarters.withColumns({"after": after, "next": F.lead("quarter").over(order)})
    before = F.col("after") - F.col("change")
    busy = levels.select(
        "region", "quarter", (before + F.col("started")).alias("rides"),
        (before + F.greatest("highest", F.lit(0))).alias("peak_rides"),
    )
    # Quarter-hours in which nothing starts or ends, but rides go on.
    quiet = levels.where("after > 0 AND next > quarter + 1").select(
        "region", F.explode(F.sequence(F.col("quarter") + 1, F.col("next") - 1)).alias("quarter"),
        F.col("after").alias("rides"), F.col("after").alias("peak_rides"),
    )
    start = F.timestamp_add("MINUTE", (F.col("quarter") * 15).cast("int"), F.expr(EPOCH))
    return busy.unionByName(quiet).where("rides > 0").select(
        start.alias("quarter_start"), "region", "rides", "peak_rides"
    )
