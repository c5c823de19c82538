"""Station flow reports: where bikes pile up and where they run out.

All reports count first and join afterwards: trip rows are reduced to one row
per (direction, station, time bucket) in a single pass with map-side partial
aggregation, so only aggregated rows are shuffled and a busy hub costs no
more than any other station. Arrivals are bucketed by the ride's start date
and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.calendar import HOUR_LABELS
from tripflow.functions.rounding import percent, round_ratio

DEFAULT_THRESHOLD = 5


def _counts_by_name(
    trips: DataFrame, bucket: str, departures: dict[str, Column], arrivals: dict[str, Column]
) -> DataFrame:
    """Rides per (station id, station name, bucket), in one scan.

    Each entry of ``departures`` and ``arrivals`` becomes a column that counts
    the rides meeting its condition, at their origin or their destination.
    """
    names = [*departures, *arrivals]

    def end(role: str, conditions: dict[str, Column]) -> Column:
        met = [F.coalesce(conditions.get(n, F.lit(False)), F.lit(False)) for n in names]
        return F.struct(
            F.col(f"{role}_station_id").alias("station_id"),
            F.col(f"{role}_station_name").alias("station"),
            *[m.cast("int").alias(n) for n, m in zip(names, met)],
        )

    return (
        trips.select(bucket, F.inline(F.array(end("start", departures), end("end", arrivals))))
        .where(" + ".join(names) + " > 0")
        .groupBy("station_id", "station", bucket)
        .agg(*[F.sum(n).alias(n) for n in names])
    )


def align_flows(by_name: DataFrame, bucket: str) -> DataFrame:
    """Pair departures and arrivals on station id and bucket.

    ``by_name`` has one row per station id, name and bucket. Departures under
    one name pair with arrivals under any, and the row takes the departures'
    name; a side without a partner keeps its own name and gets 0 opposite.
    NULL ids never pair. Identical rows are kept once. A station has few
    names, so its lists stay short.
    """
    names = F.collect_list(F.struct("station", "outbound", "inbound"))
    stations = by_name.groupBy("station_id", bucket).agg(names.alias("names"))

    def flow(station: Column, outbound: Column, inbound: Column) -> Column:
        return F.struct(station.alias("station"), outbound.alias("outbound"), inbound.alias("inbound"))

    none = F.lit(0).cast("long")
    gone = F.filter("names", lambda x: x.outbound > 0)
    come = F.filter("names", lambda x: x.inbound > 0)
    paired = F.flatten(
        F.transform(gone, lambda g: F.transform(come, lambda c: flow(g.station, g.outbound, c.inbound)))
    )
    alone = F.concat(
        F.transform(gone, lambda g: flow(g.station, g.outbound, none)),
        F.transform(come, lambda c: flow(c.station, none, c.inbound)),
    )
    can_pair = (
        F.col("station_id").isNotNull() & F.col(bucket).isNotNull() & (F.size(gone) > 0) & (F.size(come) > 0)
    )
    rows = F.array_distinct(F.when(can_pair, paired).otherwise(alone))
    return stations.select("station_id", bucket, F.inline(rows)).select(
        "station_id", "station", bucket, "outbound", "inbound",
        (F.col("inbound") - F.col("outbound")).alias("net_flow"),
    )


def station_daily_net_flow(trips: DataFrame, ordered: bool = True) -> DataFrame:
    """Departures (all rides), arrivals (complete rides) and net flow per station and day.

    Cross-river arrivals are included. Ordered by date, then net flow.
    """
    counts = _counts_by_name(
        trips, "date", {"outbound": F.lit(True)}, {"inbound": ~F.col("ride_incomplete")}
    )
    flows = align_flows(counts, "date")
    return flows.orderBy("date", "net_flow") if ordered else flows


def station_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Weekday net flow per station and start hour, summed over the period.

    Departures are complete rides, arrivals complete rides that stay on this
    side of the river.
    """
    weekday = trips.where(F.col("is_weekday"))
    complete = ~F.col("ride_incomplete")
    counts = _counts_by_name(
        weekday,
        "hour_of_day",
        {"outbound": complete},
        {"inbound": complete & ~F.col("cross_river_trip")},
    )
    return align_flows(counts, "hour_of_day")


def station_flow_ledger(trips: DataFrame) -> DataFrame:
    """Daily net flow per (station id, name, date) from stacked entries.

    Each complete ride gives -1 to its origin and, unless it crosses the
    river, +1 to its destination. Groups whose entries cancel still appear.
    """
    complete = trips.where(~F.col("ride_incomplete"))
    entries = F.array(
        F.struct(
            F.col("start_station_id").alias("station_id"),
            F.col("start_station_name").alias("station"),
            F.col("date").alias("date"),
            F.lit(-1).alias("w"),
        ),
        F.struct(
            F.col("end_station_id").alias("station_id"),
            F.col("end_station_name").alias("station"),
            F.col("date").alias("date"),
            F.when(F.col("cross_river_trip"), F.lit(0)).otherwise(F.lit(1)).alias("w"),
        ),
    )
    return (
        complete.select(F.inline(entries))
        .where(F.col("w") != 0)
        .groupBy("station_id", "station", "date")
        .agg(F.sum("w").cast("long").alias("net_flow"))
    )


def summarize_imbalance(
    daily: DataFrame, threshold: float = DEFAULT_THRESHOLD, *further: Column
) -> DataFrame:
    """Mean, worst and best daily flow per station, with a chronic class.

    The mean is over days with activity; the class uses the unrounded mean,
    compared exactly as ``total <= -threshold * days``. A day whose flow is NULL
    had no activity. Aggregates in ``further`` are appended.
    """
    agg = daily.groupBy("station_id", "station").agg(
        F.sum("net_flow").alias("_total"),
        F.min("net_flow").cast("long").alias("worst_deficit_day"),
        F.max("net_flow").cast("long").alias("best_surplus_day"),
        F.count("net_flow").alias("days_observed"),
        *further,
    )
    total = F.col("_total")
    days = F.col("days_observed")
    station_type = (
        F.when(total <= -F.lit(threshold) * days, "Chronic Deficit")
        .when(total >= F.lit(threshold) * days, "Chronic Surplus")
        .otherwise("Balanced")
    )
    return agg.select(
        "station_id",
        "station",
        round_ratio(total, days, 2).alias("avg_daily_net_flow"),
        "worst_deficit_day",
        "best_surplus_day",
        "days_observed",
        station_type.alias("station_type"),
        *agg.columns[6:],
    )


def station_imbalance(
    trips: DataFrame, threshold: float = DEFAULT_THRESHOLD, ordered: bool = True
) -> DataFrame:
    """Which stations chronically lose or gain bikes, ordered by mean flow."""
    table = summarize_imbalance(station_flow_ledger(trips), threshold)
    return table.orderBy("avg_daily_net_flow") if ordered else table


def chronic_deficit_trend(trips: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Daily departures, arrivals and net flow of the chronic-deficit stations.

    One scan counts both the flows and the ledger that tells which stations are
    chronic. A station id counts as chronic if it is so under any of its names.
    """
    complete = ~F.col("ride_incomplete")
    same_side = ~F.coalesce("cross_river_trip", F.lit(False))
    counts = _counts_by_name(
        trips,
        "date",
        {"outbound": F.lit(True), "lost": complete},
        {"inbound": complete, "gained": complete & same_side},
    )
    by_name = Window.partitionBy("station_id", "station")
    total = F.sum(F.col("gained") - F.col("lost")).over(by_name)
    days = F.count_if(F.col("gained") + F.col("lost") > 0).over(by_name)
    chronic = (days > 0) & (total <= -F.lit(threshold) * days)
    marked = (
        counts.where("station_id is not null")
        .withColumn("chronic", chronic)
        .withColumn("chronic", F.bool_or("chronic").over(Window.partitionBy("station_id")))
    )
    return align_flows(marked.where("chronic"), "date").orderBy("station_id", "date")


def station_hourly_matrix(hourly: DataFrame, ordered: bool = True) -> DataFrame:
    """Pivot hourly net flow into one row per station with 24 hour columns.

    ``total_daily_net_flow`` sums all rows, ``worst_hour_net_flow`` is the
    minimum, and ``worst_hour`` labels the earliest hour whose cell equals
    that minimum. A cell is the largest flow of its hour, NULL for an hour
    without activity.
    """
    hour = F.col("hour_of_day")
    flow = F.col("net_flow")
    cells = [F.max(F.when(hour == h, flow)).alias(label) for h, label in enumerate(HOUR_LABELS)]
    agg = hourly.groupBy("station_id", "station").agg(
        F.sum(flow).cast("long").alias("total_daily_net_flow"),
        F.min(flow).cast("long").alias("worst_hour_net_flow"),
        *cells,
    )
    position = F.array_position(
        F.array(*[F.col(f"`{label}`") for label in HOUR_LABELS]), F.col("worst_hour_net_flow")
    ).cast("int")
    labels = F.array(*[F.lit(label) for label in HOUR_LABELS])
    worst_hour = F.when(position > 0, F.element_at(labels, position))
    matrix = agg.select(
        "station_id",
        "station",
        "total_daily_net_flow",
        "worst_hour_net_flow",
        worst_hour.alias("worst_hour"),
        *[F.col(f"`{label}`").cast("long").alias(label) for label in HOUR_LABELS],
    )
    return matrix.orderBy("total_daily_net_flow") if ordered else matrix


def morning_peak_demand(
    trips: DataFrame, first_hour: int = 7, last_hour: int = 9, ordered: bool = True
) -> DataFrame:
    """Weekday peak departures per origin and hour, with each hour's share.

    The share's denominator is the station id's rides inside the same filter.
    """
    peak = trips.where(
        ~F.col("ride_incomplete")
        & F.col("is_weekday")
        & F.col("hour_of_day").between(first_hour, last_hour)
    )
    counts = peak.groupBy(
        F.col("start_station_id").alias("station_id"),
        F.col("start_station_name").alias("station"),
        "hour_of_day",
    ).agg(F.count(F.lit(1)).alias("rides"))
    per_station = Window.partitionBy("station_id")
    table = counts.select(
        "station_id",
        "station",
        "hour_of_day",
        "rides",
        percent(F.col("rides"), F.sum("rides").over(per_station), 1).alias(
            "percentage_of_station_rides"
        ),
    )
    return table.orderBy(F.col("rides").desc()) if ordered else table
