"""Days on which a station's level of demand changes lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUT_WEIGHT = 5.0
EQUAL = 1e-9


def best_cuts(counts: np.ndarray, weight: float = CUT_WEIGHT) -> list[int]:
    """Where to cut a series of daily counts into stretches of one level each.

    The cuts make the squared differences from the stretches' means, plus a price per
    cut, the least. The price grows with the series' ordinary change from day to day. Of
    equal costs, fewer cuts win, then earlier ones.
    """
    n = len(counts)
    if n < 2:
        return []
    price = weight * float(np.mean(np.diff(counts) ** 2)) / 2 * np.log(n)
    sums = np.concatenate([[0.0], np.cumsum(counts)])
    squares = np.concatenate([[0.0], np.cumsum(counts.astype(float) ** 2)])
    scale = EQUAL * max(1.0, squares[-1] - sums[-1] ** 2 / n)
    # From the end: the least cost of the days from i on, its cuts and where the next one is.
    cost, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        totals = np.maximum(spread, 0) + cost[ends] + price * (ends < n)
        number = cuts[ends] + (ends < n)
        equal = np.flatnonzero(totals <= totals.min() + scale)
        best = equal[np.argmin(number[equal])]
        cost[i], cuts[i], following[i] = totals[best], number[best], ends[best]
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def station_demand_shifts(trips: DataFrame) -> DataFrame:
    """Each lasting change of a station's weekday departures, with the levels around it.

    The series covers all days from Monday to Friday between the table's first and last
    date, 0 where a station had no ride. A task gets one station's daily counts.
    """
    span = trips.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("date"))
    days = days.where(F.weekday("date") < 5).agg(F.array_sort(F.collect_list("date")).alias("days"))
    counts = (
        trips.where(F.col("start_station_id").isNotNull() & (F.weekday("date") < 5))
        .groupBy(F.col("start_station_id").alias("station_id"), "date").agg(F.count("*").alias("rides"))
        .groupBy("station_id").agg(F.map_from_entries(F.collect_list(F.struct("date", "rides"))).alias("by_day"))
    )
    # One row holds the calendar, which all stations share.
    series = counts.join(F.broadcast(days)).select(
        "station_id", "days", F.transform("days", lambda d: F.coalesce(F.col("by_day")[d], F.lit(0))).alias("counts")
    )

    @F.pandas_udf("array<struct<at: int, mean_before: double, mean_after: double>>")
    def changes(counts: pd.Series) -> pd.Series:
        def found(series) -> list[dict]:
            values = np.array(series, float)
            edges = [0, *best_cuts(values), len(values)]
            return [
                {"at": b, "mean_before": float(values[a:b].mean()), "mean_after": float(values[b:c].mean())}
                for a, b, c in zip(edges, edges[1:], edges[2:])
            ]

        return counts.map(found)

    cuts = series.select("station_id", "days", F.explode(changes("counts")).alias("cut"))
    return cuts.select(
        "station_id", F.element_at("days", F.col("cut.at") + 1).alias("changed_on"), "cut.mean_before", "cut.mean_after"
    )
