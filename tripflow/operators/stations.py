"""Station sets and station dimension tables.

Stations are few compared with rides, so every job here reduces rides to
station-level rows with one map-side-combined aggregation before anything
else happens. Set operations are written as one aggregation over the values
of both roles with a flag per role, rather than as pairwise set operators,
so each needs a single shuffle of already-reduced rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.regions import region_of

_ATTRIBUTE_COLUMN = {
    ("start", "name"): "start_station_name",
    ("start", "id"): "start_station_id",
    ("end", "name"): "end_station_name",
    ("end", "id"): "end_station_id",
}


def station_roles(df: DataFrame, by: str = "name") -> DataFrame:
    """One row per non-NULL value with whether it occurs as origin and as destination."""
    if by not in ("name", "id"):
        raise ValueError("by must be 'name' or 'id'")
    values = F.array(
        F.struct(F.col(_ATTRIBUTE_COLUMN[("start", by)]).alias("value"), F.lit(True).alias("origin")),
        F.struct(F.col(_ATTRIBUTE_COLUMN[("end", by)]).alias("value"), F.lit(False).alias("origin")),
    )
    return (
        df.select(F.inline(values))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.bool_or(F.col("origin")).alias("is_origin"),
            F.bool_or(~F.col("origin")).alias("is_destination"),
        )
    )


def common_stations(df: DataFrame, by: str = "name") -> DataFrame:
    """Values seen both as origin and as destination."""
    roles = station_roles(df, by)
    return roles.where(F.col("is_origin") & F.col("is_destination")).select("value")


def start_only_stations(df: DataFrame, by: str = "name") -> DataFrame:
    """Origins that are never destinations."""
    roles = station_roles(df, by)
    return roles.where(F.col("is_origin") & ~F.col("is_destination")).select("value")


def end_only_stations(df: DataFrame, by: str = "name") -> DataFrame:
    """Destinations that are never origins."""
    roles = station_roles(df, by)
    return roles.where(~F.col("is_origin") & F.col("is_destination")).select("value")


def station_cardinality(df: DataFrame) -> DataFrame:
    """Counts of start, end, shared, start-only and end-only names (NULL excluded)."""
    roles = station_roles(df, "name")
    o = F.col("is_origin")
    d = F.col("is_destination")
    return roles.agg(
        F.count_if(o).alias("start_names"),
        F.count_if(d).alias("end_names"),
        F.count_if(o & d).alias("common_names"),
        F.count_if(o & ~d).alias("start_only_names"),
        F.count_if(~o & d).alias("end_only_names"),
    )


def approx_station_cardinality(df: DataFrame) -> DataFrame:
    """Distinct counts of start, end and end-only ids.

    Rides are first reduced to one row per id with its roles, so memory grows
    with the stations only. A difference of sketches would be cheaper still,
    but misses a small end-only set beside many start ids.
    """
    roles = station_roles(df, "id")
    return roles.agg(
        F.count_if("is_origin").alias("start_ids"),
        F.count_if("is_destination").alias("end_ids"),
        F.count_if(~F.col("is_origin")).alias("end_only_ids"),
    )


def station_lookup(df: DataFrame) -> DataFrame:
    """Distinct non-NULL (id, name) pairs seen at either end."""
    pairs = F.array(
        F.struct(
            F.col("start_station_id").alias("station_id"),
            F.col("start_station_name").alias("station_name"),
        ),
        F.struct(
            F.col("end_station_id").alias("station_id"),
            F.col("end_station_name").alias("station_name"),
        ),
    )
    return (
        df.select(F.inline(pairs))
        .where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
        .distinct()
    )


def distinct_stations(df: DataFrame) -> DataFrame:
    """Distinct (role, attribute, value) over both ends; NULL is a value of its own."""
    entries = F.array(
        *[
            F.struct(
                F.lit(role).alias("role"),
                F.lit(attribute).alias("attribute"),
                F.col(column).alias("value"),
            )
            for (role, attribute), column in _ATTRIBUTE_COLUMN.items()
        ]
    )
    return df.select(F.inline(entries)).distinct()


def station_region(df: DataFrame) -> DataFrame:
    """Region of every station id seen at either end."""
    ids = F.array(F.col("start_station_id"), F.col("end_station_id"))
    return (
        df.select(F.explode(ids).alias("station_id"))
        .where(F.col("station_id").isNotNull())
        .distinct()
        .withColumn("region", region_of(F.col("station_id")))
    )


def start_station_dim(trips: DataFrame) -> DataFrame:
    """One row per origin id from its earliest ride by (started_at, ride_id)."""
    first = F.min(
        F.struct(
            F.col("started_at"),
            F.col("ride_id"),
            F.col("start_station_name").alias("name"),
            F.col("start_lat").alias("lat"),
            F.col("start_lng").alias("lng"),
        )
    )
    return (
        trips.where(F.col("start_station_id").isNotNull() & F.col("start_station_name").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(first.alias("_first"))
        .select(
            "station_id",
            F.col("_first.name").alias("station_name"),
            F.col("_first.lat").alias("lat"),
            F.col("_first.lng").alias("lng"),
            region_of(F.col("station_id")).alias("region"),
        )
    )


def end_station_dim(trips: DataFrame) -> DataFrame:
    """One row per destination id from its northernmost arrival.

    Greatest ``end_lat`` wins, NULL latitudes last, then the smallest
    ride_id, then the smallest ``end_lng``.
    """
    lat = F.col("end_lat")
    best = F.min(
        F.struct(
            lat.isNull().alias("no_lat"),
            (-lat).alias("neg_lat"),
            F.col("ride_id"),
            F.col("end_lng").alias("lng"),
            lat.alias("lat"),
            F.col("end_station_name").alias("name"),
        )
    )
    return (
        trips.where(F.col("end_station_id").isNotNull() & F.col("end_station_name").isNotNull())
        .groupBy(F.col("end_station_id").alias("station_id"))
        .agg(best.alias("_best"))
        .select(
            "station_id",
            F.col("_best.name").alias("station_name"),
            F.col("_best.lat").alias("lat"),
            F.col("_best.lng").alias("lng"),
            region_of(F.col("station_id")).alias("region"),
        )
    )


def station_dimensions(trips: DataFrame) -> DataFrame:
    """Both station tables stacked, with a ``role`` column ('start' or 'end').

    Rows are those of ``start_station_dim`` and ``end_station_dim``, but one pass
    over the trips finds them all: an entry's ``rank`` holds what its role
    orders by, and NULL where only the other role does.
    """

    def entry(role: str, *rank: Column) -> Column:
        name, lat, lng = (F.col(f"{role}_{c}") for c in ("station_name", "lat", "lng"))
        chosen = F.struct(
            F.struct(*[r.alias(f"r{i}") for i, r in enumerate(rank)]).alias("rank"),
            name.alias("station_name"), lat.alias("lat"), lng.alias("lng"),
        )
        return F.struct(
            F.lit(role).alias("role"), F.col(f"{role}_station_id").alias("station_id"), chosen.alias("chosen")
        )

    time_type = trips.schema["started_at"].dataType
    no_number, no_time = F.lit(None).cast("double"), F.lit(None).cast(time_type)
    start = entry("start", F.lit(False), no_number, F.col("started_at"), F.col("ride_id"), no_number)
    end = entry("end", F.col("end_lat").isNull(), -F.col("end_lat"), no_time, F.col("ride_id"), F.col("end_lng"))
    return (
        trips.select(F.inline(F.array(start, end)))
        .where("station_id is not null and chosen.station_name is not null")
        .groupBy("role", "station_id")
        .agg(F.min("chosen").alias("chosen"))
        .select(
            "role", "station_id", "chosen.station_name", "chosen.lat", "chosen.lng",
            region_of(F.col("station_id")).alias("region"),
        )
    )
