"""Cleaning and enrichment of raw trips.

Every function takes and returns a DataFrame and keeps every input row and
column; flags are added, never used to drop rows (the month filter is the one
exception). ``clean_trips`` chains the steps into the stored trip table.

Two steps depend on the whole month rather than on a single ride: the end-id
repair (a name's id may only be known from other rides) and the cross-river
flag (a destination is "across the river" when no ride of the month starts
there). Both read one small per-name table, built by one aggregation over the
station names at both ends and joined once; trip rows are never shuffled for
it when the table passes the broadcast size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.calendar import TIME_PATTERN, day_name, day_of_week
from tripflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from tripflow.functions.rounding import round_half_even
from tripflow.operators.sizing import broadcast_if_small
from tripflow.schema import FEATURE_COLUMNS

DEFAULT_MONTH = 9
DEFAULT_CUTOFF_MIN = 120.0


# --- row-local steps -------------------------------------------------------

def parse_timestamps(df: DataFrame, columns=("started_at", "ended_at")) -> DataFrame:
    """Turn text times into wall-clock timestamps.

    Text that is not a full date and time, or names one that doesn't exist, is an
    error, whatever the session's ANSI setting.
    """
    out = df
    for name in columns:
        text = F.col(name)
        time = F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))
        error = F.raise_error(F.concat(F.lit(f"{name} is no time: "), text))
        out = out.withColumn(name, F.when(text.isNotNull() & time.isNull(), error).otherwise(time))
    return out


def filter_month(raw: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Rides that start in ``month`` of any year; NULL starts drop."""
    return raw.where(F.month("started_at") == month)


def duration_minutes(started_at: Column, ended_at: Column) -> Column:
    """Elapsed minutes with fractional seconds, two decimals, ties to even."""
    seconds = F.timestamp_diff("MICROSECOND", started_at, ended_at) / 1e6
    return round_half_even(seconds / 60.0, 2)


def trip_duration(df: DataFrame, cutoff_min: float = DEFAULT_CUTOFF_MIN) -> DataFrame:
    """Add ``duration_min`` and ``duration_outlier`` (rounded value above cutoff)."""
    return df.withColumn(
        "duration_min", duration_minutes(F.col("started_at"), F.col("ended_at"))
    ).transform(lambda d: flag_duration_outlier(d, cutoff_min))


def flag_duration_outlier(df: DataFrame, cutoff_min: float = DEFAULT_CUTOFF_MIN) -> DataFrame:
    """``duration_min > cutoff``; never NULL."""
    return df.withColumn(
        "duration_outlier", F.coalesce(F.col("duration_min") > F.lit(cutoff_min), F.lit(False))
    )


def flag_incomplete(df: DataFrame) -> DataFrame:
    """A ride that never docked has no end station name."""
    return df.withColumn("ride_incomplete", F.col("end_station_name").isNull())


def calendar_features(df: DataFrame) -> DataFrame:
    """Start date, hour, Monday-based day number, day name and weekday flag."""
    start = F.col("started_at")
    return (
        df.withColumn("date", F.to_date(start))
        .withColumn("hour_of_day", F.hour(start))
        .withColumn("day_of_week", day_of_week(start))
        .withColumn("day_name", day_name(start))
        .withColumn("is_weekday", F.coalesce(F.col("day_of_week") < 5, F.lit(False)))
    )


def _incomplete(df: DataFrame) -> Column:
    if "ride_incomplete" in df.columns:
        return F.col("ride_incomplete")
    return F.col("end_station_name").isNull()


def trip_distance(df: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Great-circle km between start and end, two decimals; NULL if incomplete."""
    distance = haversine_km(
        F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng"), radius_km
    )
    return df.withColumn(
        "distance_km", F.when(~_incomplete(df), round_half_even(distance, 2))
    )


def trip_speed(df: DataFrame) -> DataFrame:
    """km/h from the rounded distance and rounded duration, two decimals.

    NULL for incomplete rides, non-positive durations and missing distances.
    """
    duration = F.col("duration_min")
    distance = F.col("distance_km")
    ok = ~_incomplete(df) & (duration > 0) & distance.isNotNull()
    return df.withColumn(
        "speed_kmh", F.when(ok, round_half_even(distance / (duration / 60.0), 2))
    )


def flag_round_trip(df: DataFrame) -> DataFrame:
    """Complete ride whose end name equals its start name exactly."""
    same = F.col("start_station_name") == F.col("end_station_name")
    return df.withColumn(
        "round_trip", F.coalesce(~_incomplete(df) & same, F.lit(False))
    )


def overspeed_trips(trips: DataFrame, limit_kmh: float = 28.0) -> DataFrame:
    """Rides at or above the speed limit; NULL speeds are not listed."""
    return trips.where(F.col("speed_kmh") >= F.lit(limit_kmh))


def round_trips(trips: DataFrame) -> DataFrame:
    """Rides that returned to the station they started from."""
    return trips.where(F.col("round_trip"))


# --- steps that read the whole month ----------------------------------------

def station_names(df: DataFrame) -> DataFrame:
    """One row per station name seen at either end.

    ``fill_id`` is the greatest id (as text) paired with the name at either
    end, ``is_origin`` whether any ride starts there. Built from one pass
    over two generated rows per ride, aggregated map-side first, so a busy
    station costs no more than a quiet one.
    """
    ends = F.array(
        F.struct(
            F.col("start_station_name").alias("name"),
            F.col("start_station_id").alias("id"),
            F.lit(True).alias("origin"),
        ),
        F.struct(
            F.col("end_station_name").alias("name"),
            F.col("end_station_id").alias("id"),
            F.lit(False).alias("origin"),
        ),
    )
    # ``max`` over text sorts its input; distinct entries, found by hashing,
    # leave it a few rows per name.
    return (
        df.select(F.inline(ends))
        .where(F.col("name").isNotNull())
        .distinct()
        .groupBy("name")
        .agg(F.max("id").alias("fill_id"), F.bool_or("origin").alias("is_origin"))
    )


def attach_station_names(df: DataFrame, names: DataFrame | None) -> DataFrame:
    if names is None:
        names = broadcast_if_small(station_names(df))
    lookup = names.select(
        F.col("name").alias("_lookup_name"),
        F.col("fill_id").alias("_fill_id"),
        F.col("is_origin").alias("_is_origin"),
    )
    return df.join(lookup, df["end_station_name"] == lookup["_lookup_name"], "left").drop(
        "_lookup_name"
    )


def _filled_end_id() -> Column:
    end_id = F.col("end_station_id")
    needs = end_id.isNull() & F.col("end_station_name").isNotNull()
    return F.when(needs, F.col("_fill_id")).otherwise(end_id)


def _cross_river() -> Column:
    return F.col("end_station_name").isNotNull() & ~F.coalesce(F.col("_is_origin"), F.lit(False))


def backfill_end_station_id(df: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Fill a missing end id from the name's id seen at either end of any ride.

    Existing ids are kept; a name with several ids gives its greatest id.
    Running it twice changes nothing more.
    """
    cols = df.columns
    joined = attach_station_names(df, names)
    return joined.withColumn("end_station_id", _filled_end_id()).select(*cols)


def flag_cross_river(df: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Destination present and never the start of any ride in ``df``."""
    cols = df.columns
    joined = attach_station_names(df, names)
    return joined.withColumn("cross_river_trip", _cross_river()).select(
        *cols, "cross_river_trip"
    )


def repair_end_station_id(stored: DataFrame) -> DataFrame:
    """Fill missing end ids from other rides that ended at the same name.

    Unlike the backfill, only destination pairs are consulted. Row count and
    all other columns are unchanged; the repair is idempotent.
    """
    cols = stored.columns
    lookup = (
        stored.where(F.col("end_station_name").isNotNull() & F.col("end_station_id").isNotNull())
        .select("end_station_name", "end_station_id")
        .distinct()
        .groupBy("end_station_name")
        .agg(F.max("end_station_id").alias("_repair_id"))
        .withColumnRenamed("end_station_name", "_repair_name")
    )
    lookup = broadcast_if_small(lookup)
    joined = stored.join(
        lookup, stored["end_station_name"] == lookup["_repair_name"], "left"
    )
    return joined.withColumn(
        "end_station_id", F.coalesce(F.col("end_station_id"), F.col("_repair_id"))
    ).select(*cols)


def clean_trips(
    raw: DataFrame,
    month: int = DEFAULT_MONTH,
    cutoff_min: float = DEFAULT_CUTOFF_MIN,
    radius_km: float = EARTH_RADIUS_KM,
    names: DataFrame | None = None,
) -> DataFrame:
    """The whole cleaning job: month filter, id repair, flags and features.

    Output: the input columns (end ids filled), then the twelve feature
    columns in the stored table's order. One row per kept input row.
    ``names`` is the month's ``station_names`` table when the caller has
    already built it.
    """
    return add_features(filter_month(raw, month), cutoff_min, radius_km, names)


def add_features(
    rides: DataFrame,
    cutoff_min: float = DEFAULT_CUTOFF_MIN,
    radius_km: float = EARTH_RADIUS_KM,
    names: DataFrame | None = None,
) -> DataFrame:
    """``clean_trips`` without its month filter; ``names`` default to those of ``rides``."""
    cols = rides.columns
    joined = attach_station_names(rides, names)
    out = (
        joined.withColumn("end_station_id", _filled_end_id())
        .withColumn("cross_river_trip", _cross_river())
        .transform(lambda d: trip_duration(d, cutoff_min))
        .transform(flag_incomplete)
        .transform(calendar_features)
        .transform(lambda d: trip_distance(d, radius_km))
        .transform(trip_speed)
        .transform(flag_round_trip)
    )
    return out.select(*[c for c in cols if c not in FEATURE_COLUMNS], *FEATURE_COLUMNS)
