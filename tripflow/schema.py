"""Column names and types of the raw and the clean trip tables."""

from pyspark.sql import types as T

# The thirteen columns of a raw trip export, in export order.
RAW_FIELDS = [
    ("ride_id", T.StringType()),
    ("rideable_type", T.StringType()),
    ("started_at", T.TimestampNTZType()),
    ("ended_at", T.TimestampNTZType()),
    ("start_station_name", T.StringType()),
    ("start_station_id", T.StringType()),
    ("end_station_name", T.StringType()),
    ("end_station_id", T.StringType()),
    ("start_lat", T.DoubleType()),
    ("start_lng", T.DoubleType()),
    ("end_lat", T.DoubleType()),
    ("end_lng", T.DoubleType()),
    ("member_casual", T.StringType()),
]

# Flags and features the cleaning job appends, in the order it adds them.
FEATURE_FIELDS = [
    ("duration_min", T.DoubleType()),
    ("duration_outlier", T.BooleanType()),
    ("ride_incomplete", T.BooleanType()),
    ("cross_river_trip", T.BooleanType()),
    ("date", T.DateType()),
    ("hour_of_day", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("day_name", T.StringType()),
    ("is_weekday", T.BooleanType()),
    ("distance_km", T.DoubleType()),
    ("speed_kmh", T.DoubleType()),
    ("round_trip", T.BooleanType()),
]

RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
FEATURE_COLUMNS = [name for name, _ in FEATURE_FIELDS]
CLEAN_COLUMNS = RAW_COLUMNS + FEATURE_COLUMNS

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
CLEAN_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_FIELDS + FEATURE_FIELDS]
)

# Station dimension columns shared by the origin and destination tables.
STATION_DIM_COLUMNS = ["station_id", "station_name", "lat", "lng", "region"]
