"""Quick looks at the first rows of a table in a stated order.

``orderBy(...).limit(n)`` plans as a top-k: every partition keeps its own n
best rows and only those are merged, so the cost does not depend on how the
rows are spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.operators.stations import start_station_dim

TRIP_ORDER = ("started_at", "ride_id", "member_casual")
STATION_ORDER = ("region", "station_name", "station_id")


def first_rows(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (ascending), in that order."""
    return df.orderBy(*order_by).limit(n)


def first_trips(raw: DataFrame, n: int = 5) -> DataFrame:
    """The earliest trips by start time, ride id and segment."""
    return first_rows(raw, TRIP_ORDER, n)


def first_stations(trips: DataFrame, n: int = 5) -> DataFrame:
    """The first origin stations by region and name."""
    return first_rows(start_station_dim(trips), STATION_ORDER, n)
