"""Region of a station from its id prefix."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Home-side id prefixes and their regions; any other id lies across the river.
REGION_PREFIXES = (("JC", "Jersey City"), ("HB", "Hoboken"))
DEFAULT_REGION = "New York City"


def region_of(
    station_id: Column,
    prefixes=REGION_PREFIXES,
    default: str = DEFAULT_REGION,
) -> Column:
    """Case-sensitive prefix test on the id text as stored; NULL id gives NULL."""
    expr = None
    for prefix, region in prefixes:
        cond = station_id.startswith(prefix)
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    expr = F.lit(default) if expr is None else expr.otherwise(default)
    return F.when(station_id.isNotNull(), expr)
