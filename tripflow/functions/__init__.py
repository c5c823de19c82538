"""Column expressions shared by the operators; all run inside the JVM."""

from tripflow.functions.calendar import day_name, day_of_week, hour_label, HOUR_LABELS
from tripflow.functions.regions import region_of, DEFAULT_REGION, REGION_PREFIXES
from tripflow.functions.rounding import (
    hundredths,
    percent,
    round_half_even,
    round_ratio,
    mean_of_hundredths,
)

__all__ = [
    "DEFAULT_REGION",
    "HOUR_LABELS",
    "REGION_PREFIXES",
    "day_name",
    "day_of_week",
    "hour_label",
    "hundredths",
    "mean_of_hundredths",
    "percent",
    "region_of",
    "round_half_even",
    "round_ratio",
]
