"""Calendar helpers on wall-clock (time-zone free) timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English day names, Monday first, indexed by day_of_week.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Twelve-hour labels for hours 0 to 23, used as the hour-matrix column names.
HOUR_LABELS = [
    "12 AM", "1 AM", "2 AM", "3 AM", "4 AM", "5 AM",
    "6 AM", "7 AM", "8 AM", "9 AM", "10 AM", "11 AM",
    "12 PM", "1 PM", "2 PM", "3 PM", "4 PM", "5 PM",
    "6 PM", "7 PM", "8 PM", "9 PM", "10 PM", "11 PM",
]


# A full date and time as text, with or without a fraction of the second.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"


def day_of_week(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6 (``weekday``, not ``dayofweek``)."""
    return F.weekday(ts)


def day_name(ts: Column) -> Column:
    """Full English day name, independent of the JVM locale."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.weekday(ts) + 1)


def hour_label(hour: Column) -> Column:
    """'12 AM' for 0 through '11 PM' for 23; NULL outside 0-23."""
    labels = F.array(*[F.lit(x) for x in HOUR_LABELS])
    return F.when(hour.between(0, 23), F.element_at(labels, hour + 1))
