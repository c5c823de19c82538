"""Rounding rules.

Two rules are in use and they must not be mixed up:

* Ride features (duration, distance, speed) are scaled by 10**places, rounded
  to the nearest integer with ties to even, then scaled back. This is
  ``rint(x * 100) / 100`` and is what the stored trip table holds.
* Report measures (means, shares) are rounded half away from zero on the
  exact ratio. Doubles summed in a different order can land on either side
  of a tie, so report code sums integer hundredths and divides exactly in
  decimal arithmetic, which gives the same answer on any partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int = 2) -> Column:
    """Scale, round to the nearest integer (ties to even), scale back."""
    scale = float(10**places)
    return F.rint(col * scale) / scale


def hundredths(col: Column) -> Column:
    """A two-decimal feature as an exact integer count of hundredths.

    A value that is not finite has no count of hundredths and gives NULL.
    """
    return F.rint(col * 100.0).try_cast("long")


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero, NULL when ``den`` is 0 or NULL.

    Both inputs must be integral. With ``s = 10**places`` the rounded value
    is ``(2*|num|*s + |den|) div (2*|den|) / s`` with the sign of the ratio;
    the integral division runs on 38-digit decimals, so it is exact for any
    count or sum a cluster can produce.
    """
    scale = 10**places
    safe_den = F.nullif(den, F.lit(0)).cast("decimal(38,0)")
    shifted = F.abs(num.cast("decimal(38,0)")) * (2 * scale) + F.abs(safe_den)
    quotient = F.call_function("div", shifted, F.abs(safe_den) * 2)
    sign = F.signum(num).cast("int") * F.signum(safe_den).cast("int")
    return (quotient * sign) / float(scale)


def mean_of_hundredths(sum_hundredths: Column, count: Column, places: int) -> Column:
    """Mean of two-decimal values from their summed hundredths, rounded."""
    return round_ratio(sum_hundredths, count * 100, places)


def percent(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return round_ratio(part * 100, whole, places)
