"""For each place, the nearest of many others, without comparing all pairs.

Places are points on a unit sphere, and the cube around it is divided into cells, each
into 8 x 8 x 8 smaller ones. The search goes down level by level with a few cells per
place: a cell is kept only if it could hold something as near as what is known to lie
in another. Every cell is known by one of its places, so a crowded one costs no more
than an empty one until the last level, where cells are some 400 metres wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from tripflow.functions.rounding import round_half_even

LEVELS = (3, 6, 9, 12, 15)
AXES = ("x", "y", "z")
# Distances are compared in hundredths of a km, so nearly equal ones count as equal.
MARGIN = 0.011 / EARTH_RADIUS_KM


def on_sphere(lat: Column, lng: Column) -> Column:
    """The point as ``x``, ``y`` and ``z``, at a distance of 1 from the centre."""
    p, q = F.radians(lat), F.radians(lng)
    return F.struct(
        (F.cos(p) * F.cos(q)).alias("x"), (F.cos(p) * F.sin(q)).alias("y"), F.sin(p).alias("z")
    )


def cell_of(point: Column, level: int) -> Column:
    """The cell's number along each axis; there are ``2 ** level``."""
    last = 2**level - 1
    return F.struct(*[
        F.least(F.floor((point[a] + 1.0) * 2.0 ** (level - 1)).cast("int"), F.lit(last)).alias(a) for a in AXES
    ])


def _parent(cell: Column, levels: int) -> Column:
    return F.struct(*[F.shiftright(cell[a], levels).alias(a) for a in AXES])


def _chord(a: Column, b: Column) -> Column:
    return F.sqrt(sum(((a[c] - b[c]) * (a[c] - b[c]) for c in AXES), F.lit(0.0)))


def _gap(point: Column, cell: Column, level: int) -> Column:
    """The least distance from the point to anything in the cell."""
    width, total = 2.0 ** (1 - level), F.lit(0.0)
    for axis in AXES:
        low = cell[axis] * width - 1.0
        off = F.greatest(low - point[axis], point[axis] - (low + width), F.lit(0.0))
        total = total + off * off
    return F.sqrt(total)


def nearest(
    places: DataFrame, others: DataFrame, id_col: str = "station_id", lat_col: str = "lat", lng_col: str = "lng"
) -> DataFrame:
    """``place``, ``other`` (both whole rows) and ``distance_km`` for every row of ``places``.

    The nearest row of ``others`` has another id and the smallest great-circle distance
    in km, rounded to two decimals; ties go to the smallest row by its columns in order.
    Rows of ``others`` without coordinates are never found; rows of ``places`` without
    them, or without any other, get NULL. Equal rows of ``places`` give one row.
    """
    def located(table: DataFrame, name: str) -> DataFrame:
        row = F.struct(*[F.col(f"`{c}`") for c in table.columns])
        return table.select(row.alias(name), on_sphere(F.col(lat_col), F.col(lng_col)).alias("at"))

    wanted = located(places, "place").distinct()
    known = located(others, "other").where("at.x IS NOT NULL AND at.y IS NOT NULL")
    known = known.withColumn("cell", cell_of(F.col("at"), LEVELS[-1]))

    # One place stands for each cell; the larger cells take theirs from the smaller ones.
    sample = F.struct(F.col("other")[id_col].alias("id"), "at")
    cells = {LEVELS[-1]: known.groupBy("cell").agg(F.min(sample).alias("sample"))}
    for level, finer in zip(LEVELS[-2::-1], LEVELS[:0:-1]):
        up = cells[finer].select(_parent(F.col("cell"), finer - level).alias("cell"), "sample")
        cells[level] = up.groupBy("cell").agg(F.min("sample").alias("sample"))

    per_place = Window.partitionBy("place")
    top = F.struct(*[F.lit(0).alias(a) for a in AXES])
    search = wanted.where("at.x IS NOT NULL AND at.y IS NOT NULL").withColumn("within", top)
    before = 0
    for level in LEVELS:
        inner = cells[level].select(_parent(F.col("cell"), level - before).alias("within"), "cell", "sample")
        distance = F.when(
            F.col("sample.id") != F.col("place")[id_col], _chord(F.col("at"), F.col("sample.at"))
        )
        search = (
            search.join(inner, "within")
            .withColumn("sure", F.min(distance).over(per_place))
            .where(F.col("sure").isNull() | (_gap(F.col("at"), F.col("cell"), level) <= F.col("sure") + MARGIN))
            .select("place", "at", F.col("cell").alias("within"))
        )
        before = level
    place, other = F.col("place"), F.col("other")
    km = round_half_even(haversine_km(place[lat_col], place[lng_col], other[lat_col], other[lng_col]), 2)
    pairs = search.drop("at").join(known.select("other", F.col("cell").alias("within")), "within")
    found = pairs.where(place[id_col] != other[id_col]).select("place", F.struct(km.alias("km"), "other").alias("best"))
    # All places take part in the last step, so those that found nothing stay.
    every = wanted.select("place", F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    best = found.unionByName(every).groupBy("place").agg(F.min("best").alias("best"))
    return best.select("place", "best.other", F.col("best.km").alias("distance_km"))
