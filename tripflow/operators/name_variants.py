"""Station names that probably mean the same station.

Names are compared by the three-character pieces they share. Two names are looked at
only if they lie close together and share one of their rarer pieces: of names that are
alike enough, those pieces can't all differ.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from tripflow.functions.rounding import round_half_even
from tripflow.operators.nearest import AXES, MARGIN, _gap, cell_of, on_sphere

PIECE = 3
MIN_SIMILARITY = 0.5
MAX_KM = 0.2
CELL_LEVEL = 15  # cells 390 m wide, more than the greatest distance


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """Without accents, in lower case, with single spaces."""
    def fold(name: str) -> str:
        letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
        return " ".join("".join(letters).lower().split())

    return names.map(fold)


def station_names_in_use(rides: DataFrame) -> DataFrame:
    """Per name at either end: ``uses``, mean position and the ids it occurs with."""
    ends = F.array(*[
        F.struct(
            F.col(f"{end}_station_name").alias("name"), F.col(f"{end}_station_id").alias("id"),
            F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lng").alias("lng"),
        )
        for end in ("start", "end")
    ])
    placed = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    # Counted per id first, so that the ids are collected from a few rows.
    counts = rides.select(F.inline(ends)).where("name IS NOT NULL").groupBy("name", "id").agg(
        F.count("*").alias("uses"), F.count_if(placed).alias("n"),
        F.sum(F.when(placed, F.col("lat"))).alias("lat"), F.sum(F.when(placed, F.col("lng"))).alias("lng"),
    )
    n = F.sum("n")
    return counts.groupBy("name").agg(
        F.sum("uses").alias("uses"), F.collect_set("id").alias("ids"),
        (F.sum("lat") / F.nullif(n, F.lit(0))).alias("lat"), (F.sum("lng") / F.nullif(n, F.lit(0))).alias("lng"),
    ).where("lat IS NOT NULL")


def station_name_variants(
    rides: DataFrame, min_similarity: float = MIN_SIMILARITY, max_km: float = MAX_KM
) -> DataFrame:
    """Pairs of different names with nearly the same text at nearly the same place.

    ``station_name`` is the one used more often, ``variant_name`` the other. The greatest
    distance may be up to 0.35 km, the width of a cell.
    """
    text = F.col("text")
    pieces = F.when(F.length(text) < PIECE, F.array(text)).otherwise(
        F.transform(F.sequence(F.lit(1), F.length(text) - (PIECE - 1)), lambda i: F.substring(text, i, F.lit(PIECE)))
    )
    names = (
        station_names_in_use(rides).withColumn("text", folded("name"))
        .withColumn("pieces", F.array_distinct(pieces)).withColumn("at", on_sphere(F.col("lat"), F.col("lng")))
    )
    common = names.select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count("*").alias("names"))
    rare = (
        names.select("name", F.size("pieces").alias("n"), F.explode("pieces").alias("piece")).join(common, "piece")
        .groupBy("name").agg(F.array_sort(F.collect_list(F.struct("names", "piece"))).alias("rare"), F.first("n").alias("n"))
        .select("name", F.slice("rare.piece", F.lit(1), F.col("n") - F.ceil(F.col("n") * min_similarity).cast("int") + 1).alias("rare"))
    )
    names = names.join(rare, "name").withColumn("cell", cell_of(F.col("at"), CELL_LEVEL))
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = names.select("*", *[F.col(f"cell.{a}").alias(f"cell_{a}") for a in AXES])
    for axis in AXES:
        around = around.withColumn("step", F.explode(steps)).withColumn(axis, F.col(f"cell_{axis}") + F.col("step"))
    around = around.withColumn("cell", F.struct(*AXES)).where(
        _gap(F.col("at"), F.col("cell"), CELL_LEVEL) <= max_km / EARTH_RADIUS_KM + MARGIN
    )
    columns = ["name", "uses", "ids", "lat", "lng", "pieces"]

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.struct(*columns).alias(name), "cell", F.explode("rare").alias("piece"))

    a, b = F.col("a"), F.col("b")
    first = (a["uses"] > b["uses"]) | ((a["uses"] == b["uses"]) & (a["name"] < b["name"]))
    pairs = side(names, "a").join(side(around, "b"), ["cell", "piece"]).where(first).select("a", "b").distinct()
    shared = F.size(F.array_intersect(a["pieces"], b["pieces"]))
    similarity = shared / (F.size(a["pieces"]) + F.size(b["pieces"]) - shared)
    km = round_half_even(haversine_km(a["lat"], a["lng"], b["lat"], b["lng"]), 2)
    return pairs.select(
        a["name"].alias("station_name"), b["name"].alias("variant_name"), similarity.alias("similarity"),
        km.alias("distance_km"), F.arrays_overlap(a["ids"], b["ids"]).alias("same_id"),
    ).where((F.col("similarity") >= min_similarity) & (F.col("distance_km") <= max_km))
