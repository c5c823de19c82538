"""Connected components of a link table, as Spark joins and aggregations.

Two steps alternate until nothing changes. The first hangs every larger
neighbour of a node on the smallest node around it, the second does so for the
smaller neighbours. The links shrink to stars whose centre is the component's
smallest node, within a number of steps that grows with the logarithm of the
component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.staging import Staging


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, staging: Staging, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node but
    the smallest ones, from links ``a``, ``b``; a link's direction, repeats and
    links of a node with itself don't matter.
    """
    ordered = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    step = 0
    current = staging.table(ordered.distinct(), f"{name}-{step}")
    state = _state(current)
    while True:
        around = current.union(current.select("b", "a"))
        smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = around.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = staging.table(large.distinct(), f"{name}-{step}-large")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(lowest)
        )
        following = staging.table(small.distinct(), f"{name}-{step + 1}")
        staging.drop(f"{name}-{step}", f"{name}-{step}-large")
        step += 1
        before, state, current = state, _state(following), following
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
