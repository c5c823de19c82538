"""Near-duplicate vectors: a pivot-permutation index, then exact cosines.

Vectors from a bounded sample serve as pivots, no two of them close together:
otherwise a large group of near copies would fill with pivots, and the noise
between its members would decide which of them each one is near to. Each vector
is described by its nearest pivots in order, and filed in the inverted lists of
the first of them. Two similar vectors see nearly the same pivots around them, so
pairs are looked for within a list only, kept when they share at least
``MIN_SHARED`` pivots, and confirmed by their cosine in double precision.

A long list is split into blocks, and each pair of blocks is compared as one
matrix product in its own group: no list, however popular, has to fit one task.
Of the links found, a group returns counts and one link per vector to the
smallest vector of its component within the group, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.staging import Staging

MIN_COSINE = 0.9
# One pivot for so many vectors, within these bounds.
VECTORS_PER_PIVOT = 100
MIN_PIVOTS = 32
MAX_PIVOTS = 2048
# Pivots are chosen among so many times their number.
SAMPLED_PER_PIVOT = 4
# Two pivots' cosine is lower than that of near-duplicates by the first of these,
# or by a later one where all vectors are so much alike that few pivots remain.
PIVOT_MARGINS = (0.2, 0.1, 0.05)
NEAREST = 8
MIN_SHARED = 2
BLOCK = 1024


def usable(vector: str) -> F.Column:
    """Neither NULL nor zero, and every component finite."""
    big = F.lit(float("inf"))
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < big))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors; scaled first, so that tiny or huge components don't vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _apart(units: np.ndarray, max_cosine: float) -> np.ndarray:
    """The unit vectors, in order, without those too close to an earlier one that stays."""
    kept = units[:0]
    for start in range(0, len(units), BLOCK):
        part = units[start : start + BLOCK]
        part = part[(part @ kept.T <= max_cosine).all(axis=1)]
        close = part @ part.T > max_cosine
        chosen: list[int] = []
        for i in range(len(part)):
            if not close[i, chosen].any():
                chosen.append(i)
        kept = np.concatenate([kept, part[chosen]])
    return kept


def choose_pivots(units: np.ndarray, wanted: int, min_cosine: float) -> np.ndarray:
    """Up to ``wanted`` of the unit vectors, none of them near another."""
    for margin in PIVOT_MARGINS:
        pivots = _apart(units, min_cosine - margin)
        if 2 * len(pivots) >= wanted:
            break
    return pivots[:wanted]


def nearest_pivots(vectors: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """``vec_id``, its unit ``vector`` and the numbers of its ``nearest`` pivots."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = _unit(np.stack(batch["vector"].to_numpy()).astype(np.float64))
                order = np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :nearest]
                yield pd.DataFrame(
                    {"vec_id": batch["vec_id"], "vector": list(units), "pivots": list(order.astype(np.int32))}
                )

    return vectors.mapInPandas(run, "vec_id bigint, vector array<double>, pivots array<int>")


def compare_blocks(group: pd.DataFrame, n_pivots: int, min_shared: int, min_cosine: float) -> pd.DataFrame:
    """Links between the two blocks of a group (or within its only one)."""
    group = group.sort_values("vec_id", ignore_index=True)
    pivot, low, high = group.loc[0, ["pivot", "low", "high"]]
    units = np.stack(group["vector"].to_numpy())
    near = np.zeros((len(group), n_pivots), np.float32)
    near[np.arange(len(group))[:, None], np.stack(group["pivots"].to_numpy())] = 1
    linked = units @ units.T >= min_cosine
    linked &= near @ near.T >= min_shared
    # A pair that shares several lists belongs to the one of the smallest pivot.
    filed = near * (np.cumsum(near, axis=1) <= near.sum(axis=1, keepdims=True) - min_shared + 1)
    linked &= filed[:, :pivot] @ filed[:, :pivot].T == 0
    np.fill_diagonal(linked, False)
    if low != high:
        block = group["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    label = np.arange(len(group))
    while True:
        lowest = np.where(linked, label[None, :], len(group)).min(axis=1)
        following = np.minimum(label, lowest)
        following = following[following]
        if (following == label).all():
            break
        label = following
    count = linked.sum(axis=1)
    ids = group["vec_id"].to_numpy()
    found = pd.DataFrame({"vec_id": ids, "links": count, "smallest": ids[label]})
    return found[count > 0]


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = MIN_COSINE,
    max_pivots: int = MAX_PIVOTS,
    nearest: int = NEAREST,
    min_shared: int = MIN_SHARED,
    block: int = BLOCK,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` per vector.

    Vectors are linked when the index finds them together and their cosine is
    at least ``min_cosine``. Vectors that are NULL or zero, or hold NULL or
    non-finite components, are linked with nothing. Ids are distinct integers.
    """
    spark = vectors.sparkSession
    staging = Staging(spark, "near-vectors")
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    good = rows.where(usable("vector"))
    total = good.count()
    everyone = rows.select("vec_id")
    if total == 0:
        return everyone.select(
            "vec_id", F.lit(0).cast("bigint").alias("n_links"),
            F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"),
        )
    wanted = min(max_pivots, max(MIN_PIVOTS, total // VECTORS_PER_PIVOT))
    sample = good.orderBy(F.xxhash64("vec_id")).limit(SAMPLED_PER_PIVOT * wanted).select("vector").toPandas()
    pivots = choose_pivots(_unit(np.stack(sample["vector"].to_numpy())), wanted, min_cosine)
    n_pivots, nearest = len(pivots), min(nearest, len(pivots))
    min_shared = min(min_shared, nearest)

    indexed = staging.table(nearest_pivots(good, pivots, nearest), "index")
    # Two vectors sharing so many pivots share one of these, in pivot order.
    filed = F.slice(F.array_sort("pivots"), 1, nearest - min_shared + 1)
    lists = indexed.select("*", F.explode(filed).alias("pivot"))
    blocks = lists.groupBy("pivot").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = lists.join(F.broadcast(blocks), "pivot").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
    )
    paired = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    paired = paired.select(
        "vec_id", "vector", "pivots", "pivot", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    found = paired.groupBy("pivot", "low", "high").applyInPandas(
        lambda group: compare_blocks(group, n_pivots, min_shared, min_cosine),
        "vec_id bigint, links bigint, smallest bigint",
    )
    found = staging.table(found, "found")
    links = found.select(F.col("vec_id").alias("a"), F.col("smallest").alias("b"))
    labels = connected_components(links, staging, "components").withColumnRenamed("node", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return everyone.join(counts, "vec_id", "left").join(labels, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"),
    )
