"""Quality rules: fixed limits, and an isolation forest over the same statistics.

An isolation forest splits rows at random until they stand alone; a row that is
alone after few splits is unlike the others. The cuts are drawn first, and then
all documents labelled good are counted at every node, so each of them shapes the
forest. The mean path below which a document is rejected is set from all labelled
ones; for that, a good one is judged as if the forest didn't know it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.staging import Staging
from tripflow.llm.text_statistics import COUNTS, FEATURES, document_statistics
from tripflow.llm.trees import FlatTrees

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
TREES = 200
DEPTH = 8
# Statistics that hardly depend on a text's length: a short text is no anomaly.
RULES = [
    FEATURES.index(name) for name in (
        "word_length", "symbols_per_word", "bangs_per_word", "bars_per_word", "upper_share",
        "digit_share", "dup_line_share", "repeat_share", "echo_share",
    )
]
# At most this share of good documents may be rejected.
GOOD_LOSS = 0.002
# Paths are rounded, so that a table of documents by path stays small.
PATH_DECIMALS = 3


def expected_path(n: np.ndarray) -> np.ndarray:
    """Mean depth of a row in a random binary tree over ``n`` rows."""
    n = np.maximum(n, 2)
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def random_trees(low: np.ndarray, high: np.ndarray, seed: int = 11) -> FlatTrees:
    """``TREES`` trees whose cuts are drawn between ``low`` and ``high``, without values."""
    rng = np.random.default_rng(seed)
    inner = 2**DEPTH - 1
    feature = np.zeros((TREES, inner), np.int64)
    threshold = np.full((TREES, inner), np.inf)

    def grow(t: int, node: int, low: np.ndarray, high: np.ndarray) -> None:
        open_features = np.flatnonzero(high > low)
        if node >= inner or not len(open_features):
            return
        f = rng.choice(open_features)
        cut = rng.uniform(low[f], high[f])
        feature[t, node], threshold[t, node] = f, cut
        below, above = high.copy(), low.copy()
        below[f] = above[f] = cut
        grow(t, 2 * node + 1, low, below)
        grow(t, 2 * node + 2, above, high)

    for t in range(TREES):
        grow(t, 0, low, high)
    return FlatTrees(feature, threshold, np.zeros((TREES, inner + 1)))


def rule_values(features: pa.Array) -> np.ndarray:
    """The statistics in ``RULES``, one row per document."""
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))[:, RULES]


def rows_per_leaf(documents: DataFrame, trees: FlatTrees) -> np.ndarray:
    """How many of the documents end at each leaf of each tree, from their ``features``."""
    shape = trees.value.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(shape, np.int64)
        for batch in batches:
            for tree, leaf in enumerate(trees.leaves(rule_values(batch.column(0)))):
                count[tree] += np.bincount(leaf, minlength=shape[1])
        place = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(count.ravel()[place])], ["place", "n"])

    found = documents.select("features").mapInArrow(run, "place bigint, n bigint")
    found = found.groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    count = np.zeros(shape, np.int64)
    count.ravel()[found["place"].to_numpy(np.int64)] = found["n"]
    return count


def path_lengths(count: np.ndarray, own: int = 0) -> np.ndarray:
    """Each leaf's share in the mean path over the trees, from the rows at all leaves.

    A path ends where one row or none is left; more rows at a leaf stand for the
    splits that would part them. ``own`` is 1 for the path of a row that is counted
    itself, as if it weren't.
    """
    path = DEPTH + expected_path(count - own)
    for depth in range(DEPTH, -1, -1):
        width = 2 ** (DEPTH - depth)
        rows = count.reshape(len(count), -1, width).sum(axis=2).repeat(width, axis=1)
        path[rows - own <= 1] = depth
    return path / TREES


def shortest_good_path(path: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The limit that separates the labels best while losing few good documents.

    ``good`` and ``bad`` count the documents of each ``path``, which ascends.
    """
    if not good.sum() or not bad.sum():
        return -np.inf
    lost, caught = (np.cumsum(n) - n for n in (good, bad))  # those with shorter paths
    gain = caught / bad.sum() - lost / good.sum()
    allowed = (good > 0) & (lost <= GOOD_LOSS * good.sum())
    return float(path[np.argmax(np.where(allowed, gain, -np.inf))])


def fit_isolation_forest(labelled: DataFrame) -> tuple[FlatTrees, float]:
    """The forest and the shortest path to keep, from ``features`` and ``label`` of all rows.

    Cuts reach as far as the rows of both labels: otherwise a statistic that is
    constant among the good ones could never set one apart.
    """
    ends = [end(F.col("features")[i]) for end in (F.min, F.max) for i in RULES]
    bounds = np.array([x or 0.0 for x in labelled.agg(*ends).first()]).reshape(2, -1)
    trees = random_trees(*bounds)
    count = rows_per_leaf(labelled.where("label = 1"), trees)
    forest = replace(trees, value=path_lengths(count))
    without_own = replace(trees, value=path_lengths(count, own=1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, good = rule_values(batch.column(0)), batch.column(1).to_numpy() == 1
            paths = np.where(good, without_own.total(rows), forest.total(rows))
            yield pa.RecordBatch.from_arrays([pa.array(paths.round(PATH_DECIMALS)), pa.array(good)], ["path", "good"])

    judged = labelled.where("label IN (0, 1)").select("features", F.col("label").cast("int"))
    by_path = judged.mapInArrow(run, "path double, good boolean").groupBy("path").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    ).toPandas().sort_values("path")
    return forest, shortest_good_path(*(by_path[c].to_numpy() for c in ("path", "good", "bad")))


def rule_verdicts(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality",
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, the counts behind the rules, ``base_failed``, ``path`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated
    passages. ``kept``: not failed, and no anomaly by ``path``. Empty and NULL
    texts fail. Without labels of both kinds only the fixed limits decide.
    """
    staging = Staging(docs.sparkSession, "rule-verdicts")
    statistics = staging.table(document_statistics(docs, id_col, text_col), "statistics")
    # What fails the fixed limits needs no forest, and would blur it.
    passed = statistics.where(
        (F.col("n_words") >= MIN_WORDS)
        & (100 * F.col("n_repeat_words") <= MAX_REPEAT_PERCENT * F.col("n_words"))
    )
    known = labels.where(F.col(label_col).isNotNull()).groupBy("doc_id").agg(F.max(label_col).alias("label"))
    labelled = staging.table(passed.join(known, "doc_id").select("features", "label"), "labelled")
    forest, limit = fit_isolation_forest(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            count = dict(zip(COUNTS, (c.to_numpy() for c in batch.columns[1:-1])))
            paths = forest.total(rule_values(batch.columns[-1])).round(PATH_DECIMALS)
            failed = (count["n_words"] < MIN_WORDS) | (
                100 * count["n_repeat_words"] > MAX_REPEAT_PERCENT * count["n_words"]
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(failed), pa.array(paths), pa.array(~failed & (paths >= limit))],
                ["doc_id", *COUNTS, "base_failed", "path", "kept"],
            )

    kind = statistics.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    return statistics.mapInArrow(
        run, f"doc_id {kind}, {counts}, base_failed boolean, path double, kept boolean"
    )
