"""Binary trees held in arrays, and gradient boosting on histograms.

All trees have the same depth. Node i has its children at 2i + 1 and 2i + 2, so a
batch of rows walks down a tree with one comparison per level for all rows at
once. A node that isn't split sends every row left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class FlatTrees:
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    value: np.ndarray  # (trees, leaves)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For one tree after the other, the leaf that each row ends at."""
        inner = self.feature.shape[1]
        number = np.arange(len(rows))
        for feature, threshold in zip(self.feature, self.threshold):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[number, feature[node]] > threshold[node])
            yield node - inner

    def total(self, rows: np.ndarray) -> np.ndarray:
        """Sum over the trees of the value each row ends at."""
        total = np.zeros(len(rows))
        for leaf, value in zip(self.leaves(rows), self.value):
            total += value[leaf]
        return total


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BoostedTrees:
    """A classifier for 0/1 labels; ``score`` estimates the chance of a 1."""

    trees: FlatTrees
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.base + self.trees.total(rows))


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15,
    bins: int = 64, ridge: float = 1.0, min_weight: float = 2.0,
) -> BoostedTrees:
    """Fit by second-order boosting; features are cut into ``bins`` by quantiles.

    Without rows, or with one class only, the score is nearly constant.
    """
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((n_trees, inner), np.int64)
    threshold = np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, leaves))
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999)
    base = float(np.log(share / (1 - share)))
    if len(labels) == 0:
        return BoostedTrees(FlatTrees(feature, threshold, value), base)
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins)[1:-1])) for x in rows.T]
    binned = [np.searchsorted(cut, x, side="left") for cut, x in zip(cuts, rows.T)]
    margin = np.full(len(rows), base)
    for t in range(n_trees):
        chance = sigmoid(margin)
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            width = 2**level
            best = np.full(width, 1e-6)
            for f, (cut, column) in enumerate(zip(cuts, binned)):
                cell, size = node * bins + column, width * bins
                left_s = np.bincount(cell, slope, size).reshape(width, bins).cumsum(axis=1)
                left_w = np.bincount(cell, weight, size).reshape(width, bins).cumsum(axis=1)
                all_s, all_w = left_s[:, -1:], left_w[:, -1:]
                gain = (
                    left_s**2 / (left_w + ridge) + (all_s - left_s) ** 2 / (all_w - left_w + ridge)
                    - all_s**2 / (all_w + ridge)
                )
                gain[(left_w < min_weight) | (all_w - left_w < min_weight)] = 0
                gain = gain[:, : len(cut)]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                feature[t, width - 1 + better] = f
                threshold[t, width - 1 + better] = cut[at[better]]
            place = width - 1 + node
            right = rows[np.arange(len(rows)), feature[t, place]] > threshold[t, place]
            node = 2 * node + right
        leaf_s, leaf_w = np.bincount(node, slope, leaves), np.bincount(node, weight, leaves)
        value[t] = rate * leaf_s / (leaf_w + ridge)
        margin += value[t][node]
    return BoostedTrees(FlatTrees(feature, threshold, value), base)
