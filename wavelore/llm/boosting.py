"""Histogram gradient-boosted trees for two classes, in numpy.

Features are cut into at most 64 quantile bins; each tree is grown level by
level from gradient sums per bin.  A fitted model is three flat arrays, one
row per tree with its nodes in breadth-first order, so that a whole batch
descends one level with three array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """Flattened complete trees; ``leaf`` values are log odds."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        odds = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            odds += leaf[node - inner]
        return 1.0 / (1.0 + np.exp(-odds))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    l2: float = 1.0,
    min_weight: float = 1.0,
) -> TreeEnsemble:
    """Fit log-loss boosting; with one class or no rows the model is a constant."""
    rows, features = x.shape if x.ndim == 2 else (0, 1)
    share = (float(np.sum(y)) + 0.5) / (rows + 1.0)
    base = float(np.log(share / (1.0 - share)))
    inner = 2**depth - 1
    empty = np.zeros((0, inner))
    if rows == 0 or y.min() == y.max():
        return TreeEnsemble(base, empty.astype(np.int64), empty, np.zeros((0, inner + 1)))

    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    cell_of = np.arange(features) * bins + binned
    odds = np.full(rows, base)
    all_features, all_thresholds, all_leaves = [], [], []
    for _ in range(trees):
        p = 1.0 / (1.0 + np.exp(-odds))
        gradient, weight = y - p, p * (1.0 - p)
        feature = np.zeros(inner, dtype=np.int64)
        threshold = np.full(inner, np.inf)
        node = np.zeros(rows, dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cells = (node - first)[:, None] * (features * bins) + cell_of
            shape = (width, features, bins)
            size = width * features * bins
            g = np.bincount(cells.ravel(), np.repeat(gradient, features), size).reshape(shape).cumsum(2)
            h = np.bincount(cells.ravel(), np.repeat(weight, features), size).reshape(shape).cumsum(2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
            gain[(h < min_weight) | (h_all - h < min_weight)] = -1.0
            best = gain.reshape(width, -1).argmax(1)
            for k, cell in enumerate(best):
                f, b = divmod(int(cell), bins)
                if gain[k, f, b] > 1e-9 and b < len(cuts[f]):
                    feature[first + k], threshold[first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(rows), feature[node]] > threshold[node])
        place = node - inner
        leaf = rate * np.bincount(place, gradient, inner + 1) / (np.bincount(place, weight, inner + 1) + l2)
        odds += leaf[place]
        all_features.append(feature)
        all_thresholds.append(threshold)
        all_leaves.append(leaf)
    return TreeEnsemble(base, np.array(all_features), np.array(all_thresholds), np.array(all_leaves))
