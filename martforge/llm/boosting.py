"""Gradient-boosted regression trees for small tables of numeric features.

Trees are grown level by level on the driver from a bounded sample and are a
few arrays each, small enough to travel with a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: node k splits on feature[k] <= cut[k], children 2k+1 and 2k+2."""

    features: np.ndarray  # trees x inner nodes
    cuts: np.ndarray
    leaves: np.ndarray  # trees x leaves
    bias: float

    def score(self, table: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        total = np.full(len(table), self.bias)
        rows = np.arange(len(table))
        inner = self.features.shape[1]
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(table), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (table[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(table: np.ndarray, label: np.ndarray, *, trees: int = 60, depth: int = 3,
              rate: float = 0.2, shrink: float = 1.0) -> BoostedTrees:
    """Newton boosting of the logistic loss; thresholds come from at most 31 quantiles."""
    label = label.astype(float)
    base = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(base / (1 - base)))
    grids = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) for c in table.T]
    total, inner = np.full(len(table), bias), 2 ** depth - 1
    features, cuts, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h = label - p, p * (1 - p)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(table), np.int64)
        for k in range(inner):
            here = np.flatnonzero(node == k)
            best = 1e-6
            for j, grid in enumerate(grids):
                # Sums right of each threshold give the gain of every split at once.
                slot = np.searchsorted(grid, table[here, j])
                gs = np.bincount(slot, g[here], len(grid) + 1).cumsum()
                hs = np.bincount(slot, h[here], len(grid) + 1).cumsum()
                gain = (gs ** 2 / (hs + shrink) + (gs[-1] - gs) ** 2 / (hs[-1] - hs + shrink)
                        - gs[-1] ** 2 / (hs[-1] + shrink))[:-1]
                if len(gain) and gain.max() > best:
                    best, feature[k], cut[k] = gain.max(), j, grid[gain.argmax()]
            node[here] = 2 * k + 1 + (table[here, feature[k]] > cut[k])
        slot = node - inner
        leaf = rate * (np.bincount(slot, g, inner + 1)
                       / (np.bincount(slot, h, inner + 1) + shrink))
        total += leaf[slot]
        features.append(feature)
        cuts.append(cut)
        leaves.append(leaf)
    return BoostedTrees(np.array(features), np.array(cuts), np.array(leaves), bias)
