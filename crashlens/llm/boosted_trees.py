"""Gradient-boosted trees over histograms, for a probability of one of two classes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth, flattened into arrays.

    Node ``i`` of a tree goes on to ``2 * i + 1``, or to ``2 * i + 2`` if the
    feature's bin is above the node's; ``values`` has the leaves in order.
    """

    edges: list[np.ndarray]
    features: np.ndarray
    bins: np.ndarray
    values: np.ndarray
    start: float

    def binned(self, table: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column) for edges, column in zip(self.edges, table.T)], axis=1).astype(np.uint8)

    def probability(self, table: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of features."""
        if not len(table):
            return np.zeros(0)
        binned, rows = self.binned(table), np.arange(len(table))
        total = np.full(len(table), self.start)
        depth = int(np.log2(self.values.shape[1]))
        for features, bins, values in zip(self.features, self.bins, self.values):
            node = np.zeros(len(table), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (binned[rows, features[node]] > bins[node])
            total += values[node - (len(values) - 1)]
        return 1 / (1 + np.exp(-total))


def fit(
    table: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    n_bins: int = 64,
    smoothing: float = 5.0,
) -> Trees:
    """Trees for ``labels`` (0 or 1) over the rows of ``table``.

    Each feature is cut at its quantiles into at most ``n_bins`` bins. All nodes
    of a level are split at once, from sums of gradients by node, feature and bin.
    ``smoothing`` is added to each leaf's weight. Without rows of both classes the
    probability is that of the labels everywhere, or a half without any row.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    n_rows, n_features = table.shape
    cuts = np.linspace(0, 1, n_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, cuts)) if n_rows else np.zeros(0) for column in table.T]
    inner, leaves = 2**depth - 1, 2**depth
    trees = Trees(edges, *(np.zeros((n_trees, inner), np.int64) for _ in range(2)), np.zeros((n_trees, leaves)), start)
    if not n_rows or labels.min() == labels.max():
        return trees
    binned = trees.binned(table).astype(np.int64)
    cells = binned + n_bins * np.arange(n_features)
    total = np.full(n_rows, start)
    for tree in range(n_trees):
        probability = 1 / (1 + np.exp(-total))
        gradient, weight = labels - probability, probability * (1 - probability)
        node = np.zeros(n_rows, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * n_features * n_bins + cells).ravel()
            shape = count, n_features, n_bins
            left, left_weight = (
                np.bincount(at, np.repeat(x, n_features), np.prod(shape)).reshape(shape).cumsum(axis=2) for x in (gradient, weight)
            )
            right, right_weight = left[..., -1:] - left, left_weight[..., -1:] - left_weight
            gain = left**2 / (left_weight + smoothing) + right**2 / (right_weight + smoothing)
            best = gain.reshape(count, -1).argmax(axis=1)
            trees.features[tree, first : first + count] = best // n_bins
            trees.bins[tree, first : first + count] = best % n_bins
            node = 2 * node + 1 + (binned[np.arange(n_rows), trees.features[tree, node]] > trees.bins[tree, node])
        leaf = node - inner
        sums, weights = np.bincount(leaf, gradient, leaves), np.bincount(leaf, weight, leaves)
        trees.values[tree] = rate * sums / (weights + smoothing)
        total += trees.values[tree, leaf]
    return trees
