"""Gradient-boosted trees on histograms, kept as flat arrays that are walked for many rows at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of one depth: node ``k`` has the children ``2k + 1`` and ``2k + 2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; a value above it goes right
    value: np.ndarray  # trees x leaves
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.prior)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15,
          n_bins: int = 64, smoothing: float = 5.0) -> Forest:
    """Fit trees to the logistic loss; splits come from sums of gradients per histogram bin.

    Without rows, or with one label only, the forest gives the (smoothed) share of label 1.
    """
    y = np.asarray(y, float)
    share = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if not len(y) or y.min() == y.max():
        return Forest(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), prior)
    n, m = x.shape
    edges = np.quantile(x, np.linspace(0, 1, n_bins + 1)[1:-1], axis=0)
    bins = np.column_stack([np.searchsorted(edges[:, k], x[:, k]) for k in range(m)])
    slots = bins + n_bins * np.arange(m)
    total = np.full(n, prior)
    features, thresholds, values = [], [], []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            at, width = 2**level - 1, 2**level
            index = ((node - at)[:, None] * (m * n_bins) + slots).ravel()
            sums = [np.bincount(index, np.repeat(v, m), width * m * n_bins)
                    .reshape(width, m, n_bins).cumsum(axis=2) for v in (gradient, weight)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + smoothing) + (all_g - g)**2 / (all_h - h + smoothing)
            gain = (gain - all_g**2 / (all_h + smoothing))[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            chosen = gain[np.arange(width), best] > 1e-6
            where, cut = np.divmod(best, n_bins - 1)
            feature[at:at + width] = np.where(chosen, where, 0)
            threshold[at:at + width] = np.where(chosen, edges[cut, where], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * (np.bincount(leaf, gradient, inner + 1)
                        / (np.bincount(leaf, weight, inner + 1) + smoothing))
        total += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return Forest(np.array(features), np.array(thresholds), np.array(values), prior)
