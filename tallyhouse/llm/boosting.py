"""Gradient-boosted trees for a bounded sample of dense features.

The trees are oblivious: all nodes at a level share the same split, so a row's split outcomes form
the bits of its leaf index and a whole batch is scored with a few comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, LEARNING_RATE = 40, 3, 0.25
THRESHOLDS, L2_PENALTY, MIN_GAIN = 48, 2.0, 2.0


@dataclass(frozen=True)
class Tree:
    """An oblivious tree whose level ``i`` splits on ``features[i]`` exceeding ``thresholds[i]``."""

    features: list[int]
    thresholds: list[float]
    leaves: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        exceeds_threshold = rows[:, self.features] > self.thresholds
        return self.leaves[exceeds_threshold @ (1 << np.arange(len(self.features)))]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values, added to ``bias``, give the log odds of label 1."""

    bias: float
    trees: list[Tree]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, rising: np.ndarray
    ) -> BoostedTrees:
        """Fit the ensemble with Newton steps on the logistic loss.

        For features flagged in ``rising``, a split has zero gain where it would decrease the odds.
        """
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        if len(np.unique(labels)) < 2:
            return cls(bias, [])
        bin_edges = [_candidate_thresholds(column) for column in rows.T]
        bins = [
            np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)
        ]
        margins, trees = np.full(len(labels), bias), []
        for _ in range(TREES):
            probs = 1 / (1 + np.exp(-margins))
            trees.append(
                _fit_tree(bin_edges, bins, rising, labels - probs, probs * (1 - probs))
            )
            margins += trees[-1](rows)
        return cls(bias, trees)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Predict the margin (log odds) of each row."""
        return sum((tree(rows) for tree in self.trees), np.full(len(rows), self.bias))


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return evenly sampled midpoints between adjacent distinct values, followed by infinity."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    return np.append(midpoints[:: len(midpoints) // THRESHOLDS + 1], np.inf)


def _fit_tree(
    bin_edges: list[np.ndarray],
    bins: list[np.ndarray],
    rising: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Tree:
    leaf_indices, features, thresholds = np.zeros(len(residuals), np.int64), [], []
    for level in range(DEPTH):
        gains = [
            _compute_split_gains(
                leaf_indices * len(edges) + row_bins,
                (2**level, len(edges)),
                residuals,
                hessians,
                is_increasing,
            )
            for edges, row_bins, is_increasing in zip(bin_edges, bins, rising)
        ]
        best_feature = int(np.argmax([gain.max() for gain in gains]))
        if gains[best_feature].max() < MIN_GAIN * 2**level:
            break
        features.append(best_feature)
        thresholds.append(bin_edges[best_feature][gains[best_feature].argmax()])
        leaf_indices += (bins[best_feature] > gains[best_feature].argmax()) << level
    residual_sums, hessian_sums = (
        np.bincount(leaf_indices, values, 2 ** len(features))
        for values in (residuals, hessians)
    )
    return Tree(
        features,
        thresholds,
        LEARNING_RATE * residual_sums / (hessian_sums + L2_PENALTY),
    )


def _compute_split_gains(
    bin_indices: np.ndarray,
    shape: tuple,
    residuals: np.ndarray,
    hessians: np.ndarray,
    is_increasing: bool,
) -> np.ndarray:
    """Compute the split gain of each of a feature's thresholds, summed over the leaf histograms."""
    left = np.stack(
        [
            np.bincount(bin_indices, values, np.prod(shape))
            for values in (residuals, hessians)
        ]
    )
    left = left.reshape(2, *shape).cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    left_step, right_step, parent_step = (
        residual_sum / (hessian_sum + L2_PENALTY)
        for residual_sum, hessian_sum in (left, right, parent)
    )
    gains = left[0] * left_step + right[0] * right_step - parent[0] * parent_step
    return np.where(is_increasing & (right_step < left_step), 0, gains).sum(axis=0)
