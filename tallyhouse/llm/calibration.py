"""Isotonic calibration of classifier margins into probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Weight of a term that strictly increases with the margin, to preserve ranking within flat steps.
TIE_BREAK = 0.002


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing curve through ``margins`` and ``probabilities``, clamped at both ends."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm. Empty input gives probability 0.5."""
        if not len(margins):
            return cls(np.zeros(1), np.full(1, 0.5))
        unique_margins, group_ids = np.unique(margins, return_inverse=True)
        steps = []
        for high, positives, count in zip(
            unique_margins, np.bincount(group_ids, labels), np.bincount(group_ids)
        ):
            low = high
            while steps and steps[-1][2] * count >= positives * steps[-1][3]:
                low, _, prev_positives, prev_count = steps.pop()
                positives = positives + prev_positives
                count = count + prev_count
            steps.append((low, high, positives, count))
        lows, highs, positives, counts = np.array(steps).T
        return cls(
            np.column_stack([lows, highs]).ravel(), np.repeat(positives / counts, 2)
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each margin."""
        calibrated = np.interp(margins, self.margins, self.probabilities)
        return (1 - TIE_BREAK) * calibrated + TIE_BREAK * (
            0.5 + np.arctan(margins) / np.pi
        )
