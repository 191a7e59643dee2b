"""Calibrate classifier logits to probabilities, with per-language thresholds.

Based on Platt, "Probabilistic Outputs for Support Vector Machines" (1999). All languages share a slope
and an offset. Each adds its own shift, which a prior shrinks towards 0 for languages with few examples.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from lobbygraph.llm.text_cnn import sigmoid

# Prior variances. The prior mean is 1 for the slope and 0 for the offset and shifts.
SLOPE_VARIANCE = 0.1
OFFSET_VARIANCE = 4.0
SHIFT_VARIANCE = 1.0
SLOPES, OFFSETS = (0.05, 20.0), (-30.0, 30.0)
SWEEPS, HALVINGS = 30, 30


class Calibration(NamedTuple):
    slope: float
    offset: float
    shifts: dict[str, float]

    def chances(self, logits: np.ndarray, languages: Sequence[str]) -> np.ndarray:
        shifts = np.array([self.shifts.get(language, 0.0) for language in languages])
        return sigmoid(self.slope * logits + self.offset + shifts)

    def threshold(self, language: str, probability: float) -> float:
        """Return the logit at which a text in ``language`` reaches the given probability."""
        return (
            np.log(probability / (1 - probability))
            - self.offset
            - self.shifts.get(language, 0.0)
        ) / self.slope


def fit_calibration(
    logits: np.ndarray, labels: np.ndarray, languages: np.ndarray, weights: np.ndarray
) -> Calibration:
    """Fit the maximum a posteriori calibration on weighted held-out examples. Empty input gives a neutral one."""
    unique_languages, language_ids = np.unique(languages, return_inverse=True)

    def compute_residuals(
        slope: float, offset: float, shifts: np.ndarray
    ) -> np.ndarray:
        return weights * (
            sigmoid(slope * logits + offset + shifts[language_ids]) - labels
        )

    slope, offset, shifts = 1.0, 0.0, np.zeros(len(unique_languages))
    for _ in range(SWEEPS):
        slope = _find_root(
            lambda x: compute_residuals(x, offset, shifts) @ logits
            + (x - 1) / SLOPE_VARIANCE,
            SLOPES,
        )
        offset = _find_root(
            lambda x: compute_residuals(slope, x, shifts).sum() + x / OFFSET_VARIANCE,
            OFFSETS,
        )
        shifts = _find_root(
            lambda x: np.bincount(language_ids, compute_residuals(slope, offset, x))
            + x / SHIFT_VARIANCE,
            OFFSETS,
            shifts.shape,
        )
    return Calibration(
        float(slope),
        float(offset),
        dict(zip(unique_languages.tolist(), shifts.tolist())),
    )


def _find_root(
    func: Callable[[np.ndarray], np.ndarray],
    bounds: tuple[float, float],
    shape: tuple = (),
) -> np.ndarray:
    """Find the element-wise roots of an increasing function by bisection."""
    low, high = (np.full(shape, bound) for bound in bounds)
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        is_positive = func(middle) > 0
        low = np.where(is_positive, low, middle)
        high = np.where(is_positive, middle, high)
    return (low + high) / 2
