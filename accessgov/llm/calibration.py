"""Calibrate raw model scores into probabilities using held-out examples."""

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1e-6
_TEMPERATURE_RANGE = (0.01, 100.0)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class PlattScale:
    """Sigmoid score calibration (Platt, "Probabilistic outputs for support vector machines", 1999)."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    @classmethod
    def fit(
        cls, scores: np.ndarray, pos_counts: np.ndarray, neg_counts: np.ndarray
    ) -> "PlattScale | None":
        """Fit the sigmoid by maximum likelihood, given the positive and negative example counts for each score.

        Return None if either class has no examples, the scores are constant, or the fitted slope is not positive.
        """
        total_pos = pos_counts.sum()
        total_neg = neg_counts.sum()
        if not total_pos or not total_neg or np.ptp(scores) == 0:
            return None
        counts = pos_counts + neg_counts
        # Smooth the targets away from 0 and 1 to keep the slope finite when the classes are perfectly separable.
        targets = pos_counts * (total_pos + 1) / (total_pos + 2) + neg_counts / (
            total_neg + 2
        )
        design = np.column_stack([scores, np.ones(len(scores))])

        def loss(params: np.ndarray) -> float:
            return counts @ np.logaddexp(0, design @ params) - targets @ (
                design @ params
            )

        params = np.zeros(2)
        for _ in range(50):
            probs = sigmoid(design @ params)
            hessian = design.T * (
                counts * probs * (1 - probs)
            ) @ design + _L2_PENALTY * np.eye(2)
            step = np.linalg.solve(hessian, design.T @ (counts * probs - targets))
            while loss(params - step) > loss(params):
                step /= 2
            params -= step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*map(float, params)) if params[0] > 0 else None


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the softmax temperature by maximum likelihood. Return 1 if there are no examples or fewer than 2 classes."""
    num_examples, num_classes = logits.shape
    if not num_examples or num_classes < 2:
        return 1.0
    # Label smoothing worth one uniformly labelled example, so that perfect accuracy does not imply certainty.
    smoothing = 1 / (num_examples + 1)
    target_logits = (1 - smoothing) * logits[
        np.arange(num_examples), labels
    ] + smoothing * logits.mean(axis=1)
    low, high = _TEMPERATURE_RANGE
    for _ in range(30):
        mid = (low * high) ** 0.5
        overconfident = (softmax(logits / mid) * logits).sum() > target_logits.sum()
        low, high = (mid, high) if overconfident else (low, mid)
    return (low * high) ** 0.5
