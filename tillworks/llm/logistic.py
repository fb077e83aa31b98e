"""Logistic regression on a bounded sample, for small classifiers and score calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_NEWTON_STEPS = 30


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, ridge: float = 1.0
    ) -> LogisticModel:
        """Minimise the log loss plus an L2 penalty of ``ridge * sum(weights**2) / 2``, using Newton's method.

        Targets may be soft labels in [0, 1]. With no training rows, the model always predicts 0.5.
        """
        design = np.column_stack([features, np.ones(len(features))])
        penalty = np.append(np.full(features.shape[1], ridge), 1e-3)

        def compute_loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + penalty @ weights**2 / 2

        weights = np.zeros(design.shape[1])
        for _ in range(MAX_NEWTON_STEPS):
            probabilities = sigmoid(design @ weights)
            gradient = (probabilities - targets) @ design + penalty * weights
            weighted_design = (
                design * np.sqrt(probabilities * (1 - probabilities))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalty), gradient
            )
            if gradient @ step < 1e-4:
                break
            while compute_loss(weights - step) > compute_loss(weights):
                step /= 2
            weights -= step
        return cls(weights[:-1], float(weights[-1]))

    @classmethod
    def calibrate(
        cls, scores: np.ndarray, labels: np.ndarray, ridge: float = 0.01
    ) -> LogisticModel:
        """Fit Platt scaling to out-of-sample scores. Label smoothing keeps the weights finite."""
        num_positives = labels.sum()
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        return cls.fit(scores, targets, ridge)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1. Each row's result, including rounding, is independent of the rest of the batch."""
        return (features * self.weights).sum(axis=1) + self.intercept

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1."""
        return sigmoid(self.logits(features))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
