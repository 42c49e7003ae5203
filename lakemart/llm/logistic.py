"""Ridge logistic regression, fit on a bounded sample and small enough to send to every task."""

from dataclasses import dataclass
from typing import Self

import numpy as np

MAX_NEWTON_STEPS = 50
TOLERANCE = 1e-6


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray, ridge: float) -> Self:
        """Fit targets in [0, 1] with the damped Newton method. With no rows, the model predicts 0.5."""
        design = np.column_stack((features, np.ones(len(features))))
        penalty = np.append(np.full(features.shape[1], ridge), 1e-3)

        def loss(candidate: np.ndarray) -> float:
            margins = design @ candidate
            return (
                np.logaddexp(0, margins).sum()
                - targets @ margins
                + penalty @ candidate**2 / 2
            )

        coefs = np.zeros(design.shape[1])
        for _ in range(MAX_NEWTON_STEPS):
            probs = sigmoid(design @ coefs)
            gradient = design.T @ (probs - targets) + penalty * coefs
            weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalty), gradient
            )
            if gradient @ step < TOLERANCE:
                break
            current_loss = loss(coefs)
            while loss(coefs - step) > current_loss:
                step /= 2
            coefs = coefs - step
        return cls(coefs[:-1], coefs[-1])

    @classmethod
    def calibration(cls, margins: np.ndarray, labels: np.ndarray) -> Self:
        """Fit Platt scaling on held-out margins, with targets smoothed away from 0 and 1."""
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        return cls.fit(margins, targets, ridge=1.0)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return log odds, summed per row so results do not depend on other rows in the batch."""
        return (features * self.weights).sum(axis=1) + self.bias


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
