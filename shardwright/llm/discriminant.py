"""Regularised quadratic discriminant analysis for two classes (Friedman, 1989)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian density weighted by its prior. The covariance is factored once, at fit time."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square(
            (points - self.mean) @ self.inverse_cholesky.T
        ).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QuadraticDiscriminant:
    negative: Gaussian
    positive: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QuadraticDiscriminant:
        """Fit from per-class `moments`: the sum of outer products of the feature vectors, each prefixed with a 1.

        Each class covariance is blended with the pooled covariance by `pooling`, then shrunk by
        `shrinkage` towards the diagonal matrix of overall variances, which keeps it invertible.
        If either class has no rows, both use the same distribution and differ only in their priors.
        """
        counts = moments[:, 0, 0]
        total_moments = moments.sum(axis=0)
        priors = (counts + 1) / (counts.sum() + 2)
        class_stats = [
            _mean_and_covariance(class_moments if counts.all() else total_moments)
            for class_moments in moments
        ]
        pooled_cov = sum(prior * cov for prior, (_, cov) in zip(priors, class_stats))
        variances = _mean_and_covariance(total_moments)[1].diagonal()
        target = np.diag(np.where(variances > 1e-9, variances, 1))
        gaussians = [
            Gaussian.of(
                mean,
                (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled_cov)
                + shrinkage * target,
                prior,
            )
            for prior, (mean, cov) in zip(priors, class_stats)
        ]
        return cls(*gaussians)

    def probability(self, points: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class."""
        log_odds = self.positive.log_density(points) - self.negative.log_density(points)
        return np.exp(-np.logaddexp(0, -log_odds))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
