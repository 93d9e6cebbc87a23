"""Binary quadratic discriminant analysis (QDA) with covariance shrinkage.

See Friedman, "Regularized Discriminant Analysis", JASA 1989.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Moments(NamedTuple):
    """Sufficient statistics for one class: the row count, feature sums and sum of outer products."""

    count: float
    sums: np.ndarray
    products: np.ndarray

    def mean(self) -> np.ndarray:
        """Return the mean feature vector."""
        return self.sums / self.count

    def covariance(self) -> np.ndarray:
        """Return the maximum-likelihood covariance matrix."""
        return self.products / self.count - np.outer(self.mean(), self.mean())


class _Gaussian(NamedTuple):
    mean: np.ndarray
    inverse_cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: log det(factor) minus half the squared Mahalanobis distance."""
        whitened = (features - self.mean) @ self.inverse_cholesky.T
        return (
            np.log(np.diag(self.inverse_cholesky)).sum() - (whitened**2).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class Discriminant:
    """A fitted model. Its covariances are factored once, so scoring is one small matrix product per class."""

    prior_log_odds: float
    classes: tuple[_Gaussian, _Gaussian] | None

    @classmethod
    def fit(
        cls, negative: Moments, positive: Moments, pooling: float, sphering: float
    ) -> "Discriminant":
        """Fit on standardised features. If either class is empty, the model uses only the smoothed class priors.

        Args:
            pooling: Shrinkage of each class covariance towards the pooled covariance, from 0 to 1.
            sphering: Further shrinkage towards the identity. Must be above 0, which makes every covariance invertible.
        """
        if not (0 <= pooling <= 1 and 0 < sphering <= 1):
            raise ValueError(
                "pooling must be from 0 to 1, and sphering above 0 and at most 1"
            )
        prior = float(np.log((positive.count + 1) / (negative.count + 1)))
        if not (negative.count and positive.count):
            return cls(prior, None)
        total = Moments(*(neg + pos for neg, pos in zip(negative, positive)))
        variances = np.diag(total.covariance())
        identity = np.diag(np.where(variances > 1e-10, variances, 1))
        pooled_cov = (
            negative.count * negative.covariance()
            + positive.count * positive.covariance()
        ) / total.count

        def fit_gaussian(moments: Moments) -> _Gaussian:
            shrunk_cov = (1 - sphering) * (
                (1 - pooling) * moments.covariance() + pooling * pooled_cov
            ) + sphering * identity
            return _Gaussian(
                moments.mean(), np.linalg.inv(np.linalg.cholesky(shrunk_cov))
            )

        return cls(prior, (fit_gaussian(negative), fit_gaussian(positive)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        if self.classes is None:
            return np.full(len(features), self.prior_log_odds)
        negative, positive = self.classes
        return (
            self.prior_log_odds
            + positive.log_density(features)
            - negative.log_density(features)
        )
