"""Mixtures of normal distributions, each with a full covariance matrix.

`pyspark.ml` fits the mixture: every pass adds up weighted moments in the tasks.
The fitted densities are plain column expressions, so scoring needs no Python.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A component whose least standard deviation is below this has collapsed onto equal rows.
LEAST_DEVIATION = 1e-3


@dataclass
class Mixture:
    """Components by weight, mean and covariance, and the mean log-density of the rows they were fitted on."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    mean_log_density: float

    @property
    def sound(self) -> bool:
        """False if a component has all but lost a dimension, which makes its density grow without end."""
        return bool(np.linalg.eigvalsh(self.covariances).min() > LEAST_DEVIATION**2)

    def renumbered(self, order_key: Callable[[np.ndarray], float]) -> Mixture:
        """The same mixture with its components in ascending order of ``order_key(mean)``."""
        order = sorted(range(len(self.means)), key=lambda c: order_key(self.means[c]))
        return Mixture(self.weights[order], self.means[order], self.covariances[order], self.mean_log_density)

    def columns(self, features: Sequence[str]) -> tuple[list[Column], Column]:
        """``(probabilities, log_density)`` of a row: that it is of each component, and how usual it is."""
        logs = []
        for weight, mean, covariance in zip(self.weights, self.means, self.covariances, strict=True):
            whiten = np.linalg.inv(np.linalg.cholesky(covariance))
            centred = [F.col(c) - float(m) for c, m in zip(features, mean, strict=True)]
            scores = [reduce(lambda a, b: a + b, [x * float(w) for x, w in zip(centred, row[: i + 1])]) for i, row in enumerate(whiten)]
            constant = math.log(weight) - len(mean) / 2 * math.log(2 * math.pi) + float(np.log(np.diag(whiten)).sum())
            logs.append(constant - reduce(lambda a, b: a + b, [z * z for z in scores]) / 2)
        top = F.greatest(*logs) if len(logs) > 1 else logs[0]
        density = top + F.log(reduce(lambda a, b: a + b, [F.exp(x - top) for x in logs]))
        return [F.exp(x - density) for x in logs], density


def fit_mixture(
    rows: DataFrame, features: Sequence[str], k: int, seeds: Sequence[int] = (1, 2, 3), max_iter: int = 500, gain: float = 5e-6
) -> Mixture:
    """The best of several fits of ``k`` components.

    A fit ends when a pass raises the mean log-density by less than ``gain``.
    Fits with a collapsed component don't count; if all have one, there is a
    ``ValueError``.
    """
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows.select(*features)).select("features")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    fits = []
    try:
        n = vectors.count()
        for seed in seeds:
            model = GaussianMixture(k=k, seed=seed, maxIter=max_iter, tol=gain * n).fit(vectors)
            moments = [(g.mean.toArray(), g.cov.toArray()) for g in model.gaussians]
            found = Mixture(
                np.array(model.weights), np.array([m for m, _ in moments]), np.array([c for _, c in moments]), model.summary.logLikelihood / n
            )
            if found.sound:
                fits.append(found)
    finally:
        vectors.unpersist()
    if not fits:
        raise ValueError(f"every fit of {k} components has one that holds only equal rows in some direction")
    return max(fits, key=lambda m: m.mean_log_density)
