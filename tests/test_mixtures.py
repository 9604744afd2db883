"""Mixtures of normal distributions against densities and EM rounds in NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fitloom.operators.mixtures import fit_mixture


def log_parts(x, weights, means, covariances):
    """ln(weight * density) of every row and component."""
    out = []
    for w, m, c in zip(weights, means, covariances):
        away = x - m
        out.append(np.log(w) - 0.5 * (np.einsum("ij,jk,ik->i", away, np.linalg.inv(c), away) + np.linalg.slogdet(2 * np.pi * c)[1]))
    return np.array(out).T


def moments(x, p):
    """The weights, means and covariances that fit the given probabilities best."""
    n = p.sum(axis=0)
    means = p.T @ x / n[:, None]
    return n / len(x), means, [(p[:, c, None] * (x - means[c])).T @ (x - means[c]) / n[c] for c in range(p.shape[1])]


def test_density_columns_equal_numpy(spark):
    draw = np.random.default_rng(3)
    x = np.concatenate([draw.normal(0, 1, (300, 2)), draw.normal(6, 2, (200, 2))])
    rows = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b"]))
    fit = fit_mixture(rows, ["a", "b"], 2).renumbered(lambda mean: mean[0])
    probabilities, density = fit.columns(["a", "b"])
    found = rows.select("a", "b", *probabilities, density).toPandas().to_numpy()
    parts = log_parts(found[:, :2], fit.weights, fit.means, fit.covariances)
    assert np.allclose(found[:, 4], np.logaddexp.reduce(parts, axis=1))
    assert np.allclose(found[:, 2:4], np.exp(parts - found[:, 4:]))
    assert np.allclose(fit.means[0], 0, atol=0.3) and abs(found[:, 4].mean() - fit.mean_log_density) < 1e-3


def test_collapsed_components_are_refused(spark):
    rows = spark.createDataFrame([(float(i % 5), 1.0) for i in range(50)], "a double, b double")
    with pytest.raises(ValueError):
        fit_mixture(rows, ["a", "b"], 2, seeds=(1,))
