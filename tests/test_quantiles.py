"""Quantile fits against a bound that no function can beat."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fitloom.operators.classification import UnfinishedFit
from fitloom.operators.quantiles import fit_quantiles
from fitloom.plans import listings


def loss(residual, level):
    return np.where(residual >= 0, level * residual, (level - 1) * residual).mean()


def least_loss(x, y, fitted, level):
    """A bound below the mean loss of every linear function.

    Weights between level - 1 and level that are orthogonal to the features give
    such a bound. Rows clearly above or below the fit have their weight; those
    nearest to it are set so that the sums come out right.
    """
    a = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0), np.ones(len(y))])
    residual = y - fitted
    near_first = np.argsort(np.abs(residual))
    for n in range(10, len(y), 5):
        weight = np.where(residual >= 0, level, level - 1.0)
        near = near_first[:n]
        weight[near] = level - 0.5
        weight[near] -= np.linalg.lstsq(a[near].T, a.T @ weight, rcond=None)[0]
        if (weight <= level).all() and (weight >= level - 1).all():
            return weight @ y / len(y)
    raise AssertionError("no bound found")


def test_price_ranges_have_the_least_loss(spark, root):
    frame = pd.read_parquet(f"{root}/home_listings.parquet").dropna(subset=listings.PRICE_FEATURES)
    found = listings.listing_price_ranges(spark, root).toPandas()
    assert sorted(found["listing_id"]) == sorted(frame["listing_id"])
    priced = frame.dropna(subset=["price"]).merge(found, on="listing_id")
    x, y = priced[listings.PRICE_FEATURES].to_numpy(), priced["price"].to_numpy()
    for level, name in ((0.05, "low"), (0.5, "middle"), (0.95, "high")):
        fitted = priced[name].to_numpy()
        bound = least_loss(x, y, fitted, level)
        assert bound <= loss(y - fitted, level) * (1 + 1e-12) and loss(y - fitted, level) < bound * 1.02
        assert abs((y < fitted).mean() - level) < max(0.01, 6 / len(y))
        slopes = np.linalg.lstsq(np.column_stack([x, np.ones(len(y))]), fitted, rcond=None)[0]
        for move in np.random.default_rng(1).normal(size=(300, 6)) * np.abs(slopes) * 1e-3:
            moved = fitted + np.column_stack([x, np.ones(len(y))]) @ move
            assert loss(y - moved, level) > loss(y - fitted, level) * (1 - 1e-4)


def test_units_ties_and_lines_do_not_matter(spark):
    draw = np.random.default_rng(2)
    frame = pd.DataFrame({"a": draw.integers(0, 5, 300).astype(float), "b": 3.0, "y": draw.integers(0, 9, 300).astype(float)})
    frame["a_small"], frame["line"] = frame["a"] / 1e6, 2 * frame["a"] + 1
    rows = spark.createDataFrame(frame)
    one, other = (fit_quantiles(rows, [a, "b"], "y", [0.3])[0] for a in ("a", "a_small"))
    losses = [loss(frame["y"] - f.coefficients[0] * frame[a] - f.coefficients[1] * 3 - f.intercept, 0.3) for f, a in ((one, "a"), (other, "a_small"))]
    best = min(loss(frame["y"] - s * frame["a"] - i, 0.3) for s in np.arange(-2, 2.01, 0.25) for i in np.arange(-4, 9.01, 0.25))
    assert max(losses) <= best * (1 + 1e-4) and np.isclose(*losses, rtol=1e-4)
    exact = fit_quantiles(rows, ["a"], "line", [0.05, 0.95])
    assert np.allclose([[f.coefficients[0], f.intercept] for f in exact], [[2, 1], [2, 1]], atol=1e-6)


def test_stopped_or_empty_fits_are_errors(spark):
    rows = spark.createDataFrame([(float(i), float(i * i % 7)) for i in range(50)], "a double, y double")
    with pytest.raises(UnfinishedFit):
        fit_quantiles(rows, ["a"], "y", [0.5], max_passes=2)
    with pytest.raises(ValueError):
        fit_quantiles(rows.limit(0), ["a"], "y", [0.5])
