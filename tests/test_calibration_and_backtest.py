"""Pooled calibration against its min-max formula, and models of earlier visits against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.operators.calibration import fit_calibration, pool_neighbours
from fitloom.plans import visits
from tests import numeric


def isotonic(outcomes):
    """The best rising fit: the greatest mean from any start, made least by the choice of end."""
    n = len(outcomes)
    sums = np.concatenate([[0.0], np.cumsum(outcomes)])
    return [max(min((sums[b] - sums[a]) / (b - a) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=25), st.integers(1, 25))
def test_pooling_in_parts_equals_the_best_rising_fit(outcomes, cut):
    groups = [(float(i), 1.0, float(x)) for i, x in enumerate(outcomes)]
    pooled = pool_neighbours(pool_neighbours(groups[:cut]) + pool_neighbours(groups[cut:]))
    values = [total / n for _, n, total in pooled for _ in range(int(n))]
    assert np.allclose(values, isotonic(outcomes))


def test_calibration_is_looked_up_from_below(spark):
    rows = [(0.2, 1.0), (0.2, 0.0), (0.4, 0.0), (0.6, 1.0), (None, 1.0), (0.7, None), (float("nan"), 0.0)]
    learnt = fit_calibration(spark.createDataFrame(rows, "p double, y double"), "p", "y")
    asked = spark.createDataFrame([(0.1,), (0.2,), (0.5,), (0.6,), (0.9,), (None,)], "p double")
    assert [r[0] for r in asked.select(learnt.apply("p")).collect()] == [1 / 3, 1 / 3, 1 / 3, 1.0, 1.0, None]
    nothing = fit_calibration(asked.selectExpr("p", "p as y").limit(0), "p", "y")
    assert [r[0] for r in asked.select(nothing.apply("p")).collect()] == [None] * 6


def test_calibrated_clicks_learn_from_may_alone(spark, root):
    frame = visits.ad_click_isotonic_scores(spark, root).toPandas().sort_values(["probability", "visit_id"])
    may = frame[frame["logged_at"] < "2026-06-01"]
    by_score = may.groupby("probability")["label"].agg(["size", "sum"])
    pooled = pool_neighbours([(p, float(n), s) for p, n, s in by_score.itertuples()])
    lows, values = np.array([g[0] for g in pooled]), np.array([g[2] / g[1] for g in pooled])
    step = np.maximum(np.searchsorted(lows, frame["probability"], side="right") - 1, 0)
    assert np.allclose(frame["calibrated"], values[step], atol=1e-12)
    assert np.isclose(may["calibrated"].mean(), may["label"].mean())
    assert (np.diff(frame["calibrated"]) >= 0).all() and len(may) < len(frame)


def test_monthly_backtest_matches_numpy(spark, root):
    rows = visits.clean_click_rows(spark, root, "logged_at").toPandas()
    month = rows["logged_at"].dt.to_period("M")
    found = {r["month"]: r for r in visits.ad_click_monthly_backtest(spark, root).collect()}
    assert sorted(found) == [m.start_time.date() for m in sorted(month.unique())[1:]]
    for m in sorted(month.unique())[1:]:
        train, test = rows[month < m], rows[month == m]
        beta, intercept = numeric.logistic_newton(train[visits.CLICK_FEATURES].to_numpy(), train["label"].to_numpy())
        p = 1 / (1 + np.exp(-(test[visits.CLICK_FEATURES].to_numpy() @ beta + intercept)))
        y = test["label"].to_numpy()
        ranks = pd.Series(p).rank().to_numpy()
        ones = int(y.sum())
        auc = (ranks[y == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(y) - ones)) if 0 < ones < len(y) else None
        r = found[m.start_time.date()]
        assert (r["n_train"], r["n_test"]) == (len(train), len(test))
        assert np.isclose(r["log_loss"], -np.log(np.where(y == 1, p, 1 - p)).mean(), rtol=1e-6)
        assert (r["auc"] is None) == (auc is None) and (auc is None or np.isclose(r["auc"], auc, rtol=1e-9))


def test_backtest_without_a_model_or_with_one_class_has_nulls(spark):
    rows = [(1, float(i), float(i > 5)) for i in range(10)] + [(2, float(i), float(i % 3 == 0)) for i in range(40)] + [(3, 1.0, 1.0)]
    found = visits.backtest_by_period(spark.createDataFrame(rows, "period int, x double, label double"), "period", ["x"]).orderBy("period").collect()
    assert [tuple(r)[:3] for r in found] == [(2, 10, 40), (3, 50, 1)]
    assert found[0]["log_loss"] is None and found[0]["auc"] is None  # period 1 is separated
    assert found[1]["log_loss"] > 0 and found[1]["auc"] is None
    assert visits.backtest_by_period(spark.createDataFrame(rows[:10], "period int, x double, label double"), "period", ["x"]).count() == 0
