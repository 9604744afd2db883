"""Linear regression with `pyspark.ml`.

With up to 4,096 features ``LinearRegression`` uses its normal-equation
solver: one pass over the rows aggregates the d x d moments, and the solve
(Cholesky, or OWL-QN when there is an L1 term) runs on those moments alone.
Tightening the tolerance therefore costs no extra passes over the data.

The objective is SSE/(2n) + L*A*sum_j(sd_j*|b_j|) + L*(1-A)/(2*sd_y)*sum_j((sd_j*b_j)^2)
with population standard deviations and an unpenalised intercept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import dot_with
from fitloom.operators.evaluation import regression_metrics


@dataclass
class LinearFit:
    """Coefficients of a fitted linear model and its training trace."""

    terms: list[str]
    coefficients: list[float]
    intercept: float
    iterations: int
    objective_history: list[float]
    model: LinearRegressionModel | None = field(default=None, repr=False)

    def score_columns(self, columns: Sequence[str]) -> Column:
        """intercept + sum of coefficient times column, as one expression."""
        total = F.lit(self.intercept)
        for c, b in zip(columns, self.coefficients):
            total = total + F.col(c).cast("double") * F.lit(b)
        return total


def linear_regression(
    features_col: str = "features",
    label_col: str = "label",
    reg_param: float = 0.0,
    elastic_net_param: float = 0.0,
    fit_intercept: bool = True,
    max_iter: int = 1000,
    tol: float = 1e-12,
) -> LinearRegression:
    return LinearRegression(
        featuresCol=features_col,
        labelCol=label_col,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
        fitIntercept=fit_intercept,
        standardization=True,
        solver="auto",
        maxIter=max_iter,
        tol=tol,
    )


def from_model(model: LinearRegressionModel, terms: Sequence[str]) -> LinearFit:
    summary = model.summary
    return LinearFit(
        terms=list(terms),
        coefficients=[float(v) for v in model.coefficients.toArray()],
        intercept=float(model.intercept),
        iterations=int(summary.totalIterations),
        objective_history=[float(v) for v in summary.objectiveHistory],
        model=model,
    )


def fit_linear(
    df: DataFrame,
    terms: Sequence[str],
    features_col: str = "features",
    label_col: str = "label",
    **params,
) -> LinearFit:
    """Fit on the ``(label, features)`` columns of ``df``."""
    estimator = linear_regression(features_col, label_col, **params)
    return from_model(estimator.fit(df.select(label_col, features_col)), terms)


def fit_report(
    fit: LinearFit,
    scored: DataFrame,
    label_col: str,
    prediction_col: str = "prediction",
    extra: Sequence[str] = ("rmse", "r2", "n_rows"),
) -> DataFrame:
    """``term, value`` rows: coefficients, intercept, then training metrics."""
    spark = SparkSession.getActiveSession()
    metrics = regression_metrics(scored, label_col, prediction_col).first()
    rows = list(zip(fit.terms, fit.coefficients)) + [("intercept", fit.intercept)]
    rows += [(name, float(metrics[name])) for name in extra]
    return spark.createDataFrame(rows, "term string, value double")


def history_table(fits: Sequence[tuple[str, LinearFit]]) -> DataFrame:
    """``fit, iteration, objective, total_iterations`` for each named fit."""
    spark = SparkSession.getActiveSession()
    rows = [
        (name, i, float(v), fit.iterations)
        for name, fit in fits
        for i, v in enumerate(fit.objective_history)
    ]
    return spark.createDataFrame(
        rows, "fit string, iteration int, objective double, total_iterations int"
    )


def coefficient_intervals(fit: LinearFit) -> DataFrame:
    """``term, value, std_error, t_value, p_value`` for each coefficient and the intercept.

    Valid for unpenalised fits solved by the normal equations: standard
    errors are sqrt(diag((X'X)^-1) * SSE / (n - p - 1)), read from the
    training summary (the inverse diagonal comes with the solve; SSE takes
    one more pass over the scored rows). p-values are two-sided from
    Student's t with n - p - 1 degrees of freedom.
    """
    spark = SparkSession.getActiveSession()
    summary = fit.model.summary
    errors = [float(v) for v in summary.coefficientStandardErrors]
    t_values = [float(v) for v in summary.tValues]
    p_values = [float(v) for v in summary.pValues]
    values = list(fit.coefficients) + [fit.intercept]
    terms = list(fit.terms) + ["intercept"]
    rows = list(zip(terms, values, errors, t_values, p_values))
    return spark.createDataFrame(
        rows, "term string, value double, std_error double, t_value double, p_value double"
    )


def row_influence(rows: DataFrame, key: str, label_col: str, fit: LinearFit) -> DataFrame:
    """``key, leverage, std_residual, cooks_distance`` of every training row of an unpenalised fit.

    Leverage is taken on standardised features, so it does not depend on their
    units: 1/n + z'(Z'Z)^-1 z. One aggregation gives the moments and the
    residual error; the inverse of the d x d correlations is factored on the
    driver and applied to each row as a plain expression. A constant feature
    adds no leverage. The standardised residual is null where the leverage is 1.
    """
    terms, p = fit.terms, len(fit.terms) + 1
    scored = rows.withColumn("_residual", F.col(label_col) - fit.score_columns(terms))
    pairs = [(i, j) for i in range(len(terms)) for j in range(i)]
    n, error, *moments = scored.agg(
        F.count(F.lit(1)),
        F.sum(F.col("_residual") * F.col("_residual")),
        *[F.avg(t) for t in terms],
        *[F.stddev_samp(t) for t in terms],
        *[F.corr(terms[i], terms[j]) for i, j in pairs],
    ).first()
    means, deviations, shared = moments[: p - 1], moments[p - 1 : 2 * p - 2], moments[2 * p - 2 :]
    correlation = np.diag([1.0 if s else 0.0 for s in deviations])
    for (i, j), r in zip(pairs, shared, strict=True):
        correlation[i, j] = correlation[j, i] = r if r is not None and np.isfinite(r) else 0.0
    values, vectors = np.linalg.eigh(correlation)
    used = values > 1e-12 * max(values.max(), 1.0)
    factors = vectors[:, used] / np.sqrt(values[used] * max(n - 1, 1))
    z = [(F.col(t) - F.lit(m)) / F.lit(s) if s else F.lit(0.0) for t, m, s in zip(terms, means, deviations, strict=True)]
    leverage = F.lit(1.0 / max(n, 1))
    for factor in factors.T:
        part = sum((F.lit(float(w)) * x for w, x in zip(factor, z, strict=True)), F.lit(0.0))
        leverage = leverage + part * part
    spread = float(np.sqrt(error / (n - p))) if n > p else None
    h, r = F.col("leverage"), F.col("std_residual")
    return (
        scored.select(key, "_residual", leverage.alias("leverage"))
        .withColumn("std_residual", F.try_divide("_residual", F.lit(spread).cast("double") * F.sqrt(F.greatest(1 - h, F.lit(0.0)))))
        .select(key, "leverage", "std_residual", F.try_divide(r * r * h, (1 - h) * F.lit(p)).alias("cooks_distance"))
    )
