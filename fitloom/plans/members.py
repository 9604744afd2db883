"""Yearly spend of shop members: least-squares fits and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.keyed import keyed_split
from fitloom.operators.evaluation import regression_metrics
from fitloom.operators.features import assemble
from fitloom.operators.regression import LinearFit, coefficient_intervals, fit_linear, fit_report
from fitloom.operators.stats import correlations_with
from fitloom.session import read_table

SPEND_FEATURES = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]
SPEND_LABEL = "yearly_amount_spent"
SPLIT_SALT = "12345"


@dataclass
class RegressionRun:
    """Everything one regression workflow produces.

    ``scored`` and ``preview`` are lazy; ``report()`` runs the metrics pass.
    """

    fit: LinearFit
    scored: DataFrame
    label: str
    columns: list[str]
    preview: DataFrame

    def report(self) -> DataFrame:
        """``term, value``: coefficients, intercept, rmse, r2 and n_rows."""
        return fit_report(self.fit, self.scored, self.label)


def regression_workflow(
    table: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    preview_rows: int = 5,
    **params,
) -> RegressionRun:
    """Assemble ``features`` in order and fit ``label`` on all rows.

    The label keeps its own name. Returns the coefficient/metric report, the
    scored training rows (key, label, prediction, residual), the column list
    and a preview ordered by key.
    """
    rows = table.select(key, label, *features)
    vectors = assemble(rows, features)
    fit = fit_linear(vectors, features, label_col=label, **params)
    scored = fit.model.transform(vectors).select(
        key, label, "prediction", (F.col(label) - F.col("prediction")).alias("residual")
    )
    preview = table.orderBy(key).limit(preview_rows)
    return RegressionRun(fit, scored, label, list(table.columns), preview)


def spend_run(spark: SparkSession, root: str) -> RegressionRun:
    members = read_table(spark, root, "shop_members")
    return regression_workflow(members, "member_id", SPEND_LABEL, SPEND_FEATURES)


def spend_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    """OLS of yearly spend on four usage measures: terms, rmse, r2, n_rows."""
    return spend_run(spark, root).report()


def spend_regression_coefficient_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Standard error, t-value and p-value of each spend OLS coefficient.

    The fit of ``spend_regression_fit``; shows which usage measures move
    yearly spend beyond sampling noise.
    """
    return coefficient_intervals(spend_run(spark, root).fit)


def spend_regression_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Per-member prediction and residual of the spend fit."""
    return spend_run(spark, root).scored.select("member_id", SPEND_LABEL, "prediction", "residual")


def spend_regression_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Fit on a keyed 70% of members; rmse and r2 on both sets."""
    members = read_table(spark, root, "shop_members").select("member_id", SPEND_LABEL, *SPEND_FEATURES)
    train, test = keyed_split(members, "member_id", SPLIT_SALT, 0.7)
    fit = fit_linear(assemble(train, SPEND_FEATURES), SPEND_FEATURES, label_col=SPEND_LABEL)
    parts = []
    for name, rows in (("train", train), ("test", test)):
        scored = rows.withColumn("prediction", fit.score_columns(SPEND_FEATURES))
        parts.append(regression_metrics(scored, SPEND_LABEL).select(F.lit(name).alias("split"), "*"))
    return parts[0].unionByName(parts[1])


def spend_feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each usage measure with yearly spend, with its mean and sd."""
    members = read_table(spark, root, "shop_members")
    return correlations_with(members, SPEND_FEATURES, SPEND_LABEL)


SPEND_FEATURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, corr({c}, yearly_amount_spent) AS corr,
       avg({c}) AS mean, stddev_samp({c}) AS stddev
FROM shop_members"""
    for c in SPEND_FEATURES
)
