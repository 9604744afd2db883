"""Sparse labelled vectors: parsing, regression, classification, clustering.

Lines of three sources share one table: ``regression`` (real labels),
``binary`` (0/1 labels) and ``points`` (3-wide points; label ignored). Each
job parses the lines, keeps the valid lines of its source, and builds vectors
of the source's width (its largest file index), gaps filled with zeros.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.keyed import keyed_split
from fitloom.operators.classification import fit_logistic, predicted_class, probability_from_scored
from fitloom.operators.clustering import Clustering, assign, centers_table, fit_kmeans, renumber
from fitloom.operators.regression import LinearFit, fit_linear, fit_report, history_table
from fitloom.operators.selection import grid_search
from fitloom.session import checkpointed, read_table, run_dir
from fitloom.sources.libsvm import (
    check_libsvm_lines,
    libsvm_vectors,
    parse_libsvm_lines,
    source_width,
    split_checked_lines,
)
from fitloom.plans.members import spend_run

ELASTIC_NET = dict(reg_param=0.3, elastic_net_param=0.8)
OUTER_SALT = "12345"
INNER_SALT = "54321"
TUNING_GRID = [
    {"reg_param": r, "fit_intercept": i, "elastic_net_param": a}
    for r, i, a in itertools.product([0.1, 0.01], [True, False], [0.0, 0.5, 1.0])
]


def parsed_lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return parse_libsvm_lines(read_table(spark, root, "libsvm_lines"))


def source_vectors(spark: SparkSession, root: str, source: str) -> tuple[DataFrame, int]:
    """Valid lines of one source with sparse ``features``, and the width.

    The parsed lines are checkpointed, so the text is parsed once however
    many passes the width, the fit and the scoring make.
    """
    parsed = checkpointed(spark, parsed_lines(spark, root)[0].filter(F.col("source") == source))
    width = source_width(parsed)
    return libsvm_vectors(parsed, width), width


def libsvm_parse(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Parse every line; write parsed rows and the quarantine as tables."""
    path = output or run_dir(spark, "libsvm_parse")
    checked = check_libsvm_lines(read_table(spark, root, "libsvm_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed, quarantine = split_checked_lines(checked)
        parsed.write.mode("overwrite").parquet(f"{path}/parsed")
        quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{path}/parsed")


def sparse_column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stored entries and their sum per source and position, with widths."""
    parsed = parsed_lines(spark, root)[0]
    entries = parsed.select("source", F.inline(F.arrays_zip(F.col("indices").alias("pos"), F.col("vals").alias("v"))))
    stats = checkpointed(
        spark, entries.groupBy("source", "pos").agg(F.count(F.lit(1)).alias("n_entries"), F.sum("v").alias("total"))
    )
    widths = stats.groupBy("source").agg((F.max("pos") + 1).cast("int").alias("width"))
    return stats.join(widths, "source").select("source", F.col("pos").cast("int").alias("pos"), "n_entries", "total", "width")


def _terms(width: int) -> list[str]:
    return [f"x{i + 1}" for i in range(width)]


def _sparse_regression(spark: SparkSession, root: str):
    rows, width = source_vectors(spark, root, "regression")
    fit = fit_linear(rows, _terms(width), **ELASTIC_NET)
    return rows, width, fit


def sparse_regression_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net regression (penalty 0.3, mixing 0.8) on the valid real-label sparse lines.

    Returns ``term, value``: coefficients, intercept, training rmse and r2,
    and the row count.
    """
    rows, _, fit = _sparse_regression(spark, root)
    return fit_report(fit, fit.model.transform(rows), "label")


def sparse_regression_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Per line: label, prediction and residual of the sparse elastic-net fit on its training rows."""
    rows, _, fit = _sparse_regression(spark, root)
    return fit.model.transform(rows).select(
        "line_id", "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual")
    )


def sparse_regression_fit(spark: SparkSession, root: str) -> LinearFit:
    return _sparse_regression(spark, root)[2]


def regression_objective_history(spark: SparkSession, root: str) -> DataFrame:
    """Iteration count and objective at every iteration of each regression fit.

    The spend fit is solved directly (no iterations); the elastic-net fit on
    sparse lines iterates with OWL-QN on the aggregated normal equations.
    """
    return history_table(
        [
            ("spend_regression", spend_run(spark, root).fit),
            ("sparse_regression_elastic_net", sparse_regression_fit(spark, root)),
        ]
    )


def _sparse_classifier(spark: SparkSession, root: str):
    rows, width = source_vectors(spark, root, "binary")
    fit = fit_logistic(rows, _terms(width), **ELASTIC_NET)
    return rows, width, fit


def sparse_classification_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net logistic regression (penalty 0.3, mixing 0.8) on the valid binary sparse lines.

    Returns ``term, value``: a coefficient per vector position (``x1`` ...),
    the intercept and the row count. The fit runs to convergence on the
    narrow persisted ``(label, features)`` rows.
    """
    _, _, fit = _sparse_classifier(spark, root)
    out = list(zip(fit.terms, fit.coefficients)) + [("intercept", fit.intercept), ("n_rows", float(fit.n_rows))]
    return spark.createDataFrame(out, "term string, value double")


def sparse_classification_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability and predicted class of every valid binary sparse line.

    The elastic-net logistic model is applied to each line's own entries.
    """
    rows, _, fit = _sparse_classifier(spark, root)
    scored = fit.model.transform(rows)
    return scored.select("line_id", "label", probability_from_scored(scored).alias("probability")).withColumn(
        "prediction", predicted_class(F.col("probability"))
    )


def _tuning(spark: SparkSession, root: str):
    rows, width = source_vectors(spark, root, "regression")
    train, test = keyed_split(rows, "line_id", OUTER_SALT, 0.9)
    fit_rows, validation = keyed_split(train, "line_id", INNER_SALT, 0.8)
    terms = _terms(width)

    def fit(frame: DataFrame, params: dict) -> LinearFit:
        return fit_linear(frame, terms, **params)

    def score(model: LinearFit, frame: DataFrame) -> DataFrame:
        return model.model.transform(frame)

    results = grid_search(fit_rows, validation, TUNING_GRID, fit, score, metric="rmse")
    return train, test, results, fit


def sparse_elastic_net_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Validation rmse of the 12 penalty, intercept and mixing candidates, winner marked.

    Keyed 90/10 split of the valid regression lines, then a keyed 80/20
    split of the training part; candidates are fitted concurrently.
    """
    _, _, results, _ = _tuning(spark, root)
    rows = [
        (c.params["reg_param"], c.params["fit_intercept"], c.params["elastic_net_param"], c.metric, c.is_best)
        for c in results
    ]
    return spark.createDataFrame(
        rows, "reg_param double, fit_intercept boolean, elastic_net_param double, rmse double, is_best boolean"
    )


def sparse_tuned_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Refit the winning candidate on all training lines and predict the held-out lines."""
    train, test, results, fit = _tuning(spark, root)
    best = next(c for c in results if c.is_best)
    return fit(train, best.params).model.transform(test).select("line_id", "label", "prediction")


@dataclass
class PointRun:
    """Sparse points as columns, their clustering and a lazy preview of the parsed rows."""

    points: DataFrame
    columns: list[str]
    clustering: Clustering
    preview: DataFrame


def _points(spark: SparkSession, root: str, preview_rows: int = 5) -> PointRun:
    rows, width = source_vectors(spark, root, "points")
    arr = vector_to_array("features")
    points = rows.select("line_id", *[arr[i].alias(f"x{i + 1}") for i in range(width)])
    cols = [f"x{i + 1}" for i in range(width)]
    clustering = fit_kmeans(points, cols, k=2, seed=1)
    clustering, _ = renumber(clustering, lambda c: c[0])
    preview = rows.select("line_id", "label", "features").orderBy("line_id").limit(preview_rows)
    return PointRun(points, cols, clustering, preview)


def point_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Two clusters of the sparse points: centres, sizes and wssse."""
    run = _points(spark, root)
    return centers_table(run.clustering, run.columns)


def point_cluster_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of each valid sparse point under the two-cluster model (nearest centre)."""
    run = _points(spark, root)
    return assign(run.points, run.columns, run.clustering.centers).select("line_id", "cluster")
