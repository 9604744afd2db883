"""Binary logistic regression.

Unpenalised fits use iteratively reweighted least squares through
`pyspark.ml`'s ``GeneralizedLinearRegression`` (binomial family, logit link):
each Newton step is one aggregation pass of d x d moments, so a fit to full
precision takes a handful of passes. Penalised fits use ``LogisticRegression``
(L-BFGS / OWL-QN), whose objective is mean log-loss +
L*A*sum_j(s_j*|b_j|) + L*(1-A)/2*sum_j((s_j*b_j)^2) with sample standard
deviations s_j.

``fit_logistic_by_group`` fits one model per group in a single distributed
Newton iteration: per-group gradient and Hessian sums come from one grouped
aggregation, partial aggregation folds every group (however large) before the
shuffle, and only the per-group d x d systems reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from fitloom.session import checkpointed

# Up to this many groups, the small per-group systems are solved on the driver.
MAX_DRIVER_GROUPS = 10_000
# A group whose rows' weights p * (1 - p) add up to less than this is separated.
MIN_WEIGHT = 1e-6


class UnfinishedFit(ValueError):
    """A fit has no finite optimum, or its solver stopped before it got there."""


@dataclass
class LogisticFit:
    terms: list[str]
    coefficients: list[float]
    intercept: float
    iterations: int
    n_rows: int = 0
    model: object = field(default=None, repr=False)

    def probability_columns(self, columns: Sequence[str | Column]) -> Column:
        """P(label = 1) from feature columns, as one JVM expression."""
        eta = F.lit(self.intercept)
        for c, b in zip(columns, self.coefficients):
            col = F.col(c) if isinstance(c, str) else c
            eta = eta + col.cast("double") * F.lit(b)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def logistic_estimator(
    features_col: str = "features",
    label_col: str = "label",
    reg_param: float = 0.0,
    elastic_net_param: float = 0.0,
    max_iter: int | None = None,
    tol: float | None = None,
    probability_col: str = "probability",
):
    """The estimator for a binary logistic fit.

    Without a penalty this is IRLS (exact Newton steps, few passes); with a
    penalty it is ``LogisticRegression``.
    """
    if reg_param == 0.0:
        return GeneralizedLinearRegression(
            family="binomial",
            link="logit",
            featuresCol=features_col,
            labelCol=label_col,
            predictionCol=probability_col,
            maxIter=max_iter or 50,
            tol=tol or 1e-10,
            regParam=0.0,
        )
    return LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
        standardization=True,
        maxIter=max_iter or 500,
        tol=tol or 1e-10,
        probabilityCol="_probability_vector",
        rawPredictionCol="_raw",
        predictionCol="_class",
    )


def finished(model):
    """``model`` itself if its solver has settled, else an ``UnfinishedFit``.

    Without a penalty there is no finite optimum when all labels are equal or
    when the features tell the classes apart completely: coefficients grow in
    every pass, and probabilities near 0 and 1 would look like a perfect model.
    """
    summary = model.summary
    passes = getattr(summary, "numIterations", None) or getattr(summary, "totalIterations", 0)
    if passes >= model.getMaxIter():
        raise UnfinishedFit(
            f"the logistic fit has not settled after {passes} passes; "
            "the labels may be all equal or separated by the features, which a penalty would cure"
        )
    return model


def from_model(model, terms: Sequence[str], n_rows: int = 0) -> LogisticFit:
    iterations = 0
    summary = getattr(model, "summary", None)
    if summary is not None:
        iterations = int(getattr(summary, "numIterations", None) or getattr(summary, "totalIterations", 0))
    return LogisticFit(
        terms=list(terms),
        coefficients=[float(v) for v in model.coefficients.toArray()],
        intercept=float(model.intercept),
        iterations=iterations,
        n_rows=n_rows,
        model=model,
    )


def fit_logistic(
    df: DataFrame,
    terms: Sequence[str],
    features_col: str = "features",
    label_col: str = "label",
    **params,
) -> LogisticFit:
    """Fit on the ``(label, features)`` columns of ``df``.

    Both solvers pass over the rows several times, so the narrow input is
    persisted for the fit (and counted from the cache), then released. Without
    an optimum there is an ``UnfinishedFit``.
    """
    estimator = logistic_estimator(features_col, label_col, **params)
    narrow = df.select(label_col, features_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_rows = narrow.count()
        return from_model(finished(estimator.fit(narrow)), terms, n_rows)
    finally:
        narrow.unpersist()


def probability_from_scored(scored: DataFrame, probability_col: str = "probability") -> Column:
    """P(label = 1) from a scored table of either estimator."""
    if "_probability_vector" in scored.columns:
        from pyspark.ml.functions import vector_to_array

        return vector_to_array(F.col("_probability_vector"))[1]
    return F.col(probability_col)


def predicted_class(probability: Column, threshold: float = 0.5) -> Column:
    """1.0 when the probability exceeds the threshold, else 0.0."""
    return F.when(probability > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def fit_logistic_by_group(
    df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    min_rows: int = 1,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> DataFrame:
    """One unpenalised logistic model per group with at least ``min_rows`` rows.

    Returns ``group, term, value, n_rows`` (terms: the features, then
    ``intercept``). Rows with a null group belong to no model. Each Newton
    iteration is one pass over the persisted rows: per-group sums of
    w*x*x' and x*(y - p) come from one grouped aggregation (combined
    map-side, so a group holding a large share of rows is spread over every
    task).

    A group without a finite optimum (one class only, or classes that the
    features separate) gets null values; other groups are not affected. A
    constant feature shares its effect with the intercept.

    Up to ``MAX_DRIVER_GROUPS`` groups, the small d x d systems are solved
    on the driver. Beyond that the coefficient table stays distributed: the
    per-group sums are joined to it (one row per group on each side) and
    solved in batches inside tasks, the new table is checkpointed each
    iteration, and only the largest step reaches the driver.
    """
    spark = df.sparkSession
    d = len(feature_cols) + 1
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in feature_cols]
    data = (
        df.filter(F.col(group_col).isNotNull())
        .select(
            F.col(group_col).cast("string").alias("_g"),
            F.col(label_col).cast("double").alias("_y"),
            *[x.alias(f"_x{i}") for i, x in enumerate(xs)],
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    terms = list(feature_cols) + ["intercept"]
    try:
        sized = data.groupBy("_g").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_rows)
        size_rows = sized.limit(MAX_DRIVER_GROUPS + 1).collect()
        if len(size_rows) > MAX_DRIVER_GROUPS:
            coefs = _newton_by_group_distributed(spark, data, sized, d, max_iter, tol)
            return _coefficient_rows(coefs, group_col, terms)
        sizes = {r["_g"]: int(r["n"]) for r in size_rows}
        beta = _newton_by_group(spark, data, sizes, d, max_iter, tol) if sizes else {}
    finally:
        data.unpersist()
    out = []
    for g, b in beta.items():
        values = list(b[1:]) + [b[0]]
        out += [(g, t, None if np.isnan(v) else float(v), sizes[g]) for t, v in zip(terms, values)]
    return spark.createDataFrame(out, f"{group_col} string, term string, value double, n_rows bigint")


def _with_coefficients(data: DataFrame, coefs: DataFrame) -> DataFrame:
    """Rows of the fitted groups with their coefficient array ``_b``.

    ``coefs`` holds one row per group. Its size is known, so Spark broadcasts
    it while it is small and otherwise splits the rows of large groups.
    """
    return data.join(coefs.select("_g", "_b"), "_g")


def _hessian_pairs(d: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(d) for j in range(i, d)]


def _newton_sums(rows: DataFrame, d: int) -> DataFrame:
    """Per group: gradient sums ``g{i}`` and Hessian sums ``h{i}_{j}`` at ``_b``."""
    b = F.col("_b")
    eta = F.col("_x0") * b[0]
    for i in range(1, d):
        eta = eta + F.col(f"_x{i}") * b[i]
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    staged = rows.select("_g", "_y", *[f"_x{i}" for i in range(d)], p.alias("_p"))
    staged = staged.withColumn("_w", F.col("_p") * (F.lit(1.0) - F.col("_p")))
    aggs = [F.sum(F.col(f"_x{i}") * (F.col("_y") - F.col("_p"))).alias(f"g{i}") for i in range(d)]
    aggs += [F.sum(F.col("_w") * F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"h{i}_{j}") for i, j in _hessian_pairs(d)]
    return staged.groupBy("_g").agg(*aggs)


def _newton_steps(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Newton steps for stacked systems: grad (m, d), hess (m, d, d).

    Each system is solved after symmetric diagonal scaling, which keeps
    features of very different magnitude well conditioned. Singular systems
    (a constant or repeated feature) get the smallest step that solves them.
    Where every row's probability has reached 0 or 1 there is no optimum, and
    the step is NaN.
    """
    step = np.full(grad.shape, np.nan)
    diag = np.diagonal(hess, axis1=1, axis2=2)
    with np.errstate(invalid="ignore"):
        live = np.flatnonzero(np.isfinite(grad).all(axis=1) & np.isfinite(hess).all(axis=(1, 2)) & (diag[:, 0] > MIN_WEIGHT))
    if not len(live):
        return step
    scale = 1.0 / np.sqrt(np.where(diag[live] > 0, diag[live], 1.0))
    scaled = hess[live] * scale[:, :, None] * scale[:, None, :]
    right = (grad[live] * scale)[:, :, None]
    singular = np.linalg.cond(scaled) > 1e12
    solved = np.empty_like(right)
    solved[~singular] = np.linalg.solve(scaled[~singular], right[~singular])
    solved[singular] = np.linalg.pinv(scaled[singular], rcond=1e-10, hermitian=True) @ right[singular]
    step[live] = scale * solved[:, :, 0]
    return step


def _relative_steps(step: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Largest relative change of each group; 0 for groups without an optimum."""
    return np.nan_to_num(np.max(np.abs(step) / np.maximum(np.abs(new), 1.0), axis=1), nan=0.0)


def _stacked(records, d: int) -> tuple[np.ndarray, np.ndarray]:
    """(grad, hess) arrays from rows or a frame holding g{i} and h{i}_{j}."""
    m = len(records["g0"])
    grad = np.column_stack([np.asarray(records[f"g{i}"], dtype=float) for i in range(d)])
    hess = np.zeros((m, d, d))
    for i, j in _hessian_pairs(d):
        hess[:, i, j] = hess[:, j, i] = np.asarray(records[f"h{i}_{j}"], dtype=float)
    return grad, hess


def _newton_by_group(spark, data: DataFrame, sizes: dict, d: int, max_iter: int, tol: float) -> dict:
    """Grouped Newton iteration solved on the driver; NaN for groups without an optimum.

    Groups leave the passes as soon as they are done.
    """
    beta = {g: np.zeros(d) for g in sizes}
    open_ = set(sizes)
    schema = StructType([StructField("_g", StringType()), StructField("_b", ArrayType(DoubleType()))])
    for _ in range(max_iter):
        coefs = spark.createDataFrame([(g, beta[g].tolist()) for g in open_], schema)
        sums = _newton_sums(_with_coefficients(data, coefs), d).collect()
        groups = [r["_g"] for r in sums]
        grad, hess = _stacked({c: [r[c] for r in sums] for c in sums[0].asDict()}, d)
        step = _newton_steps(grad, hess)
        new = np.array([beta[g] for g in groups]) + step
        beta.update(zip(groups, new))
        open_ = {g for g, moved in zip(groups, _relative_steps(step, new)) if moved >= tol}
        if not open_:
            break
    return beta | {g: np.full(d, np.nan) for g in open_}


def _newton_by_group_distributed(
    spark: SparkSession, data: DataFrame, sized: DataFrame, d: int, max_iter: int, tol: float
) -> DataFrame:
    """Grouped Newton iteration with the coefficient table kept distributed.

    Returns ``_g, n, _b`` (intercept first in ``_b``).
    """
    coefs = checkpointed(spark, sized.select("_g", "n", F.array_repeat(F.lit(0.0), d).alias("_b")))
    schema = "_g string, n bigint, _b array<double>, _step double"

    def solve(batches):
        import pandas as pd

        for frame in batches:
            if frame.empty:
                continue
            grad, hess = _stacked(frame, d)
            step = _newton_steps(grad, hess)
            new = np.stack([np.asarray(b, dtype=float) for b in frame["_b"]]).reshape(-1, d) + step
            yield pd.DataFrame(
                {"_g": frame["_g"], "n": frame["n"], "_b": [row.tolist() for row in new], "_step": _relative_steps(step, new)}
            )

    for _ in range(max_iter):
        sums = _newton_sums(_with_coefficients(data, coefs), d)
        stepped = checkpointed(spark, sums.join(coefs, "_g").mapInPandas(solve, schema))
        worst = stepped.agg(F.max("_step")).first()[0]
        coefs = stepped
        if worst is None or worst < tol:
            break
    unfinished = F.col("_step") >= tol
    return coefs.select("_g", "n", F.when(unfinished, F.array_repeat(F.lit(float("nan")), d)).otherwise(F.col("_b")).alias("_b"))


def _coefficient_rows(coefs: DataFrame, group_col: str, terms: Sequence[str]) -> DataFrame:
    """``group, term, value, n_rows`` from ``_g, n, _b`` (intercept listed last)."""
    d = len(terms)
    values = F.concat(F.slice("_b", 2, d - 1), F.slice("_b", 1, 1))
    names = F.array(*[F.lit(t) for t in terms])
    return coefs.select(
        F.col("_g").alias(group_col),
        F.col("n").alias("n_rows"),
        F.inline(F.arrays_zip(names.alias("term"), values.alias("value"))),
    ).select(group_col, "term", F.nanvl("value", F.lit(None).cast("double")).alias("value"), "n_rows")


def fit_logistic_to_date(
    rows: DataFrame, period_col: str, periods: Sequence, feature_cols: Sequence[str], label_col: str, max_iter: int = 50, tol: float = 1e-9
) -> dict:
    """For each of ``periods`` but the first, the unpenalised logistic fit of all rows of earlier periods.

    ``periods`` lists all periods in order; ``rows`` should be stored, as every
    Newton pass reads them. One pass serves all models that haven't settled: a
    task adds up its rows' share of each model's gradient and Hessian and sends
    on a single row per model. Returns ``{period: coefficients}``, the intercept
    first, or None for a period whose earlier rows admit no finite optimum.
    """
    d = len(feature_cols) + 1
    pairs = _hessian_pairs(d)
    names = [*[f"g{i}" for i in range(d)], *[f"h{i}_{j}" for i, j in pairs]]
    position = F.array_position(F.array(*[F.lit(p) for p in periods]), F.col(period_col)).cast("int")
    data = rows.select(position.alias("period"), F.col(label_col).cast("double").alias("label"), *[F.col(c).cast("double") for c in feature_cols])
    betas = {m: np.zeros(d) for m in range(2, len(periods) + 1)}  # by position, from 1
    open_ = set(betas)

    def sums_at(betas: dict[int, np.ndarray]):
        def add_up(batches):
            import pyarrow as pa

            upper = np.array([i for i, _ in pairs]), np.array([j for _, j in pairs])
            total = {m: np.zeros(len(names)) for m in betas}
            for batch in batches:
                period, y, *xs = (np.asarray(c) for c in batch.columns)
                x = np.column_stack([np.ones(len(y)), *xs])
                for m, beta in betas.items():
                    own, label = x[period < m], y[period < m]
                    p = 1.0 / (1.0 + np.exp(-np.clip(own @ beta, -700, 700)))
                    total[m] += np.concatenate([own.T @ (label - p), ((own.T * (p * (1 - p))) @ own)[upper]])
            columns = np.array(list(total.values())).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), *map(pa.array, columns)], names=["m", *names])

        return add_up

    for _ in range(max_iter):
        if not open_:
            break
        parts = data.mapInArrow(sums_at({m: betas[m] for m in open_}), ", ".join(["m int", *[f"{n} double" for n in names]]))
        sums = parts.groupBy("m").agg(*[F.sum(n).alias(n) for n in names]).collect()
        grad, hess = _stacked({n: [r[n] for r in sums] for n in names}, d)
        step = _newton_steps(grad, hess)
        new = np.array([betas[r["m"]] for r in sums]) + step
        betas.update(zip([r["m"] for r in sums], new))
        open_ = {r["m"] for r, moved in zip(sums, _relative_steps(step, new)) if moved >= tol}
    return {periods[m - 1]: None if m in open_ or np.isnan(b).any() else b.tolist() for m, b in betas.items()}


def fit_term_effects(
    rows: DataFrame, measures: Sequence[str], terms: Mapping[str, Column], label_col: str, tol: float = 1e-10, max_iter: int = 1000
) -> DataFrame:
    """``kind, term, n_rows, value``: the effects of measures and of every term, however rare, on the odds of a label.

    ``terms`` gives, by kind, a column with each row's array of terms. Measures
    are divided by their sample standard deviations; a constant one has no
    effect. The sum of the log-losses plus half the sum of the squared effects,
    the intercept aside, is as small as can be, so rare terms stay near zero.
    """
    spark = rows.sparkSession
    with_kind = lambda kind, of: F.transform(of, lambda term: F.concat(F.lit(f"{kind}:"), term))
    marked = F.flatten(F.array(*[with_kind(kind, of) for kind, of in terms.items()]))
    stored = checkpointed(spark, rows.select(F.col(label_col).cast("double").alias("label"), marked.alias("terms"), *[F.col(m).cast("double") for m in measures]))
    n_rows, *deviations = stored.agg(F.count(F.lit(1)), *[F.stddev_samp(m) for m in measures]).first()
    if not n_rows:
        return spark.createDataFrame([], "kind string, term string, n_rows bigint, value double")
    scaled = stored.select("label", "terms", *[(F.col(m) / s if s else F.lit(0.0)).alias(m) for m, s in zip(measures, deviations, strict=True)])
    dictionary = CountVectorizer(inputCol="terms", outputCol="held", binary=True, minDF=1.0, vocabSize=2**31 - 1).fit(scaled)
    features = VectorAssembler(inputCols=[*measures, "held"], outputCol="features").transform(dictionary.transform(scaled)).select("label", "features")
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        solver = LogisticRegression(regParam=1.0 / n_rows, elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=tol)
        model = finished(solver.fit(features))
    finally:
        features.unpersist()
    values = model.coefficients.toArray().tolist()
    own = [("measure", m, n_rows, v) for m, v in zip(measures, values)] + [("intercept", "intercept", n_rows, float(model.intercept))]
    effects = spark.createDataFrame(zip(dictionary.vocabulary, values[len(measures) :]), "marked string, value double")
    counts = stored.select(F.explode("terms").alias("marked")).groupBy("marked").agg(F.count(F.lit(1)).alias("n_rows"))
    of_terms = counts.join(effects, "marked").select(
        F.substring_index("marked", ":", 1).alias("kind"),
        F.expr("substring(marked, instr(marked, ':') + 1)").alias("term"),
        "n_rows",
        "value",
    )
    return spark.createDataFrame(own, "kind string, term string, n_rows bigint, value double").union(of_terms)
