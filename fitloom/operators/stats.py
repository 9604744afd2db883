"""Descriptive statistics in single aggregation passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.session import checkpointed


def _present(c: str) -> Column:
    """The value when neither null nor NaN, else null."""
    col = F.col(c).cast("double")
    return F.when(~F.isnan(col), col)


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``name, n, mean, stddev, min_value, max_value`` per column.

    Null and NaN values are ignored; stddev is the sample one. All columns
    are summarised in one pass.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = _present(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"a{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    entries = [
        F.struct(
            F.lit(c).alias("name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"a{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], relative_error: float = 1e-4
) -> DataFrame:
    """``name, q, value`` from ``percentile_approx`` (Greenwald-Khanna sketch).

    The rank of each returned value is within ``relative_error * n`` of
    ``q * n``; sketches merge across partitions, so memory per task is
    bounded. Null and NaN values are ignored.
    """
    accuracy = int(round(1.0 / relative_error))
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    aggs = [F.percentile_approx(_present(c), qs, accuracy).alias(f"p{i}") for i, c in enumerate(columns)]
    entries = [
        F.struct(F.lit(c).alias("name"), F.lit(float(q)).alias("q"), F.col(f"p{i}")[k].alias("value"))
        for i, c in enumerate(columns)
        for k, q in enumerate(probabilities)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def correlations_with(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """``feature, corr, mean, stddev``: Pearson correlation with ``target``."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.corr(F.col(c).cast("double"), F.col(target).cast("double")).alias(f"c{i}"),
            F.avg(c).alias(f"a{i}"),
            F.stddev_samp(c).alias(f"s{i}"),
        ]
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"c{i}").alias("corr"),
            F.col(f"a{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature_a, feature_b, corr`` for every ordered pair of columns.

    `pyspark.ml.stat.Correlation` aggregates the covariance on the executors;
    only the d x d matrix reaches the driver.
    """
    spark = SparkSession.getActiveSession()
    vectors = VectorAssembler(inputCols=list(columns), outputCol="_v").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    )
    matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    rows = [
        (a, b, float(matrix[i, j]))
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    ]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double")


# Rows of one window partition in ``distribution_shift``, about; at least so many ranges per column.
ROWS_PER_RANGE = 1_000_000
MIN_RANGES = 8


def distribution_shift(rows: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """How far each column has moved from the first period, for every later one.

    Returns ``period, feature, n_rows, mean_value, baseline_mean, ks``; ``ks``
    is the two-sample Kolmogorov-Smirnov distance, the largest difference
    between the cumulative shares of the two periods. It is exact: quantile
    ranges only divide a column's distinct values over tasks, each range is
    summed in value order, and the totals of the ranges below it are added.
    Columns hold no nulls; rows without a period are left out.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col(period).isNotNull())
    periods = rows.groupBy(period).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in columns]).orderBy(period).collect()
    kind = rows.schema[period].dataType.simpleString()
    schema = f"{period} {kind}, feature string, n_rows long, mean_value double, baseline_mean double, ks double"
    if len(periods) < 2:
        return spark.createDataFrame([], schema)
    ranges = max(MIN_RANGES, -(-sum(r["n"] for r in periods) // ROWS_PER_RANGE))
    cuts = rows.approxQuantile(list(columns), [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    splits = [[float("-inf"), *sorted(set(own)), float("inf")] for own in cuts]
    placed = Bucketizer(splitsArray=splits, inputCols=list(columns), outputCols=[f"_range_{c}" for c in columns]).transform(rows)
    values = [F.struct(F.lit(c).alias("feature"), F.col(f"_range_{c}").alias("range"), F.col(c).cast("double").alias("value")) for c in columns]
    names = [f"n{i}" for i in range(len(periods))]
    counts = checkpointed(
        spark,
        placed.select(period, F.inline(F.array(*values)))
        .groupBy("feature", "range", "value")
        .agg(*[F.count_if(F.col(period) == F.lit(r[period])).alias(n) for n, r in zip(names, periods, strict=True)]),
    )
    below = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy("feature", "range").agg(*[F.sum(n).alias(n) for n in names])
    offsets = offsets.select("feature", "range", *[F.coalesce(F.sum(n).over(below), F.lit(0)).alias(f"{n}_below") for n in names])
    upto = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = counts.select("feature", "range", *[F.sum(n).over(upto).alias(n) for n in names]).join(offsets, ["feature", "range"])
    share = [(F.col(n) + F.col(f"{n}_below")) / F.lit(r["n"]) for n, r in zip(names, periods, strict=True)]
    found = summed.groupBy("feature").agg(*[F.max(F.abs(s - share[0])).alias(n) for n, s in zip(names[1:], share[1:], strict=True)])
    distance = {r["feature"]: r for r in found.collect()}
    first, *later = periods
    out = [
        (r[period], c, r["n"], float(r[c]), float(first[c]), distance[c][n])
        for n, r in zip(names[1:], later, strict=True)
        for c in columns
    ]
    return spark.createDataFrame(out, schema)
