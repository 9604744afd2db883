"""Model evaluation as single aggregations over scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from fitloom.session import checkpointed


def regression_metrics(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row: ``n_rows``, ``rmse`` = sqrt(SSE/n), ``r2`` = 1 - SSE/SST.

    SST is about the rows' own label mean; ``var_pop`` keeps it numerically
    stable for labels with a large mean; ``r2`` is null for a constant label.
    One pass, partial aggregation.
    """
    y = F.col(label_col).cast("double")
    err = y - F.col(prediction_col)
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(err * err).alias("sse"),
        F.var_pop(y).alias("vy"),
    )
    return agg.select(
        "n_rows",
        F.sqrt(F.col("sse") / F.col("n_rows")).alias("rmse"),
        (F.lit(1.0) - F.try_divide("sse", F.col("vy") * F.col("n_rows"))).alias("r2"),
    )


def confusion_matrix(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    classes: Sequence[float] | None = None,
) -> DataFrame:
    """``label, prediction, n`` for every pair of classes, zero cells kept.

    Counts come from one grouped aggregation (at most classes^2 groups, so
    map-side combining leaves a tiny shuffle). Classes default to every
    value seen as a label or a prediction; a class only ever predicted is
    kept, so the cells sum to the row count.
    """
    spark = SparkSession.getActiveSession()
    counts = df.groupBy(
        F.col(label_col).cast("double").alias("label"),
        F.col(prediction_col).cast("double").alias("prediction"),
    ).agg(F.count(F.lit(1)).alias("n"))
    if classes is None:
        seen = counts.collect()
        classes = sorted({r["label"] for r in seen} | {r["prediction"] for r in seen})
    grid_schema = StructType([StructField("label", DoubleType()), StructField("prediction", DoubleType())])
    grid = spark.createDataFrame([(float(a), float(b)) for a in classes for b in classes], grid_schema)
    return (
        grid.join(counts, ["label", "prediction"], "left")
        .select("label", "prediction", F.coalesce(F.col("n"), F.lit(0).cast(LongType())).alias("n"))
    )


def prediction_pairs(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """``prediction, label`` as doubles: the input of classification metrics."""
    return df.select(
        F.col(prediction_col).cast("double").alias("prediction"),
        F.col(label_col).cast("double").alias("label"),
    )


def classification_metrics(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction", positive: float = 1.0) -> DataFrame:
    """One row: ``n_rows, accuracy, precision, recall, f1`` for the positive class.

    All counts come from one aggregation over the scored rows. Precision or
    recall with an empty denominator is null, and so is f1 then.
    """
    y = F.col(label_col).cast("double") == F.lit(positive)
    p = F.col(prediction_col).cast("double") == F.lit(positive)
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label_col).cast("double") == F.col(prediction_col).cast("double")).alias("hits"),
        F.count_if(y & p).alias("tp"),
        F.count_if(p).alias("pp"),
        F.count_if(y).alias("ap"),
    )
    precision = F.try_divide(F.col("tp"), F.col("pp"))
    recall = F.try_divide(F.col("tp"), F.col("ap"))
    return counts.select(
        "n_rows",
        F.try_divide(F.col("hits"), F.col("n_rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


# Distinct (group, score) rows per score range: bounds the rows of one
# window partition in ``area_under_roc_by_group``.
ROWS_PER_RANGE = 1_000_000
# Upper bound on the number of score ranges (their cut points reach the driver).
MAX_RANGES = 100_000


def area_under_roc_by_group(
    df: DataFrame,
    group_col: str,
    score_col: str = "probability",
    label_col: str = "label",
    positive: float = 1.0,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """``group, n_rows, n_positive, auc``: exact area under the ROC curve per group.

    AUC is the probability that a positive row outscores a negative one,
    ties counting one half: sum over positives of (negatives scored lower
    + half the negatives scored equal), over n_positive * n_negative. It is
    null when a group lacks either class. Rows with a null score or label
    are left out.

    The count of lower-scored negatives is a prefix sum in score order
    within a group. So that no group, however large, lands in one task:

    * rows collapse to one per distinct (group, score) with class counts
      (partial aggregation, so repeated scores cost nothing);
    * the score axis is cut into ranges at approximate quantiles of all
      those rows, as many ranges as there are ``rows_per_range`` rows, and
      ``Bucketizer`` assigns each row its range by binary search. A range
      holds about ``rows_per_range`` rows in total, so every (group, range)
      part does too, whatever the groups;
    * prefix sums run within each (group, range), and the per-range
      negative totals supply each range's offset within its group.

    The quantiles only balance the work; the result is exact.
    """
    spark = df.sparkSession
    y = F.col(label_col).cast("double")
    points = df.filter(F.col(score_col).isNotNull() & y.isNotNull()).select(
        F.col(group_col).alias("_g"),
        F.col(score_col).cast("double").alias("_s"),
        (y == F.lit(positive)).alias("_pos"),
    )
    by_score = points.groupBy("_g", "_s").agg(
        F.count_if(F.col("_pos")).alias("_p"), F.count_if(~F.col("_pos")).alias("_n")
    )
    # Read more than once (size, cut points, ranges): materialise it once.
    by_score = checkpointed(spark, by_score)
    n_ranges = min(MAX_RANGES, max(1, -(-by_score.count() // rows_per_range)))
    ranged = by_score.withColumn("_r", F.lit(0.0))
    if n_ranges > 1:
        cuts = by_score.approxQuantile("_s", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges)
        inner = sorted({c for c in cuts if c == c and abs(c) != float("inf")})
        if inner:
            splits = [float("-inf")] + inner + [float("inf")]
            ranged = Bucketizer(splits=splits, inputCol="_s", outputCol="_r", handleInvalid="keep").transform(by_score)
    within = Window.partitionBy("_g", "_r").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("_n").over(within), F.lit(0))
    per_range = (
        ranged.withColumn("_hits", F.col("_p") * (lower + F.lit(0.5) * F.col("_n")))
        .groupBy("_g", "_r")
        .agg(F.sum("_hits").alias("_hits"), F.sum("_p").alias("_p"), F.sum("_n").alias("_n"))
    )
    before = Window.partitionBy("_g").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0))
    per_group = (
        per_range.withColumn("_hits", F.col("_hits") + F.col("_p") * offset)
        .groupBy("_g")
        .agg(F.sum("_hits").alias("_hits"), F.sum("_p").alias("_p"), F.sum("_n").alias("_n"))
    )
    return per_group.select(
        F.col("_g").alias(group_col),
        (F.col("_p") + F.col("_n")).alias("n_rows"),
        F.col("_p").alias("n_positive"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_hits") / (F.col("_p") * F.col("_n"))).alias("auc"),
    )


def calibration_table(
    df: DataFrame, score_col: str = "probability", label_col: str = "label", positive: float = 1.0, bins: int = 10
) -> DataFrame:
    """``bin, lower, upper, n_rows, mean_score, positive_rate`` for fixed-width score bins.

    Scores in [0, 1] fall into ``bins`` equal bins (a score of exactly 1
    goes to the last). A calibrated model has ``mean_score`` close to
    ``positive_rate`` in every bin. Only bins with rows are listed; rows
    with a null score or label are left out. One aggregation with at most
    ``bins`` groups, combined map-side.
    """
    score = F.col(score_col).cast("double")
    y = F.col(label_col).cast("double")
    bin_no = F.least(F.floor(score * F.lit(bins)), F.lit(bins - 1)).cast("int")
    counted = df.filter(score.isNotNull() & y.isNotNull()).groupBy(bin_no.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(score).alias("mean_score"),
        F.avg(F.when(y == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))).alias("positive_rate"),
    )
    return counted.select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + F.lit(1)) / F.lit(float(bins))).alias("upper"),
        "n_rows",
        "mean_score",
        "positive_rate",
    )
