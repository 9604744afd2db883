"""Feature engineering with `pyspark.ml` transformers.

Assembly, category indexing, one-hot encoding, scaling and principal
components. Fits aggregate on the executors and bring back only model-sized
state (dictionaries, per-feature moments, a d x d covariance).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import (
    PCA,
    OneHotEncoder,
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import dot_with


def assembler(input_cols: Sequence[str], output_col: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    """Concatenate numeric and vector columns, in order, into one vector."""
    return VectorAssembler(
        inputCols=list(input_cols), outputCol=output_col, handleInvalid=handle_invalid
    )


def assemble(df: DataFrame, input_cols: Sequence[str], output_col: str = "features", handle_invalid: str = "error") -> DataFrame:
    return assembler(input_cols, output_col, handle_invalid).transform(df)


def indexer(input_cols: Sequence[str], output_cols: Sequence[str], handle_invalid: str = "error") -> StringIndexer:
    """Most frequent category first; equal counts ordered by value."""
    return StringIndexer(
        inputCols=list(input_cols),
        outputCols=list(output_cols),
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def one_hot(input_cols: Sequence[str], output_cols: Sequence[str]) -> OneHotEncoder:
    """Indicator vectors over m categories with m - 1 entries (last dropped)."""
    return OneHotEncoder(inputCols=list(input_cols), outputCols=list(output_cols), dropLast=True)


def category_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, category, idx, n`` for each category of each column.

    Counts come from one aggregation over all columns stacked together; the
    index ranks categories by count (descending), then by value (code point
    order), as the indexer does. Like the indexer, whose fitted dictionary
    is held on the driver, this is meant for categorical columns: the
    ranking of one column's categories runs in one task, so it suits up to
    millions of categories, not free-text or key columns.
    """
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
                    for c in columns
                ]
            )
        )
    ).filter(F.col("category").isNotNull())
    counts = stacked.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("category"))
    return counts.select(
        "column_name",
        "category",
        (F.row_number().over(order) - 1).cast("double").alias("idx"),
        "n",
    )


def standard_scaler(input_col: str, output_col: str) -> StandardScaler:
    """Divide each feature by its sample standard deviation, no centring."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withStd=True, withMean=False)


def fit_standard_scaler(df: DataFrame, input_col: str, output_col: str) -> StandardScalerModel:
    return standard_scaler(input_col, output_col).fit(df)


@dataclass
class PrincipalAxes:
    """Top-k principal axes with signs fixed and their eigenvalues.

    ``axes[j]`` is axis j+1 as a list of d loadings, signed so that its entry
    of largest absolute value is positive. ``eigenvalues`` are those of the
    sample covariance matrix; ``shares`` divide them by its trace.
    """

    axes: list[list[float]]
    eigenvalues: list[float]
    shares: list[float]
    trace: float

    def projection(self, values_col: str) -> list:
        """Columns pc1..pck: uncentred dot products with each axis."""
        return [dot_with(values_col, axis).alias(f"pc{j + 1}") for j, axis in enumerate(self.axes)]


def fit_principal_axes(df: DataFrame, vector_col: str, k: int, total_variance: float | None = None) -> PrincipalAxes:
    """Fit `pyspark.ml` PCA and normalise axis signs.

    PCA aggregates the sample covariance on the executors and decomposes it
    on the driver (d x d). Eigenvalue = explained share x total variance
    (the covariance trace). Pass ``total_variance`` when it is known, as for
    features scaled to unit variance, to skip the pass that sums the
    feature variances.
    """
    model = PCA(k=k, inputCol=vector_col, outputCol="_pca").fit(df.select(vector_col))
    pc = model.pc.toArray()
    axes = []
    for j in range(pc.shape[1]):
        axis = pc[:, j]
        pivot = int(np.argmax(np.abs(axis)))
        if axis[pivot] < 0:
            axis = -axis
        axes.append([float(v) for v in axis])
    if total_variance is None:
        variances = df.select(Summarizer.variance(F.col(vector_col)).alias("v")).first()["v"]
        trace = float(np.sum(variances.toArray()))
    else:
        trace = float(total_variance)
    shares = [float(s) for s in model.explainedVariance.toArray()]
    return PrincipalAxes(axes, [s * trace for s in shares], shares, trace)
