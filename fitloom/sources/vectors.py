"""Uniform vectors from rows stored either dense or sparse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import dense_from_sparse


def build_vectors(
    df: DataFrame,
    dense_col: str = "dense",
    indices_col: str = "indices",
    vals_col: str = "vals",
    size_col: str = "size",
    output_col: str = "values",
) -> DataFrame:
    """Add a dense array<double> column; rows with neither form are dropped.

    A row with a non-null dense array keeps it. Otherwise, when indices and
    values are both present, the vector has length ``size`` with the values
    at their zero-based positions and 0.0 elsewhere.
    """
    sparse = dense_from_sparse(F.col(indices_col), F.col(vals_col), F.col(size_col))
    vec = (
        F.when(F.col(dense_col).isNotNull(), F.col(dense_col).cast("array<double>"))
        .when(F.col(indices_col).isNotNull() & F.col(vals_col).isNotNull(), sparse)
    )
    return df.withColumn(output_col, vec).filter(F.col(output_col).isNotNull())
