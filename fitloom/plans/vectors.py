"""Five-wide feature vectors stored dense or sparse: build and PCA."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.features import fit_principal_axes
from fitloom.plans.scans import loadings_table
from fitloom.session import read_table
from fitloom.sources.vectors import build_vectors

COMPONENTS = 3


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    return build_vectors(read_table(spark, root, "feature_vectors"))


def vector_build(spark: SparkSession, root: str) -> DataFrame:
    """One row per vector and position: vec_id, pos, value."""
    return _vectors(spark, root).select("vec_id", F.posexplode("values").alias("pos", "value")).select(
        "vec_id", F.col("pos").cast("int").alias("pos"), "value"
    )


def _pca(spark: SparkSession, root: str):
    vectors = _vectors(spark, root).withColumn("vec", array_to_vector("values"))
    return vectors, fit_principal_axes(vectors, "vec", COMPONENTS)


def vector_pca(spark: SparkSession, root: str) -> DataFrame:
    """Projection of each 5-wide vector onto its top three principal axes, uncentred."""
    vectors, axes = _pca(spark, root)
    return vectors.select("vec_id", *axes.projection("values"))


def vector_pca_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Loadings, eigenvalues and variance shares of the three principal axes of the 5-wide vectors."""
    _, axes = _pca(spark, root)
    width = len(axes.axes[0])
    return loadings_table(axes, list(range(width)), "pos")


VECTOR_BUILD_SQL = """
SELECT vec_id, CAST(p AS INTEGER) AS pos,
       CASE WHEN dense IS NOT NULL THEN dense[p + 1]
            ELSE coalesce(vals[list_position(indices, CAST(p AS INTEGER))], 0.0) END AS value
FROM (
  SELECT vec_id, dense, indices, vals, unnest(range(0, size)) AS p
  FROM feature_vectors
  WHERE dense IS NOT NULL OR (indices IS NOT NULL AND vals IS NOT NULL)
)
"""
