"""fitloom: batch machine learning on Spark tables.

Load CSV, LIBSVM and Parquet data; clean, encode, scale and split it; fit
linear regression, logistic regression, k-means and principal component
models; score, evaluate and tune them. Every step is a Spark DataFrame
transformation or a `pyspark.ml` estimator, and results come back as
DataFrames.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
