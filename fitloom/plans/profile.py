"""Column profile of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.prepare import table_profile
from fitloom.session import read_table

INPUT_TABLES = [
    "ad_visits",
    "shop_members",
    "home_listings",
    "voyage_passengers",
    "wholesale_accounts",
    "tumour_scans",
    "libsvm_lines",
    "feature_vectors",
    "csv_lines",
]


def column_profile(spark: SparkSession, root: str, tables=INPUT_TABLES) -> DataFrame:
    """Type, row count, nulls and NaNs of every column of every table."""
    parts = [table_profile(read_table(spark, root, t), t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
