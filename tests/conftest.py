"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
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


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="fitloom-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fitloom-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def root(data_dir) -> str:
    """The scale used by the table-level tests."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield con
    con.close()
