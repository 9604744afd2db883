"""Streaming jobs over the ad visit table, run to completion.

Each job streams the stored visit table (a glob that matches the table's
file, so new files arriving beside it under the same pattern would be
picked up), processes everything available, then reads the sink back.
Outputs and checkpoints go under the shared work folder. ``files_per_batch``
bounds how many files one micro-batch reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.plans.visits import CLICK_FEATURES, click_model
from fitloom.session import read_table, run_dir, table_glob
from fitloom.streaming.alerts import burst_alert_stream, current_alerts
from fitloom.streaming.visits import hourly_counts_stream, hourly_totals, ingest_stream, scoring_stream


def _visit_source(spark: SparkSession, root: str):
    return table_glob(root, "ad_visits"), read_table(spark, root, "ad_visits").schema


def ad_visit_ingest(spark: SparkSession, root: str, output: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Clean, de-duplicated visits (quarantine written beside them)."""
    source, schema = _visit_source(spark, root)
    path = output or run_dir(spark, "visit_ingest")
    ingest_stream(spark, source, schema, path, f"{path}/_checkpoint", max_files_per_trigger=files_per_batch).awaitTermination()
    return spark.read.parquet(f"{path}/clean").drop("batch_id")


def ad_click_stream_scoring(spark: SparkSession, root: str, output: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Score each arriving visit once with the click model fitted beforehand."""
    fit = click_model(spark, root)
    source, schema = _visit_source(spark, root)
    probability = fit.probability_columns(
        [F.hour("visit_time").alias("hour") if c == "hour" else c for c in CLICK_FEATURES]
    )
    path = output or run_dir(spark, "click_stream")
    scoring_stream(spark, source, schema, probability, f"{path}/scores", f"{path}/_checkpoint", max_files_per_trigger=files_per_batch).awaitTermination()
    return spark.read.parquet(f"{path}/scores").drop("batch_id")


def ad_click_stream_hourly_counts(spark: SparkSession, root: str, output: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Visits and clicks per hour window of visit time, late visits included."""
    source, schema = _visit_source(spark, root)
    path = output or run_dir(spark, "hourly_counts")
    hourly_counts_stream(spark, source, schema, f"{path}/changes", f"{path}/_checkpoint", max_files_per_trigger=files_per_batch).awaitTermination()
    return hourly_totals(spark.read.parquet(f"{path}/changes"))


def ad_click_burst_alerts(spark: SparkSession, root: str, output: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Countries and days whose clicks climbed far above the usual level, and when they did."""
    source, schema = _visit_source(spark, root)
    path = output or run_dir(spark, "burst_alerts")
    burst_alert_stream(spark, source, schema, path, f"{path}/_checkpoint", max_files_per_trigger=files_per_batch).awaitTermination()
    return current_alerts(spark, path)
