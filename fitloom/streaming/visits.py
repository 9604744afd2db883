"""Streaming ingestion, scoring and hourly counts of ad visits.

Visits are read as a file stream, in any order of files. Redelivered copies
share ``visit_id`` and keep the ``logged_at`` of their original, so a copy is
found among the earlier batches' visits of the same days, however late it
arrives. No visit is dropped for arriving late, and the stream keeps no state.

Every micro-batch writes to its own ``batch_id=N`` folder with overwrite: first
the ids that it holds, then its results for the visits that no earlier batch
held. A replayed batch replaces its own folders, so a stop and restart neither
loses nor doubles a visit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fitloom.functions.timeparse import parse_strict_timestamp
from fitloom.sources.visits import CLEAN_COLUMNS, clean_projection, quarantine_projection, validate_visits

SEEN_SCHEMA = "visit_id bigint, batch_id bigint, logged_on date"


def visit_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _first_arrivals(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The batch's distinct visits that no earlier batch held; ``batch`` must be persisted.

    Ids are stored in order of their days, so few files hold a day, and only
    the ids of the days that the batch touches are read.
    """
    logged_on = F.to_date("logged_at").alias("logged_on")
    ids = batch.select("visit_id", logged_on).distinct()
    in_order = ids.repartitionByRange("logged_on", "visit_id").sortWithinPartitions("logged_on", "visit_id")
    in_order.write.mode("overwrite").parquet(f"{seen}/batch_id={batch_id}")
    once = batch.dropDuplicates(["visit_id"])
    if not batch_id:
        return once
    days = [r[0] for r in batch.select(logged_on).distinct().collect() if r[0] is not None]
    if not days:
        return once
    earlier = (
        batch.sparkSession.read.schema(SEEN_SCHEMA)
        .parquet(seen)
        .where((F.col("batch_id") < batch_id) & F.col("logged_on").between(min(days), max(days)) & F.col("logged_on").isin(days))
    )
    return once.join(earlier, "visit_id", "left_anti")


def run_once_per_visit(
    visits: DataFrame,
    write: Callable[[DataFrame, int], None],
    output: str,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    """Start a stream that hands every visit to ``write`` once."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fresh = _first_arrivals(batch, batch_id, f"{output}_seen").persist()
            try:
                write(fresh, batch_id)
            finally:
                fresh.unpersist()
        finally:
            batch.unpersist()

    writer = visits.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Validate arriving visits into ``output/clean`` and ``output/quarantine``.

    Visits are validated before copies are dropped, so that the shuffle carries
    only what is written: the text of the visit time just for the quarantine.
    """
    validated = validate_visits(visit_stream(spark, source, schema, max_files_per_trigger)).select(*CLEAN_COLUMNS, "visit_time", "reason")
    validated = validated.withColumn("visited_at", F.when(F.col("reason").isNotNull(), F.col("visited_at")))

    def write(validated: DataFrame, batch_id: int) -> None:
        clean_projection(validated).write.mode("overwrite").parquet(f"{output}/clean/batch_id={batch_id}")
        quarantine_projection(validated).write.mode("overwrite").parquet(f"{output}/quarantine/batch_id={batch_id}")

    return run_once_per_visit(validated, write, output, checkpoint, available_now)


def scoring_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    probability: Column,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write ``visit_id, logged_at, probability, prediction`` once per visit.

    ``probability`` is an expression over the validated visit columns (the
    fixed model's coefficients as literals); unclean visits get nulls.
    """
    p = F.when(F.col("reason").isNull(), probability)
    scored = validate_visits(visit_stream(spark, source, schema, max_files_per_trigger)).select(
        "visit_id",
        "logged_at",
        p.alias("probability"),
        F.when(p.isNotNull(), F.when(p > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))).alias("prediction"),
    )

    def write(visits: DataFrame, batch_id: int) -> None:
        visits.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return run_once_per_visit(scored, write, output, checkpoint, available_now)


def hourly_counts_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly visit and click counts by visit time, however late a visit arrives.

    Visits with an invalid time are not counted. Each micro-batch writes what it
    adds to each hour; ``hourly_totals`` sums these increments.
    """
    t = F.col("visit_time")
    hour_start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    timed = (
        visit_stream(spark, source, schema, max_files_per_trigger)
        .withColumn("visit_time", parse_strict_timestamp("visited_at"))
        .where(t.isNotNull())
        .select("visit_id", "logged_at", "clicked", hour_start.alias("window_start"))
    )

    def write(visits: DataFrame, batch_id: int) -> None:
        added = visits.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("n_visits"), F.count_if(F.col("clicked") == 1).alias("n_clicks")
        )
        added.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return run_once_per_visit(timed, write, output, checkpoint, available_now)


def hourly_totals(increments: DataFrame) -> DataFrame:
    """The current count of every hour from the increments of all micro-batches."""
    return increments.groupBy("window_start").agg(F.sum("n_visits").alias("n_visits"), F.sum("n_clicks").alias("n_clicks"))
