"""Alerts for bursts of clicks, raised as visits arrive and corrected when late ones prove them wrong.

A country's clicks of a day are compared with its mean over the seven days
before. Every micro-batch adds its clicks to the stored ones, judges the days
anew that they bear on, and writes the outcome for these days, with or without
an alert. The latest outcome of a day holds, so the result depends on the visits
alone, not on the order or the batches in which they arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fitloom.functions.text import trim_white_space
from fitloom.session import checkpointed
from fitloom.streaming.visits import run_once_per_visit, visit_stream

#: Days whose mean is the usual level. A country gives no alerts in as many days from its first click on.
USUAL_DAYS = 7
#: A day's clicks may exceed the usual level by this many of its square roots, and are at least so many.
DEVIATIONS = 3.0
LEAST_LIMIT = 2.0


def judged_days(daily: DataFrame, batch_id: int) -> DataFrame:
    """``(country, day, usual, nth)`` of the days that a batch's clicks bear on.

    ``daily`` holds ``country, day, n, batch_id``. The ``nth`` click of the day
    takes it above its limit; null if it has no more than the limit allows.
    """
    number = F.unix_date("day")
    country = Window.partitionBy("country")
    days_before = lambda first, last: country.orderBy(number).rangeBetween(-first, -last)
    of_batch = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    counted = daily.groupBy("country", "day").agg(
        F.sum("n").alias("n"), of_batch(F.col("batch_id") == batch_id).alias("new"), of_batch(F.col("batch_id") < batch_id).alias("known")
    )
    judged = counted.select(
        "country",
        "day",
        "n",
        (F.coalesce(F.sum("n").over(days_before(USUAL_DAYS, 1)), F.lit(0)) / USUAL_DAYS).alias("usual"),
        (F.sum("new").over(days_before(USUAL_DAYS, 0)) > 0).alias("changed"),
        (number - F.min(number).over(country)).alias("age"),
        (number - F.min(F.when(F.col("known") > 0, number)).over(country)).alias("known_age"),
    )
    limit = F.greatest(F.col("usual") + DEVIATIONS * F.sqrt("usual"), F.lit(LEAST_LIMIT))
    above = (F.col("age") >= USUAL_DAYS) & (F.col("n") > limit)
    older_than_known = (F.col("age") > F.col("known_age")) & (F.col("known_age") < USUAL_DAYS)
    return judged.where(F.col("changed") | older_than_known).select(
        "country", "day", "usual", F.when(above, F.floor(limit) + 1).alias("nth")
    )


def nth_click_times(wanted: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(country, day, alerted_at)``: when the ``nth`` click of each wanted day was logged.

    Clicks are counted by minute first, so only those of the right minute are
    put in order, however many a day has.
    """
    minute: Column = F.hour("logged_at") * 60 + F.minute("logged_at")
    timed = clicks.select("country", F.to_date("logged_at").alias("day"), minute.alias("minute"), "logged_at").join(
        wanted.select("country", "day", "nth"), ["country", "day"]
    )
    of_day, of_minute = ["country", "day"], ["country", "day", "minute"]
    upto = F.sum("count").over(Window.partitionBy(*of_day).orderBy("minute"))
    counts = timed.groupBy(*of_minute, "nth").count().withColumn("before", upto - F.col("count"))
    right = counts.where((F.col("before") < F.col("nth")) & (F.col("nth") <= F.col("before") + F.col("count")))
    place = F.row_number().over(Window.partitionBy(*of_minute).orderBy("logged_at"))
    return (
        timed.drop("nth")
        .join(right.select(*of_minute, (F.col("nth") - F.col("before")).alias("place")), of_minute)
        .withColumn("own_place", place)
        .where(F.col("own_place") == F.col("place"))
        .select(*of_day, F.col("logged_at").alias("alerted_at"))
    )


def burst_alert_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write each micro-batch's judged days below ``output``; ``current_alerts`` reads them."""
    clicks = (
        visit_stream(spark, source, schema, max_files_per_trigger)
        .where("clicked = 1")
        .select("visit_id", "logged_at", F.lower(trim_white_space(F.col("country"))).alias("country"))
    )

    def write(visits: DataFrame, batch_id: int) -> None:
        day = F.to_date("logged_at").alias("day")
        visits.select("country", "logged_at").write.mode("overwrite").parquet(f"{output}/clicks/batch_id={batch_id}")
        visits.groupBy("country", day).agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{output}/daily/batch_id={batch_id}")
        so_far = lambda table: spark.read.parquet(f"{output}/{table}").where(F.col("batch_id") <= batch_id)
        judged = checkpointed(spark, judged_days(so_far("daily"), batch_id))
        wanted = judged.where("nth is not null")
        first, last = wanted.agg(F.min("day"), F.max("day")).first()
        near = so_far("clicks").where(F.col("logged_at").between(F.lit(first).cast("timestamp_ntz"), F.date_add(F.lit(last), 1).cast("timestamp_ntz")))
        judged.join(nth_click_times(wanted, near), ["country", "day"], "left").drop("nth").write.mode("overwrite").parquet(
            f"{output}/alerts/batch_id={batch_id}"
        )

    return run_once_per_visit(clicks, write, output, checkpoint, available_now)


def current_alerts(spark: SparkSession, output: str) -> DataFrame:
    """``(country, day, usual, alerted_at)``: the alerts that hold after all batches so far."""
    latest = F.max_by(F.struct("usual", "alerted_at"), "batch_id").alias("latest")
    judged = spark.read.parquet(f"{output}/alerts").groupBy("country", "day").agg(latest)
    return judged.select("country", "day", "latest.*").where("alerted_at is not null")
