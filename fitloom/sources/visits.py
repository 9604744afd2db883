"""Validation of arriving ad visits.

Redelivered copies share a ``visit_id`` and are equal in every column, so a
visit counts once. A visit is clean when its text visit time is strictly
valid and its four numeric measures are present and not NaN; other visits are
quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.text import trim_white_space
from fitloom.functions.timeparse import parse_strict_timestamp

VISIT_FEATURES = ["daily_time_spent", "age", "area_income", "daily_internet_usage"]

CLEAN_COLUMNS = [
    "visit_id",
    "visited_at",
    "logged_at",
    "daily_time_spent",
    "age",
    "area_income",
    "daily_internet_usage",
    "male",
    "clicked",
    "city",
    "country",
]


def dedup_visits(visits: DataFrame) -> DataFrame:
    """One row per visit_id (copies are identical, so any copy will do)."""
    return visits.dropDuplicates(["visit_id"])


def _missing(c: str) -> Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col.cast("double"))


def validate_visits(visits: DataFrame) -> DataFrame:
    """Visits with a parsed ``visit_time`` and a ``reason`` (null when clean)."""
    reason = F.when(F.col("visit_time").isNull(), F.lit("invalid_visited_at"))
    for c in VISIT_FEATURES:
        reason = reason.when(_missing(c), F.lit(f"missing_{c}"))
    return visits.withColumn("visit_time", parse_strict_timestamp("visited_at")).withColumn(
        "reason", reason
    )


def clean_projection(validated: DataFrame) -> DataFrame:
    """The clean-table columns of validated, clean visits."""
    return validated.filter(F.col("reason").isNull()).select(
        "visit_id",
        F.col("visit_time").alias("visited_at"),
        "logged_at",
        *VISIT_FEATURES,
        "male",
        "clicked",
        "city",
        trim_white_space(F.col("country")).alias("country"),
    )


def quarantine_projection(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull()).select(
        "visit_id", "logged_at", "visited_at", "reason"
    )


def split_clean_visits(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean visits, quarantine) of a batch of raw visits, copies once."""
    validated = validate_visits(dedup_visits(visits))
    return clean_projection(validated), quarantine_projection(validated)
