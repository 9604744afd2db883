"""Selecting, cleaning, inspecting and reshaping tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fitloom.functions.timeparse import hour_of_day


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, or a NaN in a float column, among ``columns``.

    An empty string is a value, not a missing one.
    """
    return df.na.drop(how="any", subset=list(columns))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, row count, null count and NaN count.

    All counts come from one aggregation over the table; NaN is counted only
    for float and double columns and is not a null.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"m{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"m{i}"))
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("n_null"),
            F.col(f"m{i}").alias("n_nan"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("__rows").alias("n_rows"),
        F.inline(F.array(*entries)),
    ).select("table_name", "column_name", "data_type", "n_rows", "n_null", "n_nan")


# Largest raw-row top-k the preview widens to before it switches to distinct keys.
PREVIEW_HEAD_ROWS = 100_000


def preview_by_key(df: DataFrame, key: str, n: int, rank_col: str = "preview_rank") -> DataFrame:
    """The ``n`` rows with the smallest distinct ``key``, ranked from 1.

    Rows that share a key are copies, so one is kept. First the cut-off key
    is found from the key column alone: an ordered top-k of the keys (a
    one-column scan with per-partition heaps, no shuffle), widened until it
    holds ``n`` distinct keys or the whole table. If copies are so many that
    the top-k would pass ``PREVIEW_HEAD_ROWS`` rows, the ``n`` smallest
    distinct keys are found instead (copies collapse map-side before the
    shuffle). Then only rows up to the cut-off are read in full, a filter
    that reaches the file scan, where Parquet statistics skip the row groups
    above it. Null keys sort first, as in ``orderBy``.
    """
    k = F.col(key)
    take = max(2 * n, 1)
    while True:
        top = df.select(key).orderBy(key).limit(take)
        stats = top.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(k.isNull()).alias("nulls"),
            F.array_sort(F.collect_set(key)).alias("keys"),
        ).first()
        needed = n - (1 if stats["nulls"] else 0)
        keys = stats["keys"]
        if len(keys) >= needed or stats["rows"] < take:
            last = keys[min(needed, len(keys)) - 1] if needed >= 1 and keys else None
            break
        if take * 4 > max(PREVIEW_HEAD_ROWS, 2 * n):
            last = df.select(key).distinct().orderBy(key).limit(n).agg(F.max(key)).first()[0]
            break
        take *= 4
    upto = k.isNull() if last is None else (k.isNull() | (k <= F.lit(last)))
    firsts = df.filter(upto).dropDuplicates([key]).orderBy(key).limit(n)
    ranked = firsts.withColumn(rank_col, F.row_number().over(Window.orderBy(key)).cast("int"))
    return ranked.select(rank_col, *df.columns)


def wide_to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    name_col: str = "name",
    value_col: str = "value",
) -> DataFrame:
    """One row per id and value column, values cast to double.

    Nulls stay null and NaN stays NaN; no row is dropped.
    """
    cast = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in value_cols])
    return cast.unpivot(list(id_cols), list(value_cols), name_col, value_col)


def random_split(df: DataFrame, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Seeded ``randomSplit``: approximate sizes, dependent on partitioning.

    Prefer ``fitloom.functions.keyed_split`` when rows have a key; it gives the
    same sets however the data is partitioned.
    """
    return df.randomSplit(list(weights), seed)
