"""Percentiles of any period from small summaries of each day.

A day's values are summarised once, in a sketch of bounded size. Sketches can be
merged, so percentiles of a week, a month or a year come from the stored
sketches alone, and a new day costs one day's reading. Sketches draw random
numbers, so reruns may differ within their rank error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a sketch. A percentile's rank is off by about 0.2% of the rows, however many there are.
SKETCH_SIZE = 2000


def sketch_columns(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], size: int = SKETCH_SIZE) -> DataFrame:
    """One row per combination of ``keys`` and column: ``keys, feature, n_rows, sketch``.

    Values are sketched where they lie and only sketches are shuffled, so one
    key may hold any part of the rows. Nulls and NaNs don't count; a column
    without a value in a group has no row there.
    """
    known = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in columns]
    sketch = lambda c: F.struct(F.lit(c).alias("feature"), F.count(c).alias("n_rows"), F.kll_sketch_agg_double(c, size).alias("sketch"))
    sketched = rows.select(*keys, *known).groupBy(*keys).agg(F.array(*[sketch(c) for c in columns]).alias("sketches"))
    return sketched.select(*keys, F.inline("sketches")).where("n_rows > 0")


def merged_percentiles(sketches: DataFrame, period: Column, levels: Sequence[float], size: int = SKETCH_SIZE) -> DataFrame:
    """``period, feature, n_rows, level, value`` from the stored sketches of each period."""
    merged = sketches.groupBy(period.alias("period"), "feature").agg(
        F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("sketch", size).alias("sketch")
    )
    points = F.array(*[F.struct(F.lit(p).alias("level"), F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias("value")) for p in levels])
    return merged.select("period", "feature", "n_rows", F.inline(points))
