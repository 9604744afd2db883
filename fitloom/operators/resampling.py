"""How far fitted coefficients would move if other rows had been seen.

Bootstrap resampling without resampled tables: in each of many resamples a row
counts as often as a Poisson draw of mean 1 says. A linear fit needs only sums of
products, so one pass over the rows adds up the sums of all resamples, and each
task sends on one row per resample. No assumption about the errors is made;
they may be larger for some rows than for others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 200
SEED = 29
#: Rows whose draws are held at once.
SLICE_ROWS = 4096
#: Chance of 0, 1, 2, ... copies or fewer; a row hardly ever gets more than 16.
_COPIES_UP_TO = np.cumsum([exp(-1) / factorial(i) for i in range(17)])


def row_copies(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each row counts in each resample, from the row's 64-bit key alone.

    The draws are SplitMix64 numbers with the key as their seed, so retries
    and other partitionings give the same ones.
    """
    steps = np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = keys.astype(np.uint64)[:, None] + steps
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return np.searchsorted(_COPIES_UP_TO, (x >> np.uint64(11)) / 2.0**53, side="right")


def bootstrap_coefficients(
    rows: DataFrame, key: str, terms: Sequence[str], label: str, resamples: int = RESAMPLES, share: float = 0.95, seed: int = SEED
) -> DataFrame:
    """``term, value, std_error, low, high`` of a least-squares fit, for each term and the intercept.

    ``value`` is fitted on all rows; ``low`` to ``high`` holds the middle
    ``share`` of the resampled values. Rows that share a key are drawn
    together, as one observation. A constant term gets 0. The columns hold no
    nulls; an empty table gives null values. Takes two passes over the rows,
    the first for means and deviations.
    """
    spark, columns = rows.sparkSession, [*terms, label]
    rows = rows.select(F.xxhash64(F.lit(seed), key).alias("key"), F.array(*[F.col(c).cast("double") for c in columns]).alias("x"))
    at = [F.get("x", i) for i in range(len(columns))]
    n, *known = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in at], *[F.stddev_pop(c) for c in at]).first()
    names = [*terms, "intercept"]
    schema = "term string, value double, std_error double, low double, high double"
    if not n:
        return spark.createDataFrame([(t, None, None, None, None) for t in names], schema)
    means, deviations = np.array(known).reshape(2, -1)
    deviations[deviations <= 1e-12 * np.abs(means)] = np.inf  # a constant column becomes zeros
    left, right = np.triu_indices(len(columns) + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((resamples + 1, len(left)))
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                x = (np.asarray(part.column("x").flatten()).reshape(part.num_rows, -1) - means) / deviations
                x = np.column_stack([x[:, :-1], np.ones(len(x)), x[:, -1]])
                products = x[:, left] * x[:, right]
                sums[0] += products.sum(axis=0)
                sums[1:] += row_copies(np.asarray(part.column("key")), resamples).T.astype(float) @ products
        yield pa.RecordBatch.from_arrays([pa.array(range(resamples + 1), pa.int32()), pa.array(list(sums))], names=["resample", "sums"])

    totals = (
        rows.mapInArrow(add_up, "resample int, sums array<double>")
        .groupBy("resample")
        .agg(F.array(*[F.sum(F.get("sums", i)) for i in range(len(left))]).alias("sums"))
        .collect()
    )
    moments = np.zeros((resamples + 1, len(columns) + 1, len(columns) + 1))
    for r in totals:
        moments[r["resample"], left, right] = moments[r["resample"], right, left] = r["sums"]
    fits = (np.linalg.pinv(moments[:, :-1, :-1], rcond=1e-12, hermitian=True) @ moments[:, :-1, -1:])[..., 0]
    scale = deviations[-1] if np.isfinite(deviations[-1]) else 0.0
    slopes = fits[:, :-1] * scale / deviations[:-1]
    values = np.column_stack([slopes, means[-1] + fits[:, -1] * scale - slopes @ means[:-1]])
    low, high = np.quantile(values[1:], [(1 - share) / 2, (1 + share) / 2], axis=0)
    found = np.stack([values[0], values[1:].std(axis=0, ddof=1), low, high], axis=1)
    return spark.createDataFrame([(t, *v) for t, v in zip(names, found.tolist(), strict=True)], schema)
