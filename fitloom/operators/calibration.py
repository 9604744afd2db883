"""Order-preserving calibration of scores by observed outcomes.

The calibrated value never falls as the score rises, and fits the outcomes best
by least squares. It is found by pooling neighbours: as long as a group of
scores has a lower mean outcome than the group before it, both become one.

Pooling may be done in any order, so every range of scores is pooled in its own
task first. Only the groups that remain reach the driver, which joins them up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Group = tuple[float, float, float]


def pool_neighbours(groups: Iterable[Group]) -> list[Group]:
    """``(lowest score, rows, sum of outcomes)`` with rising means, from groups in order of their scores."""
    pooled: list[Group] = []
    for low, n, total in groups:
        while pooled and pooled[-1][2] * n >= total * pooled[-1][1]:
            low, more, outcomes = pooled.pop()
            n, total = n + more, total + outcomes
        pooled.append((low, n, total))
    return pooled


@dataclass
class Calibration:
    """Steps of the calibrated value: from each score in ``lows`` on, the mean outcome in ``values``."""

    lows: np.ndarray
    values: np.ndarray

    def apply(self, score: Column | str) -> Column:
        """The value at the greatest learnt score that is not above ``score``, or the smallest value.

        Null for null scores, and for all if nothing was learnt.
        """
        if not len(self.lows):
            return F.lit(None).cast("double")

        @F.pandas_udf("double")
        def calibrated(scores: pd.Series) -> pd.Series:
            step = np.searchsorted(self.lows, scores.to_numpy(), side="right") - 1
            return pd.Series(self.values[np.maximum(step, 0)]).where(scores.notna().to_numpy())

        return calibrated(score)


def fit_calibration(rows: DataFrame, score: str, outcome: str) -> Calibration:
    """Learn the steps from rows whose score and outcome are present.

    Rows of equal scores are added up before they are sorted, so a common score
    costs no more than a rare one.
    """

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = (row for frame in batches for row in frame.itertuples(index=False, name=None))
        yield pd.DataFrame(pool_neighbours(frames), columns=["score", "n", "total"])

    by_score = (
        rows.select(F.col(score).cast("double").alias("score"), F.col(outcome).cast("double").alias("outcome"))
        .where("score is not null and not isnan(score) and outcome is not null")
        .groupBy("score")
        .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("outcome").alias("total"))
    )
    ranges = by_score.repartitionByRange("score").sortWithinPartitions("score")
    found = ranges.mapInPandas(pool, "score double, n double, total double").collect()
    steps = np.array(pool_neighbours(sorted(map(tuple, found))), float).reshape(-1, 3)
    return Calibration(steps[:, 0], steps[:, 2] / steps[:, 1])
