"""Linear functions that hold a given share of the labels below them.

A quantile fit minimises a loss with a kink at zero. The kink is rounded off,
the smooth loss is minimised by Newton steps, and the rounding is made ever
finer. At each minimum, the slopes of the smooth loss bound the least possible
loss from below, so a fit ends once it is provably close enough.

All levels are fitted together: a pass over the rows adds up each level's loss,
slopes and curvature, and every task sends on one row per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.operators.classification import UnfinishedFit

#: A fit's loss may exceed the least possible one by this part of it.
TOLERANCE = 3e-5
#: The rounding shrinks by this factor, from one standard deviation of the label on.
FINER = 0.4


@dataclass
class QuantileFit:
    """The fitted function; ``excess`` bounds its loss above the least possible one, as a part of it."""

    level: float
    coefficients: list[float]
    intercept: float
    excess: float

    def column(self, features: Sequence[str]) -> Column:
        value = F.lit(self.intercept)
        for c, b in zip(features, self.coefficients, strict=True):
            value = value + F.col(c) * F.lit(b)
        return value


@dataclass
class _Search:
    """Where a level's search stands: the best coefficients so far and the next ones to try."""

    trial: np.ndarray
    rounding: float = 1.0
    best: np.ndarray | None = None
    smooth_loss: float = np.inf
    step: np.ndarray = field(default_factory=lambda: np.zeros(0))
    excess: float = np.inf
    done: bool = False

    def take(self, loss: float, smooth_loss: float, gap: float, slopes: np.ndarray, curvature: np.ndarray) -> None:
        """Learn from the sums at ``trial`` and choose the next trial."""
        if self.best is not None and smooth_loss > self.smooth_loss + 1e-12 * abs(self.smooth_loss):
            self.step = self.step / 4
            self.trial = self.best - self.step
            if np.abs(self.step).max() > 1e-13:
                return
            left = 0.0
        else:
            self.best, self.smooth_loss = self.trial, smooth_loss
            damped = curvature + np.eye(len(slopes)) * (1e-9 * np.trace(curvature) + 1e-12)
            self.step = np.linalg.solve(damped, slopes)
            left = float(slopes @ self.step)
            self.excess = (gap + left) / loss if loss > 0 else 0.0
            if self.excess <= TOLERANCE or self.rounding < 1e-9:
                self.done = True
                return
        if left <= 0.2 * gap:
            self.rounding *= FINER
            self.trial, self.best = self.best, None
        else:
            self.trial = self.best - self.step


def _sums(searches: dict[int, _Search], levels: Sequence[float], centre: np.ndarray, scale: np.ndarray, names: list[str]):
    upper = np.triu_indices(len(centre))  # one row for each feature and the intercept

    def add_up(batches):
        total = {i: np.zeros(len(names)) for i in searches}
        for batch in batches:
            rows = (np.column_stack([np.asarray(c) for c in batch.columns]) - centre) / scale
            y, x = rows[:, 0], np.column_stack([rows[:, 1:], np.ones(len(rows))])
            for i, search in searches.items():
                r, h, t = y - x @ search.trial, search.rounding, levels[i]
                below = np.exp(-np.logaddexp(0.0, r / h))  # how far a row counts as below the function
                loss = np.where(r >= 0, t * r, (t - 1) * r)
                smooth = t * r + h * np.logaddexp(0.0, -r / h)
                gap = np.abs(r) * np.where(r >= 0, below, 1 - below)
                curved = (x.T * (below * (1 - below) / h)) @ x
                total[i] += np.concatenate([[loss.sum(), smooth.sum(), gap.sum()], x.T @ (below - t), curved[upper]])
        columns = np.array(list(total.values())).reshape(-1, len(names)).T
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), *map(pa.array, columns)], names=["level", *names])

    return add_up


def fit_quantiles(rows: DataFrame, features: Sequence[str], label: str, levels: Sequence[float], max_passes: int = 300) -> list[QuantileFit]:
    """For every level, the linear function with the least mean quantile loss; ``rows`` are stored and complete.

    A row's loss is ``level`` times its distance above the function, or
    ``1 - level`` times its distance below. The units of features don't matter.
    """
    columns = [F.col(c).cast("double").alias(c) for c in (label, *features)]
    moments = rows.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    if moments[0] is None:
        raise ValueError("there are no rows to learn from")
    d = len(features) + 1
    centre, scale = np.array(moments[:d]), np.array([s or 1.0 for s in moments[d:]])
    names = ["loss", "smooth", "gap", *[f"g{i}" for i in range(d)], *[f"h{i}" for i in range(d * (d + 1) // 2)]]
    searches = {i: _Search(np.zeros(d)) for i in range(len(levels))}
    for _ in range(max_passes):
        open_ = {i: s for i, s in searches.items() if not s.done}
        if not open_:
            break
        found = rows.select(*columns).mapInArrow(_sums(open_, levels, centre, scale, names), ", ".join(["level int", *[f"{n} double" for n in names]]))
        for r in found.groupBy("level").agg(*[F.sum(n).alias(n) for n in names]).collect():
            curvature = np.zeros((d, d))
            curvature[np.triu_indices(d)] = [r[f"h{i}"] for i in range(d * (d + 1) // 2)]
            curvature = curvature + np.triu(curvature, 1).T
            searches[r["level"]].take(r["loss"], r["smooth"], r["gap"], np.array([r[f"g{i}"] for i in range(d)]), curvature)
    if not all(s.done for s in searches.values()):
        raise UnfinishedFit(f"the quantile fit has not settled after {max_passes} passes")
    fits = []
    for level, search in zip(levels, searches.values(), strict=True):
        slopes = search.best[:-1] * scale[0] / scale[1:]
        intercept = centre[0] + scale[0] * search.best[-1] - slopes @ centre[1:]
        fits.append(QuantileFit(level, slopes.tolist(), float(intercept), search.excess))
    return fits
