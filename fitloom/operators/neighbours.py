"""Nearest neighbours of every row among the valued rows, by Euclidean distance.

Feature space is halved again and again at medians of a sample, until a cell
holds a few thousand candidates. Every point first searches its own cell. The
distance found there bounds the search: a second pass goes to just those other
cells that reach into this distance, so the result is exact.

Rows with equal features are searched once, and no more of them are kept as
candidates than can ever be asked for. However many rows share one point, no
cell is overrun by them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.session import checkpointed

#: Candidates in a cell, roughly.
CELL_ROWS = 2000
#: Candidates that the driver sees to place the cuts, and how many of them each cell needs.
SAMPLE_ROWS = 1_000_000
SAMPLE_PER_CELL = 32
#: Distances that are held in memory at once.
BLOCK_DISTANCES = 2_000_000


class Cells:
    """Space halved ``depth`` times, each time at the median of the widest side."""

    def __init__(self, sample: np.ndarray, depth: int):
        width = sample.shape[1]
        self.axis, self.cut = [], []
        self.low, self.high = [np.full((1, width), -np.inf)], [np.full((1, width), np.inf)]
        groups = [sample]
        for _ in range(depth):
            axis = np.array([int(np.ptp(g, axis=0).argmax()) if len(g) else 0 for g in groups])
            cut = np.array([np.median(g[:, a]) if len(g) else 0.0 for g, a in zip(groups, axis, strict=True)])
            low, high = np.repeat(self.low[-1], 2, axis=0), np.repeat(self.high[-1], 2, axis=0)
            high[np.arange(0, len(high), 2), axis] = np.minimum(cut, high[np.arange(0, len(high), 2), axis])
            low[np.arange(1, len(low), 2), axis] = np.maximum(cut, low[np.arange(1, len(low), 2), axis])
            groups = [part for g, a, c in zip(groups, axis, cut, strict=True) for part in (g[g[:, a] < c], g[g[:, a] >= c])]
            self.axis.append(axis)
            self.cut.append(cut)
            self.low.append(low)
            self.high.append(high)

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of every point."""
        cell = np.zeros(len(points), np.int64)
        for axis, cut in zip(self.axis, self.cut, strict=True):
            cell = 2 * cell + (points[np.arange(len(points)), axis[cell]] >= cut[cell])
        return cell

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(point, cell)`` for every cell that is nearer to a point than its ``reach``."""
        point, cell = np.arange(len(points)), np.zeros(len(points), np.int64)
        for low, high in zip(self.low[1:], self.high[1:], strict=True):
            point, cell = np.repeat(point, 2), (2 * cell[:, None] + [0, 1]).ravel()
            x = points[point]
            gap = np.maximum(np.maximum(low[cell] - x, x - high[cell]), 0.0)
            near = np.sqrt((gap * gap).sum(axis=1)) < reach[point]
            point, cell = point[near], cell[near]
        return point, cell


def _nearest(points: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For every point, the ``k`` nearest candidates and their distances; -1 and infinity beyond the last."""
    place = np.full((len(points), k), -1)
    distance = np.full((len(points), k), np.inf)
    held = min(k, len(candidates))
    if not held:
        return place, distance
    step = max(1, BLOCK_DISTANCES // len(candidates))
    for at in range(0, len(points), step):
        part = points[at : at + step]
        away = np.zeros((len(part), len(candidates)))
        for x, y in zip(part.T, candidates.T, strict=True):
            away += np.subtract.outer(x, y) ** 2
        near = np.argpartition(away, held - 1, axis=1)[:, :held]
        own = np.take_along_axis(away, near, axis=1)
        order = np.argsort(own, axis=1, kind="stable")
        place[at : at + step, :held] = np.take_along_axis(near, order, axis=1)
        distance[at : at + step, :held] = np.sqrt(np.take_along_axis(own, order, axis=1))
    return place, distance


def nearest_rows(
    rows: DataFrame, key: str, features: Sequence[str], value: str, k: int = 5, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """``(key, rank, neighbour, neighbour_value, distance)``: the ``k`` nearest valued rows of every row but itself.

    Features are divided by their sample standard deviations (a constant one is
    left as it is) and must be present. Candidates are the rows whose ``value``
    is neither null nor NaN. Keys are unique whole numbers.
    """
    spark = rows.sparkSession
    xs = [f"x{i}" for i in range(len(features))]
    deviations = rows.agg(*[F.stddev_samp(c) for c in features]).first()
    scaled = checkpointed(
        spark,
        rows.select(
            F.col(key).alias("id"),
            F.col(value).cast("double").alias("value"),
            *[(F.col(c).cast("double") / F.lit(s or 1.0)).alias(x) for c, s, x in zip(features, deviations, xs, strict=True)],
        ),
    )
    same_point = Window.partitionBy(*xs).orderBy("id")
    candidates = (
        scaled.where(F.col("value").isNotNull() & ~F.isnan("value"))
        .withColumn("nth", F.row_number().over(same_point))
        .where(F.col("nth") <= k + 1)
        .drop("nth")
    )
    candidates = checkpointed(spark, candidates)
    n = candidates.count()
    share = min(1.0, SAMPLE_ROWS / max(n, 1))
    sample = candidates.select(*xs).sample(share, 1).toPandas().to_numpy(float)
    wanted = min(n / cell_rows, len(sample) / SAMPLE_PER_CELL)
    cells = spark.sparkContext.broadcast(Cells(sample, int(np.ceil(np.log2(wanted))) if wanted > 1 else 0))

    @F.pandas_udf("long")
    def cell_of(*columns: pd.Series) -> pd.Series:
        return pd.Series(cells.value.of(np.column_stack(columns)))

    def search(points: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        """The nearest ``k + 1`` candidates of this cell, as one of them may be the row itself."""
        place, distance = _nearest(points[xs].to_numpy(float), found[xs].to_numpy(float), k + 1)
        out = points.loc[points.index.repeat(k + 1), xs].reset_index(drop=True)
        known = place.ravel() >= 0
        ids, values = np.zeros(len(out), np.int64), np.zeros(len(out))
        ids[known], values[known] = found["id"].to_numpy()[place.ravel()[known]], found["value"].to_numpy()[place.ravel()[known]]
        out = out.assign(neighbour=ids, value=values, distance=distance.ravel(), nth=np.tile(np.arange(1, k + 2, dtype="int32"), len(points)))
        return out if "reach" not in points else out[out["distance"] < points["reach"].repeat(k + 1).to_numpy()]

    def reach_out(batches):
        for frame in batches:
            points = frame[xs].to_numpy(float)
            point, cell = cells.value.within(points, frame["reach"].to_numpy())
            other = cell != cells.value.of(points)[point]
            yield frame.iloc[point[other]].assign(cell=cell[other])

    coordinates = ", ".join(f"{x} double" for x in xs)
    schema = f"{coordinates}, neighbour long, value double, distance double, nth int"
    by_cell = candidates.withColumn("cell", cell_of(*xs)).groupBy("cell")
    points = scaled.select(*xs).distinct().withColumn("cell", cell_of(*xs))
    own = checkpointed(spark, points.groupBy("cell").cogroup(by_cell).applyInPandas(search, schema))
    bounds = own.where(F.col("nth") == k + 1).select(*xs, F.col("distance").alias("reach"))
    others = bounds.mapInPandas(reach_out, f"{coordinates}, reach double, cell long")
    beyond = others.groupBy("cell").cogroup(by_cell).applyInPandas(search, schema)
    nearest = (
        own.union(beyond)
        .where(F.col("distance") < float("inf"))
        .groupBy(*xs)
        .agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "neighbour", "value"))), 1, k + 1).alias("near"))
    )
    others_only = F.slice(F.filter("near", lambda n: n["neighbour"] != F.col("id")), 1, k)
    return (
        scaled.select("id", *xs)
        .join(nearest, xs)
        .select("id", F.posexplode(others_only).alias("rank", "near"))
        .select(
            F.col("id").alias(key),
            (F.col("rank") + 1).alias("rank"),
            "near.neighbour",
            F.col("near.value").alias("neighbour_value"),
            "near.distance",
        )
    )
