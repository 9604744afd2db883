"""Shards of nearly equal size from groups of equal texts.

Groups are kept whole and balanced by largest differencing: every group
starts as a partial partition (itself in one bin, the other bins empty); the
two partial partitions with the largest spread between their bins are combined
again and again, the fullest bin of one with the emptiest of the other.

Groups are dealt over many tasks, each of which reduces its groups to one
partial partition. The driver combines only those. A group that is larger than
a whole shard cannot be balanced in one piece and is cut into equal pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.session import checkpointed, read_table

SHARDS = 16
#: Fewest tasks' worth of groups, and most groups in each.
MIN_LOTS = 1024
LOT_GROUPS = 200_000
#: Rows of a shard are numbered in this many runs, then the runs are joined up.
RUNS = 1024


def combine_by_difference(partitions: Sequence[Sequence[int]]) -> np.ndarray:
    """For every bin of every partial partition, the final bin that takes it.

    Each partition lists the sizes of its bins, all of the same number.
    """
    k = len(partitions[0])
    final = np.zeros((len(partitions), k), np.int64)
    heap = []
    for i, sizes in enumerate(partitions):
        bins = sorted(((size, [(i, b)] if size else []) for b, size in enumerate(sizes)), key=lambda x: -x[0])
        heap.append((bins[-1][0] - bins[0][0], i, bins))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, one = heapq.heappop(heap)
        _, _, other = heap[0]
        joined = []
        for (a, left), (b, right) in zip(one, reversed(other), strict=True):
            if len(left) < len(right):
                left, right = right, left
            left.extend(right)
            joined.append((a + b, left))
        joined.sort(key=lambda x: -x[0])
        heapq.heapreplace(heap, (joined[-1][0] - joined[0][0], i, joined))
    for b, (_, members) in enumerate(heap[0][2]):
        for i, own in members:
            final[i, own] = b
    return final


def balanced_bins(sizes: Sequence[int], shards: int) -> np.ndarray:
    """Bin of each single size."""
    return combine_by_difference([[size, *[0] * (shards - 1)] for size in sizes])[:, 0]


def assign_shards(rows: DataFrame, group: str = "group", size: str = "size", shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` to every row so that the shards' total sizes are nearly equal.

    Rows of one ``group`` share a shard unless the group exceeds a whole
    shard's part. Sizes are positive; null groups are one group.
    """
    spark = rows.sparkSession
    rest = [F.col(f"`{c}`") for c in rows.columns if c.lower() != "shard"]
    rows = rows.select(F.struct(*rest).alias("row"), F.col(group).alias("group"), F.col(size).alias("size"))
    total, n_groups = rows.agg(F.sum("size"), F.approx_count_distinct("group")).first()
    if not total:
        return rows.select("row.*", F.lit(None).cast("int").alias("shard"))
    part = -(-total // shards)
    # fewer than ``shards`` groups can exceed a shard's part
    too_large = rows.groupBy(F.col("group").alias("g")).agg(F.sum("size").alias("n")).where(F.col("n") > part).collect()
    piece = F.lit(0)
    for r in too_large:
        spread = F.pmod(F.xxhash64("row"), F.lit(-(-r["n"] // part) * 4)).cast("int")
        piece = F.when(F.col("group").eqNullSafe(F.lit(r["g"])), spread).otherwise(piece)
    rows = rows.withColumn("_piece", piece)
    lots = max(MIN_LOTS, n_groups // LOT_GROUPS)

    def divide(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values(["_group", "_piece_of"]).reset_index(drop=True)
        return lot.assign(_bin=balanced_bins(lot["_n"].tolist(), shards).astype("int32"))

    groups = (
        rows.groupBy(F.col("group").alias("_group"), F.col("_piece").alias("_piece_of"))
        .agg(F.sum("size").alias("_n"))
        .withColumn("_lot", F.pmod(F.xxhash64("_group", "_piece_of"), F.lit(lots)).cast("int"))
    )
    kind = rows.schema["group"].dataType.simpleString()
    divided = checkpointed(
        spark, groups.groupBy("_lot").applyInPandas(divide, f"_group {kind}, _piece_of int, _n long, _lot int, _bin int")
    )
    sums = divided.groupBy("_lot", "_bin").agg(F.sum("_n").alias("n")).collect()
    at = {lot: i for i, lot in enumerate(sorted({r["_lot"] for r in sums}))}
    partial = np.zeros((len(at), shards), np.int64)
    for r in sums:
        partial[at[r["_lot"]], r["_bin"]] = r["n"]
    final = combine_by_difference(partial.tolist())
    shard_of = spark.createDataFrame(
        [(r["_lot"], r["_bin"], int(final[at[r["_lot"]], r["_bin"]])) for r in sums], "_lot int, _bin int, shard int"
    )
    placed = divided.join(shard_of, ["_lot", "_bin"]).select("_group", "_piece_of", "shard")
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("_piece") == F.col("_piece_of"))
    return rows.join(placed, same).select("row.*", "shard")


def number_rows(rows: DataFrame, shard: str = "shard", key: str = "doc_id") -> DataFrame:
    """Add ``slot``, the row's number within its shard, from 0 without gaps.

    Rows are ordered by a hash of ``key``, which also mixes equal texts.
    """
    rest = [F.col(f"`{c}`") for c in rows.columns if c.lower() != "slot"]
    run: Column = F.pmod(F.xxhash64(key), F.lit(RUNS)).cast("int")
    rows = rows.select(F.struct(*rest).alias("row"), F.col(shard).alias("shard"), F.col(key).alias("key"), run.alias("run"))
    rows = checkpointed(rows.sparkSession, rows)
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy(F.xxhash64("key"), "key"))
    return (
        rows.withColumn("within", within).join(starts, ["shard", "run"]).select("row.*", (F.col("start") + F.col("within") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every stored document, balanced by bytes.

    Columns: doc_id, size (bytes of the text and a separator), text_crc32,
    law ('bytes'), shard, slot and grown_shard (null: shards of equal bytes
    are dealt anew when one is added). Null texts count as empty ones.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    placed = number_rows(assign_shards(checkpointed(spark, rows)))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
