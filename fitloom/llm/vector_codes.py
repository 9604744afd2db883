"""Compression of integer vectors into short codes.

Vectors are cut into equal parts. Every part has a codebook of up to 256
entries, and a vector is stored as the number of the nearest entry for each of
its parts. Codebooks are improved by Lloyd rounds, each one pass over the table.

Within a block of vectors, both the parts and the entries are put into a tree
of boxes. The two trees are walked together: an entry box that is farther from
a box of parts than another entry box can ever be is left out, and where one
entry remains, the whole box of parts is assigned by its cached sum. Only the
last uncertain parts are compared with the entries that remain. All arithmetic
is in whole numbers, so results are exact and don't depend on the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from fitloom.session import checkpointed, read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Vectors that are put into one tree, and parts in a box that isn't divided further.
BLOCK = 8192
LEAF = 32


class BoxTree:
    """A balanced tree of boxes around whole-number points.

    Every level halves each box of the one above at the median of its widest
    side. ``order`` lists the points so that those of any box are side by side.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        n = len(points)
        self.depth = max(n // leaf, 1).bit_length() - 1
        self.order = np.arange(n)
        self.bounds, self.low, self.high = [], [], []
        for level in range(self.depth + 1):
            bounds = np.arange(2**level + 1) * n >> level
            here = points[self.order]
            low, high = np.minimum.reduceat(here, bounds[:-1]), np.maximum.reduceat(here, bounds[:-1])
            self.bounds.append(bounds)
            self.low.append(low)
            self.high.append(high)
            if level < self.depth:
                box = np.repeat(np.arange(2**level), np.diff(bounds))
                along = here[np.arange(n), np.argmax(high - low, axis=1)[box]]
                self.order = self.order[np.lexsort((along, box))]
        self.points = points[self.order]
        #: Sum of the points before each place, so a difference is the sum of a box.
        self.sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points, axis=0)])


def nearest_spans(parts: BoxTree, entries: BoxTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first, end, entry)``: runs of ``parts.points`` and their nearest entry, ties to the lower one."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    box, rival = np.zeros(1, np.int64), np.zeros(1, np.int64)
    level = depth = 0
    while True:
        low, high = parts.low[level][box], parts.high[level][box]
        entry_low, entry_high = entries.low[depth][rival], entries.high[depth][rival]
        gap = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
        reach = np.maximum(entry_high - low, high - entry_low)
        starts = np.flatnonzero(np.diff(box, prepend=-1))
        n_rivals = np.diff(np.append(starts, len(box)))
        bound = np.minimum.reduceat((reach * reach).sum(axis=1), starts)
        near = (gap * gap).sum(axis=1) <= np.repeat(bound, n_rivals)
        box, rival = box[near], rival[near]
        if depth == entries.depth:
            single = np.diff(entries.bounds[depth])[rival] == 1
            sole = single & (np.bincount(box)[box] == 1)
            at = parts.bounds[level]
            found.append((at[box[sole]], at[box[sole] + 1], entries.order[entries.bounds[depth][rival[sole]]]))
            box, rival = box[~sole], rival[~sole]
        if not len(box) or (level == parts.depth and depth == entries.depth):
            break
        if depth < entries.depth:
            depth += 1
            box, rival = np.repeat(box, 2), (2 * rival[:, None] + [0, 1]).ravel()
        if level < parts.depth:
            level += 1
            box, rival = np.concatenate([2 * box, 2 * box + 1]), np.tile(rival, 2)
            side_by_side = np.argsort(box, kind="stable")
            box, rival = box[side_by_side], rival[side_by_side]
    starts = np.flatnonzero(np.diff(box, prepend=-1))
    for b, rivals in zip(box[starts], np.split(rival, starts[1:]), strict=False):
        first, end = parts.bounds[level][b : b + 2]
        at = entries.bounds[depth]
        left = np.sort(np.concatenate([entries.order[at[r] : at[r + 1]] for r in rivals]))
        own = entries.points[np.argsort(entries.order)[left]]
        away = parts.points[first:end, None] - own[None]
        found.append((np.arange(first, end), np.arange(first, end) + 1, left[(away * away).sum(axis=2).argmin(axis=1)]))
    first, end, entry = (np.concatenate(x) for x in zip(*found, strict=True))
    by_place = np.argsort(first)
    return first[by_place], end[by_place], entry[by_place]


def _blocks(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows with their vectors, which are the first column, as rows of an array."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            yield block, np.asarray(block.column(0).flatten(), np.int64).reshape(-1, dimension)


def _add_up(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For every entry, the number and the sum of the parts that are nearest to it."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [BoxTree(book, 1) for book in codebooks]
        total = np.zeros((parts, entries, width + 1), np.int64)
        for _, vectors in _blocks(batches, parts * width):
            for p, tree in enumerate(trees):
                own = BoxTree(vectors[:, p * width : (p + 1) * width], LEAF)
                first, end, entry = nearest_spans(own, tree)
                np.add.at(total[p], entry, np.column_stack([end - first, own.sums[end] - own.sums[first]]))
        part, entry = np.nonzero(total[:, :, 0])
        columns = [part.astype(np.int32), entry.astype(np.int32), *total[part, entry].T]
        names = ["part", "entry", "n", *[f"s{i}" for i in range(width)]]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)

    return add_up


def fit_codebooks(vectors: DataFrame, vector: str, start: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks after some Lloyd rounds from ``start``, an array by part, entry and position.

    An entry becomes the mean of its parts, rounded down; an unused one stays.
    The driver gets one row for each entry.
    """
    codebooks = start.copy()
    sums = [f"s{i}" for i in range(start.shape[2])]
    schema = ", ".join(["part int, entry int, n long", *[f"{s} long" for s in sums]])
    for _ in range(rounds if start.size else 0):
        found = vectors.select(vector).mapInArrow(_add_up(codebooks), schema)
        for r in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(s).alias(s) for s in sums]).collect():
            codebooks[r["part"], r["entry"]] = [r[s] // r["n"] for s in sums]
    return codebooks


def encode_vectors(vectors: DataFrame, vector: str, codebooks: np.ndarray) -> DataFrame:
    """Add ``code``, one byte for each part, and ``error``, the squared distance to the coded vector."""
    parts, _, width = codebooks.shape
    rest = [f for f in vectors.schema if f.name.lower() not in ("code", "error", vector.lower())]
    names = [vector, *[f.name for f in rest], "code", "error"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [BoxTree(book, 1) for book in codebooks if len(book)]
        for block, values in _blocks(batches, parts * width):
            codes, error = np.zeros((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
            for p, tree in enumerate(trees):
                own = BoxTree(values[:, p * width : (p + 1) * width], LEAF)
                first, end, entry = nearest_spans(own, tree)
                entry = np.repeat(entry, end - first)
                away = own.points - codebooks[p][entry]
                codes[own.order, p] = entry
                error[own.order] += (away * away).sum(axis=1)
            code = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*block.columns, code, pa.array(error)], names=names)

    schema = StructType([vectors.schema[vector], *rest, StructField("code", BinaryType()), StructField("error", LongType())])
    return vectors.select(vector, *[f"`{f.name}`" for f in rest]).mapInArrow(encode, schema)


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "vector", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """The vectors with ``code`` and ``error``, and the codebooks by part, entry and position.

    ``vector array<long>`` holds no nulls. Shorter vectors count as padded with
    zeros. Codebooks start from the vectors of the smallest keys. Components
    must stay below 2^27, so that squared distances fit into a long. Repeated
    rows each count; an empty table gives empty codebooks.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part")
    spark = vectors.sparkSession
    vectors = checkpointed(spark, vectors)
    longest, shortest = vectors.agg(F.max(F.size(vector)), F.min(F.size(vector))).first()
    width = -(-(longest or 0) // parts) or 1
    if shortest != parts * width:
        vectors = vectors.withColumn(vector, F.concat(vector, F.array_repeat(F.lit(0).cast("long"), parts * width - F.size(vector))))
    first = [r[0] for r in vectors.select(vector, key).orderBy(key, vector).limit(entries).collect()]
    start = np.array(first, np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    codebooks = fit_codebooks(vectors, vector, np.ascontiguousarray(start), rounds)
    return encode_vectors(vectors, vector, codebooks), codebooks


def embedding_codes(spark: SparkSession, root: str, scale: int = 1024) -> DataFrame:
    """Code and error of every stored embedding, with the error of all that share its label.

    Components are scaled and rounded down. Vectors that are null or hold null
    or non-finite components are left out. Columns: vec_id, code (hexadecimal),
    error, label_error and codebooks_sha256, a digest of all entries.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = (
        read_table(spark, root, "embeddings")
        .where(F.col("embedding").isNotNull())
        .where(F.coalesce(finite, F.lit(False)))
        .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    )
    coded, codebooks = compress_vectors(vectors)
    coded = checkpointed(spark, coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
