"""Exact top-k search by inner product over sparse or dense integer vectors.

Vectors are read as postings: for every dimension, the candidates with a
non-zero entry and their weights. A query is scored one dimension at a time;
each of its non-zero entries scatters its weighted postings into a dense array
of scores. The best of each block come from a partition selection, and blocks
are merged by score.

Queries and candidates are both cut into blocks of bounded size, and every block
of queries meets every block of candidates in a task of its own. No candidate is
skipped, so the result is exact, and no vector passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.session import checkpointed, read_table

TOP_K = 5
#: Queries, and candidates, that meet in one task (about as many: they are dealt by a hash).
QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 8192


def _postings(vectors: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every dimension, the rows with a non-zero entry and their entries."""
    flat, ends = np.asarray(vectors.flatten()), np.diff(np.asarray(vectors.offsets))
    row = np.repeat(np.arange(len(ends)), ends)
    dimension = np.arange(len(flat)) - np.repeat(np.cumsum(ends) - ends, ends)
    stored = np.flatnonzero(flat)
    stored = stored[np.argsort(dimension[stored], kind="stable")]
    cuts = np.searchsorted(dimension[stored], np.arange(1, max(ends.max(initial=0), 1)))
    return [(row[part], flat[part]) for part in np.split(stored, cuts)]


def _scores(query: list[tuple[int, int]], postings: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    scores = np.zeros(n, np.int64)
    for dimension, weight in query:
        if dimension < len(postings):
            rows, weights = postings[dimension]
            if len(rows) == n:
                scores += weight * weights
            else:
                scores[rows] += weight * weights
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` candidates of highest inner product for every query.

    Both sides hold ``(vec_id long, vector array<long>)`` without nulls;
    shorter vectors count as padded with zeros. A query never matches rows with
    its own id. Queries that share an id are one, with the smallest vector;
    repeated candidate rows each take a rank. Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries, query_blocks = _in_blocks(queries, "query_block", QUERY_BLOCK)
    candidates, candidate_blocks = _in_blocks(candidates, "candidate_block", CANDIDATE_BLOCK)
    queries = queries.withColumn("candidate_block", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1))))
    candidates = candidates.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def search(asked: pa.Table, among: pa.Table) -> pa.Table:
        ids, vectors = (among.column(c).combine_chunks() for c in ("vec_id", "vector"))
        ids, postings = np.asarray(ids), _postings(vectors)
        found = [np.empty((3, 0), np.int64)]
        for own, vector in zip(asked.column("vec_id").to_pylist(), asked.column("vector"), strict=True):
            scores = _scores([(d, w) for d, w in enumerate(vector.as_py()) if w], postings, len(ids))
            at = _best(scores, ids, k + int((ids == own).sum()))
            at = at[ids[at] != own][:k]
            found.append(np.stack([np.full(len(at), own), ids[at], scores[at]]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["query_id", "vec_id", "score"])

    pair = ("query_block", "candidate_block")
    found = queries.groupBy(*pair).cogroup(candidates.groupBy(*pair)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _in_blocks(vectors: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Deal rows into blocks of about ``size``, and say how many there are.

    Rows are numbered in a written table, so a repeated task deals them alike,
    and rows that are equal are spread like any others.
    """
    numbered = vectors.select("vec_id", "vector", F.monotonically_increasing_id().alias("row"))
    numbered = checkpointed(vectors.sparkSession, numbered)
    blocks = max(-(-numbered.count() // size), 1)
    return numbered.select("vec_id", "vector", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias(name)), blocks


def nearest_embeddings(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """The five best matches of every fiftieth stored embedding among all others.

    Components are scaled by 256 and rounded down, so scores are whole
    numbers. Vectors that are null or hold null or non-finite components take
    no part.
    """
    as_double = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = (
        read_table(spark, root, "embeddings")
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(F.coalesce(usable, F.lit(False)))
        .select("vec_id", F.transform(as_double, lambda x: F.floor(x * 256).cast("long")).alias("vector"))
    )
    return top_matches(vectors.where(F.col("vec_id") % every == 0), vectors)
