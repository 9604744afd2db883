"""Quality classifier: hashed word n-gram logistic regression trained online.

Training draws a bounded sample of labelled documents, hashes their n-grams in
Spark tasks and updates one weight per slot with follow-the-regularised-leader
steps (per-coordinate learning rates, L1 and L2 terms). Scoring is a sparse
dot product of every text with the weight table, in one pass over the corpus
without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.columns import add_text_columns
from fitloom.llm.ngrams import Features, sigmoid
from fitloom.session import read_table

#: Most labelled documents that a fit reads; enough for stable weights and small enough for one process.
TRAINING_ROWS = 4000

#: Documents with at least this score are predicted to be of good quality.
GOOD_SCORE = 0.7


@dataclass(frozen=True)
class LogisticModel:
    """Weights per hashed n-gram. ``slope`` and ``offset`` recalibrate the margin."""

    features: Features
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.features.margins(texts, self.weights, self.bias) + self.offset)


def labelled_rows(
    documents: DataFrame, labels: DataFrame, features: Features, max_rows: int = TRAINING_ROWS
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Hashed features and 0/1 labels of up to ``max_rows`` labelled documents.

    ``labels`` holds ``(doc_id, quality)``. The sample is the documents whose
    ids have the smallest hashes, so it does not depend on partitioning. Null
    or other labels are ignored; a document labelled twice counts as 0 when
    any of its labels is 0. Only the sample's ids are broadcast.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    def hashed(batches):
        for batch in batches:
            slots, values = zip(*((s.tobytes(), v.tobytes()) for s, v in features.rows(batch.column("text"))), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(slots, pa.binary()), pa.array(values, pa.binary())],
                names=["doc_id", "quality", "slots", "values"],
            )

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(F.col("doc_id").cast("string").alias("doc_id"), "quality", "text")
        .mapInArrow(hashed, "doc_id string, quality int, slots binary, values binary")
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["slots"])))
    pairs = [(np.frombuffer(r["slots"], np.int32), np.frombuffer(r["values"], np.float32)) for r in rows]
    return pairs, np.array([r["quality"] for r in rows], np.float64)


def fit_follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    features: Features,
    epochs: int = 4,
    rate: float = 0.5,
    smoothing: float = 1.0,
    l1: float = 1e-3,
    l2: float = 1e-3,
) -> LogisticModel:
    """Train by one follow-the-regularised-leader step per row, in a fixed random order.

    Without rows every text scores 0.5; with a single class, the smoothed share
    of that class.
    """
    ones = float(labels.sum())
    if ones in (0.0, float(len(labels))):
        prior = (ones + 1) / (len(labels) + 2)
        return LogisticModel(features, np.zeros(features.width, np.float32), float(np.log(prior / (1 - prior))))
    pull, seen = np.zeros(features.width + 1), np.zeros(features.width + 1)
    bias = np.int32(features.width)

    def weights(at):
        z = pull[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((smoothing + np.sqrt(seen[at])) / rate + l2)

    order = np.random.default_rng(11)
    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            at, x = np.append(rows[r][0], bias), np.append(rows[r][1], np.float32(1))
            w = weights(at)
            gradient = (sigmoid(w @ x) - labels[r]) * x
            grown = seen[at] + gradient**2
            pull[at] += gradient - (np.sqrt(grown) - np.sqrt(seen[at])) / rate * w
            seen[at] = grown
    final = weights(np.arange(features.width + 1))
    return LogisticModel(features, final[:-1].astype(np.float32), float(final[-1]))


def score_quality(documents: DataFrame, model: LogisticModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a text is of good quality.

    Empty and null texts get the score of the bias alone. All other columns
    stay; an existing ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(
        documents, text, "score double", lambda texts: [pa.array(shared.value.probabilities(texts), pa.float64())]
    )


def held_out(doc_id: str) -> Column:
    """True for the quarter of documents whose labels no fit may see."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every stored document.

    Learns from the labelled documents outside the held-out quarter, then
    scores all of them. Columns: doc_id, held_out, score and predicted (1 when
    the score reaches ``GOOD_SCORE``).
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "quality").where(~held_out("doc_id"))
    features = Features()
    model = fit_follow_the_leader(*labelled_rows(documents, labels, features), features)
    return score_quality(documents, model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
