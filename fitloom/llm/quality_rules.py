"""Quality rules: counted rules plus a calibrated n-gram model against fixed thresholds.

The counted rules reject texts that are too short or mostly repeated. The
others are judged by a logistic regression over hashed word and character
n-grams, trained on labelled documents. Its margin is calibrated on labelled
rows that the fit has not seen, so one fixed probability threshold keeps its
meaning when the model is trained again. Everything runs in one pass over the
texts in Arrow batches, without a shuffle.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.columns import add_text_columns
from fitloom.llm.ngrams import Features, sigmoid, text_slices
from fitloom.llm.quality_classifier import LogisticModel, fit_follow_the_leader, labelled_rows
from fitloom.session import read_table

MIN_WORDS = 50
#: Most words, in percent, that may lie in repeated three-word windows.
MAX_REPEAT_PERCENT = 50
#: Texts below this calibrated probability of good quality are rejected.
MIN_PROBABILITY = 0.5
#: Every so many labelled rows, one serves calibration instead of training.
CALIBRATION_STEP = 5

_SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80

RULE_COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_probability double"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    first: dict[tuple[bytes, ...], int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        j = first.setdefault(window, i)
        if j != i:
            covered[i : i + 3] = covered[j : j + 3] = b"\1\1\1"
    return covered.count(1)


def text_counts(texts: pa.Array) -> np.ndarray:
    """Per text: words, characters in words, symbols, repeated lines, words in repeated windows."""
    out = np.zeros((len(texts), 5), np.int64)
    for first, data, offsets in text_slices(texts):
        rows = out[first : first + len(offsets) - 1]
        for column, counted in ((1, ~_SPACES & ~_CONTINUES), (2, _SYMBOLS)):
            total = np.concatenate([[0], np.cumsum(counted[data])])
            rows[:, column] = total[offsets[1:]] - total[offsets[:-1]]
        for i in range(len(rows)):
            raw = data[offsets[i] : offsets[i + 1]].tobytes()
            words = raw.split()
            lines = [line for line in raw.split(b"\n") if line.strip()]
            rows[i, 0], rows[i, 3], rows[i, 4] = len(words), len(lines) - len(set(lines)), repeated_words(words)
    return out


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> LogisticModel:
    """Train on labelled documents and calibrate the margin on every fifth of them."""
    features = Features(characters=True)
    rows, quality = labelled_rows(documents, labels, features)
    aside = np.arange(len(rows)) % CALIBRATION_STEP == 0
    model = fit_follow_the_leader([r for r, a in zip(rows, aside, strict=True) if not a], quality[~aside], features)
    margins = np.array([model.weights[slots] @ values for slots, values in rows])[aside] + model.bias
    return calibrated(model, margins, quality[aside])


def calibrated(model: LogisticModel, margins: np.ndarray, quality: np.ndarray, steps: int = 30) -> LogisticModel:
    """Fit slope and offset of the margin by Newton steps on smoothed labels.

    The model stays as it is when the rows hold fewer than two classes.
    """
    good = quality.sum()
    bad = len(quality) - good
    if not good or not bad:
        return model
    target = np.where(quality == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    at = np.array([1.0, 0.0])
    loss = lambda w: np.logaddexp(0, x @ w).sum() - target @ (x @ w)
    for _ in range(steps):
        p = sigmoid(x @ at)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (p - target))
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-9:
            step /= 2
        at = at - step
    if at[0] <= 0:
        return model
    return replace(model, slope=float(at[0]), offset=float(at[1]))


def apply_quality_rules(
    documents: DataFrame, model: LogisticModel, text: str = "text", min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add the rule counts, ``base_failed``, ``kept`` and ``quality_probability`` to every row.

    A null or empty text has zero words and fails. Other columns stay; columns
    with a result's name are replaced. Repeated rows are judged one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> list[pa.Array]:
        counts = text_counts(texts)
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
        probability = shared.value.probabilities(texts)
        return [*map(pa.array, counts.T), pa.array(failed), pa.array(~failed & (probability >= min_probability)), pa.array(probability)]

    return add_text_columns(documents, text, RULE_COLUMNS, judge)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict of every stored document, with the model trained on its labels."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality_model(documents, read_table(spark, root, "labels"))
    return apply_quality_rules(documents, model).drop("text")


def keep_good_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    model = fit_quality_model(documents, read_table(spark, root, "labels"))
    others = F.struct(*[c for c in documents.columns if c != "text"]).alias("_others")
    kept = apply_quality_rules(documents.select(others, "text"), model).where("kept")
    return kept.select(*[c if c == "text" else F.col(f"_others.`{c}`") for c in documents.columns])
