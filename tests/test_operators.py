"""Operator edge cases on small made-up tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from fitloom.operators.evaluation import confusion_matrix, prediction_pairs, regression_metrics
from fitloom.operators.features import assemble, fit_principal_axes, fit_standard_scaler
from fitloom.operators.prepare import drop_missing, preview_by_key, random_split, table_profile, wide_to_long
from fitloom.operators.regression import fit_linear


def test_drop_missing_null_and_nan_only(spark):
    # Made-up rows: null, NaN, empty string and a complete row.
    df = spark.createDataFrame(
        [(1, None, 1.0), (2, "a", float("nan")), (3, "", 2.0), (4, "b", 3.0)], "id int, s string, x double"
    )
    assert sorted(r["id"] for r in drop_missing(df, ["s", "x"]).collect()) == [3, 4]


def test_profile_counts_nan_apart_from_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "")], "x double, s string")
    rows = {r["column_name"]: r for r in table_profile(df, "t").collect()}
    assert (rows["x"]["n_null"], rows["x"]["n_nan"], rows["x"]["n_rows"]) == (1, 1, 3)
    assert (rows["s"]["n_null"], rows["s"]["n_nan"], rows["s"]["data_type"]) == (1, 0, "string")


@pytest.mark.parametrize("head_rows", [100_000, 1])
def test_preview_with_a_hot_copied_key(spark, monkeypatch, head_rows):
    from fitloom.operators import prepare

    monkeypatch.setattr(prepare, "PREVIEW_HEAD_ROWS", head_rows)
    # Made-up table: the smallest key arrives 2,000 times, a few keys are null.
    rows = [(1, "hot")] * 2000 + [(k, f"v{k}") for k in range(2, 40)] + [(None, "none")] * 3
    df = spark.createDataFrame(rows, "k long, v string").repartition(7)
    got = prepare.preview_by_key(df, "k", 12).collect()
    assert [r["k"] for r in got] == [None] + list(range(1, 12))
    assert [r["preview_rank"] for r in got] == list(range(1, 13))
    assert got[1]["v"] == "hot"


def test_preview_keeps_one_copy(spark):
    # Made-up table where the smallest keys arrive three times each.
    rows = [(k, f"v{k}") for k in range(1, 30) for _ in range(3 if k < 10 else 1)]
    df = spark.createDataFrame(rows, "k long, v string").repartition(5)
    got = preview_by_key(df, "k", 12).collect()
    assert [r["k"] for r in got] == list(range(1, 13))
    assert [r["preview_rank"] for r in got] == list(range(1, 13))
    small = preview_by_key(spark.createDataFrame([(1, "a"), (1, "a")], "k long, v string"), "k", 20).collect()
    assert len(small) == 1


def test_wide_to_long_keeps_nulls_and_nan(spark):
    df = spark.createDataFrame([(1, None, float("nan"))], "id long, a double, b double")
    rows = {r["name"]: r["value"] for r in wide_to_long(df, ["id"], ["a", "b"]).collect()}
    assert rows["a"] is None and math.isnan(rows["b"])


def test_confusion_keeps_predicted_only_class(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    cells = {(r["label"], r["prediction"]): r["n"] for r in confusion_matrix(df).collect()}
    assert len(cells) == 9 and sum(cells.values()) == 4
    assert cells[(0.0, 2.0)] == 1 and cells[(2.0, 2.0)] == 0
    pairs = prediction_pairs(df).collect()
    assert pairs[0].asDict() == {"prediction": 0.0, "label": 0.0}


def test_exact_line(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(10)], "x double, label double")
    fit = fit_linear(assemble(df, ["x"]), ["x"])
    assert math.isclose(fit.coefficients[0], 2.0, rel_tol=1e-12)
    assert math.isclose(fit.intercept, 1.0, rel_tol=1e-12)
    scored = fit.model.transform(assemble(df, ["x"]))
    m = regression_metrics(scored).first()
    assert m["n_rows"] == 10 and m["rmse"] < 1e-9 and math.isclose(m["r2"], 1.0)


def test_scaler_constant_feature_is_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "a double, b double")
    vec = assemble(df, ["a", "b"], "raw")
    out = fit_standard_scaler(vec, "raw", "s").transform(vec).select(vector_to_array("s").alias("s")).collect()
    sd = np.std([1.0, 2.0, 4.0], ddof=1)
    want = [[1.0 / sd, 0.0], [2.0 / sd, 0.0], [4.0 / sd, 0.0]]
    for got_row, want_row in zip([r["s"] for r in out], want):
        assert np.allclose(got_row, want_row, rtol=1e-12) and got_row[1] == 0.0


def test_projection_is_uncentred(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) * [3.0, 1.0, 0.2] + [10.0, -5.0, 2.0]
    df = spark.createDataFrame([([float(v) for v in row],) for row in x], "v array<double>").withColumn(
        "vec", array_to_vector("v")
    )
    axes = fit_principal_axes(df, "vec", 2)
    got = df.select(*axes.projection("v")).collect()
    for row, r in zip(x, got):
        assert math.isclose(r["pc1"], float(row @ np.array(axes.axes[0])), rel_tol=1e-9)
    ortho = np.array(axes.axes) @ np.array(axes.axes).T
    assert np.allclose(ortho, np.eye(2), atol=1e-9)


def test_random_split_is_complete(spark):
    df = spark.range(1000)
    a, b = random_split(df, [0.7, 0.3], seed=12345)
    ids_a = {r[0] for r in a.collect()}
    ids_b = {r[0] for r in b.collect()}
    assert not ids_a & ids_b and len(ids_a | ids_b) == 1000


@pytest.mark.parametrize("bad", [None, float("nan")])
def test_assembler_rejects_missing(spark, bad):
    df = spark.createDataFrame([(1.0,), (bad,)], "x double")
    with pytest.raises(Exception):
        assemble(df, ["x"]).collect()
    assert F is not None


def _pairwise_auc(rows):
    """AUC by comparing every positive with every negative (ties count half)."""
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("rows_per_range", [1_000_000, 40, 3])
def test_auc_by_group_matches_pairwise(spark, rows_per_range):
    import random

    from fitloom.operators import evaluation

    # Made-up scores: a hot group with many tied scores, a small group, a group
    # with positives only, and rows with a null score or label.
    rnd = random.Random(7)
    rows = [("hot", round(rnd.random(), 2), float(rnd.random() < 0.4)) for _ in range(3000)]
    rows += [("small", s, y) for s, y in [(0.1, 0.0), (0.4, 1.0), (0.35, 0.0), (0.8, 1.0), (0.4, 0.0)]]
    rows += [("only_pos", 0.3, 1.0), ("only_pos", 0.6, 1.0)]
    rows += [("hot", None, 1.0), ("small", 0.5, None), (None, 0.2, 0.0), (None, 0.7, 1.0)]
    df = spark.createDataFrame(rows, "g string, probability double, label double").repartition(6)
    got = {r["g"]: r for r in evaluation.area_under_roc_by_group(df, "g", rows_per_range=rows_per_range).collect()}
    assert set(got) == {"hot", "small", "only_pos", None}
    for g in got:
        kept = [(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None]
        want = _pairwise_auc(kept)
        assert got[g]["n_rows"] == len(kept)
        assert got[g]["n_positive"] == sum(1 for _, y in kept if y == 1.0)
        if want is None:
            assert got[g]["auc"] is None
        else:
            assert math.isclose(got[g]["auc"], want, rel_tol=1e-12)
