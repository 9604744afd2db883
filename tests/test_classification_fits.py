"""Logistic models against NumPy Newton fits on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from fitloom.functions.keyed import keyed_split
from fitloom.operators.features import assemble
from fitloom.plans import passengers, sparse, visits
from tests import numeric


def _terms(df) -> dict[str, float]:
    return {r["term"]: r["value"] for r in df.collect()}


def _click_matrix(spark, root):
    rows = visits.clean_click_rows(spark, root, "country", "logged_at")
    data = rows.select("visit_id", "country", "logged_at", "label", *visits.CLICK_FEATURES).collect()
    x = np.array([[r[c] for c in visits.CLICK_FEATURES] for r in data])
    y = np.array([r["label"] for r in data])
    return data, x, y


def test_click_coefficients_match_newton(spark, root):
    _, x, y = _click_matrix(spark, root)
    beta, b0 = numeric.logistic_newton(x, y)
    got = _terms(visits.ad_click_coefficients(spark, root))
    for c, b in zip(visits.CLICK_FEATURES, beta):
        assert math.isclose(got[c], b, rel_tol=1e-5, abs_tol=1e-8), (c, got[c], b)
    assert math.isclose(got["intercept"], b0, rel_tol=1e-5)
    assert got["n_rows"] == len(y)


@pytest.mark.parametrize("solve_on", ["driver", "executors"])
def test_models_by_country_match_newton(spark, root, monkeypatch, solve_on):
    if solve_on == "executors":
        from fitloom.operators import classification

        monkeypatch.setattr(classification, "MAX_DRIVER_GROUPS", 0)
    data, x, y = _click_matrix(spark, root)
    country = np.array([r["country"].strip().lower() for r in data])
    got = {}
    for r in visits.ad_click_models_by_country(spark, root).collect():
        got.setdefault(r["country"], {})[r["term"]] = (r["value"], r["n_rows"])
    names, counts = np.unique(country, return_counts=True)
    expected = {n for n, k in zip(names, counts) if k >= visits.MIN_COUNTRY_VISITS}
    assert set(got) == expected
    for name in expected:
        mask = country == name
        beta, b0 = numeric.logistic_newton(x[mask], y[mask])
        for c, b in zip(visits.CLICK_FEATURES + ["intercept"], list(beta) + [b0]):
            value, n = got[name][c]
            assert n == int(mask.sum())
            assert math.isclose(value, b, rel_tol=1e-6, abs_tol=1e-9), (name, c, value, b)


def test_click_confusion_and_scores(spark, root):
    data, x, y = _click_matrix(spark, root)
    ids = np.array([r["visit_id"] for r in data])
    u = spark.createDataFrame([(int(i),) for i in ids], "visit_id long")
    train_ids, _ = keyed_split(u, "visit_id", "12345", 0.7)
    train = np.isin(ids, [r["visit_id"] for r in train_ids.collect()])
    beta, b0 = numeric.logistic_newton(x[train], y[train])
    p = 1 / (1 + np.exp(-(x[~train] @ beta + b0)))
    scores = {r["visit_id"]: r for r in visits.ad_click_scores(spark, root).collect()}
    assert set(scores) == set(ids[~train].tolist())
    for i, pi in zip(ids[~train], p):
        assert math.isclose(scores[i]["probability"], pi, rel_tol=1e-6)
    cells = {(r["label"], r["prediction"]): r["n"] for r in visits.ad_click_confusion(spark, root).collect()}
    assert len(cells) == 4 and sum(cells.values()) == int((~train).sum())
    pred = (p > 0.5).astype(float)
    for a in (0.0, 1.0):
        for b in (0.0, 1.0):
            assert cells[(a, b)] == int(((y[~train] == a) & (pred == b)).sum())


def test_batch_scoring_uses_cutoff(spark, root):
    data, x, y = _click_matrix(spark, root)
    from datetime import datetime

    cutoff = datetime.fromisoformat(visits.BATCH_CUTOFF)
    before = np.array([r["logged_at"] < cutoff for r in data])
    beta, b0 = numeric.logistic_newton(x[before], y[before])
    got = {r["visit_id"]: r["probability"] for r in visits.ad_click_batch_scoring(spark, root).collect()}
    later = [(r["visit_id"], xi) for r, xi, b in zip(data, x, before) if not b]
    assert len(got) == len(later)
    for vid, xi in later:
        assert math.isclose(got[vid], 1 / (1 + np.exp(-(xi @ beta + b0))), rel_tol=1e-6)


def test_survival_pipeline_matches_newton(spark, root):
    vectors = passengers.passenger_feature_vectors(spark, root)
    coeffs = passengers.passenger_survival_coefficients(spark, root).collect()
    train, _ = keyed_split(passengers.passenger_complete_rows(spark, root), "passenger_id", "12345", 0.7)
    train_ids = {r["passenger_id"] for r in train.select("passenger_id").collect()}
    rows = [r for r in vectors.collect() if r["passenger_id"] in train_ids]
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    # Dictionaries of the whole complete table and of training rows agree here.
    beta, b0 = numeric.logistic_newton(x, y)
    got = [r["value"] for r in coeffs]
    assert [r["term"] for r in coeffs][-1] == "intercept"
    assert len(got) == len(beta) + 1
    for a, b in zip(got, list(beta) + [b0]):
        assert math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-7)
    cells = passengers.passenger_survival_confusion(spark, root).collect()
    n_test = passengers.passenger_complete_rows(spark, root).count() - len(train_ids)
    assert sum(r["n"] for r in cells) == n_test


def test_sparse_classifier_optimality(spark, root):
    rows, width = sparse.source_vectors(spark, root, "binary")
    data = rows.select("line_id", "label", vector_to_array("features").alias("f")).collect()
    x = np.array([r["f"] for r in data])
    y = np.array([r["label"] for r in data])
    got = _terms(sparse.sparse_classification_elastic_net(spark, root))
    beta = np.array([got[f"x{i + 1}"] for i in range(width)])
    b0 = got["intercept"]
    lam, alpha = 0.3, 0.8
    s = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(x @ beta + b0)))
    assert abs(np.mean(p - y)) < 1e-4
    grad = x.T @ (p - y) / len(y) + lam * (1 - alpha) * s**2 * beta
    for j in range(width):
        if s[j] == 0:
            assert beta[j] == 0.0
            continue
        t = lam * alpha * s[j]
        if beta[j] == 0:
            assert abs(grad[j]) <= t * (1 + 1e-3) + 1e-6
        else:
            assert abs(grad[j] + t * np.sign(beta[j])) <= 1e-3 * t + 1e-6
    scores = sparse.sparse_classification_scores(spark, root).collect()
    assert len(scores) == len(y)
    expected = {r["line_id"]: q for r, q in zip(data, p)}
    for r in scores:
        assert math.isclose(r["probability"], expected[r["line_id"]], rel_tol=1e-6)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_category_index_ties_and_one_hot(spark):
    # Made-up categories: z three times, a and b twice, c once.
    rows = [(i, v) for i, v in enumerate("zzzaabbc")]
    df = spark.createDataFrame(rows, "id long, cat string")
    from fitloom.operators.features import category_dictionary, indexer, one_hot
    from pyspark.ml import Pipeline

    dictionary = {r["category"]: r["idx"] for r in category_dictionary(df, ["cat"]).collect()}
    assert dictionary == {"z": 0.0, "a": 1.0, "b": 2.0, "c": 3.0}
    model = Pipeline(stages=[indexer(["cat"], ["idx"]), one_hot(["idx"], ["vec"])]).fit(df)
    out = {r["cat"]: (r["idx"], r["v"]) for r in model.transform(df).select("cat", "idx", vector_to_array("vec").alias("v")).collect()}
    assert out["z"] == (0.0, [1.0, 0.0, 0.0])
    assert out["c"] == (3.0, [0.0, 0.0, 0.0])
    unseen = spark.createDataFrame([(99, "q")], "id long, cat string")
    try:
        model.transform(unseen).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_assembled_vector_order(spark, root):
    rows = passengers.passenger_feature_vectors(spark, root).collect()
    assert all(len(r["features"]) == 8 for r in rows)
    one_hot = {r["passenger_id"]: r for r in passengers.passenger_one_hot(spark, root).collect()}
    complete = {r["passenger_id"]: r for r in passengers.passenger_complete_rows(spark, root).collect()}
    for r in rows[:100]:
        c, h = complete[r["passenger_id"]], one_hot[r["passenger_id"]]
        expected = [float(c["pclass"])] + h["sex_vec"] + [c["age"], float(c["sibsp"]), float(c["parch"]), c["fare"]] + h["embarked_vec"]
        assert r["features"] == expected


@pytest.mark.parametrize("solve_on", ["driver", "executors"])
def test_grouped_fit_skips_small_groups(spark, monkeypatch, solve_on):
    from fitloom.operators import classification

    if solve_on == "executors":
        monkeypatch.setattr(classification, "MAX_DRIVER_GROUPS", 0)
    # Made-up rows: groups g1, g3 and g4 have enough rows (with different
    # coefficients and sizes), g2 does not.
    rng = np.random.default_rng(7)
    truth = {"g1": (0.5, 1.5, 400), "g2": (0.0, 1.0, 10), "g3": (-1.0, 0.4, 900), "g4": (2.0, -2.5, 150)}
    rows = []
    for g, (a0, a1, n) in truth.items():
        x = rng.normal(size=n)
        y = (rng.random(n) < 1 / (1 + np.exp(-(a0 + a1 * x)))).astype(float)
        rows += [(g, float(a), float(b)) for a, b in zip(x, y)]
    # Rows without a group belong to no model, however many there are.
    df = spark.createDataFrame(rows + [(None, 0.1 * i, float(i % 2)) for i in range(60)], "g string, x double, y double")
    from fitloom.operators.classification import fit_logistic_by_group

    out = fit_logistic_by_group(df, "g", ["x"], "y", min_rows=50).collect()
    assert {r["g"] for r in out} == {"g1", "g3", "g4"}
    for g in ("g1", "g3", "g4"):
        xs = np.array([r[1] for r in rows if r[0] == g])[:, None]
        ys = np.array([r[2] for r in rows if r[0] == g])
        beta, b0 = numeric.logistic_newton(xs, ys)
        got = {r["term"]: r for r in out if r["g"] == g}
        assert math.isclose(got["x"]["value"], beta[0], rel_tol=1e-8), g
        assert math.isclose(got["intercept"]["value"], b0, rel_tol=1e-8), g
        assert got["x"]["n_rows"] == len(ys)


@pytest.mark.parametrize("solve_on", ["driver", "executors"])
def test_groups_without_an_optimum_do_not_disturb_the_others(spark, monkeypatch, solve_on):
    from fitloom.operators import classification

    if solve_on == "executors":
        monkeypatch.setattr(classification, "MAX_DRIVER_GROUPS", 0)
    # Made-up rows: one sound group, one of a single class, one that the
    # feature separates and one whose feature never changes.
    rng = np.random.default_rng(3)
    x = rng.normal(size=300)
    y = (rng.random(300) < 1 / (1 + np.exp(0.3 - x))).astype(float)
    rows = [("sound", float(a), float(b)) for a, b in zip(x, y)]
    rows += [("one class", float(a), 1.0) for a in x[:80]]
    rows += [("separated", float(a), float(a > 0)) for a in x[:80]]
    rows += [("constant", 2.0, float(i % 4 == 0)) for i in range(80)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {}
    for r in classification.fit_logistic_by_group(df, "g", ["x"], "y").collect():
        got.setdefault(r["g"], {})[r["term"]] = r["value"]
    beta, b0 = numeric.logistic_newton(x[:, None], y)
    assert math.isclose(got["sound"]["x"], beta[0], rel_tol=1e-8) and math.isclose(got["sound"]["intercept"], b0, rel_tol=1e-8)
    assert got["one class"] == got["separated"] == {"x": None, "intercept": None}
    assert math.isclose(got["constant"]["intercept"] + 2 * got["constant"]["x"], math.log(20 / 60), rel_tol=1e-8)


def test_holdout_metrics_follow_confusion(spark, root):
    cells = {(r["label"], r["prediction"]): r["n"] for r in passengers.passenger_survival_confusion(spark, root).collect()}
    m = passengers.passenger_survival_holdout_metrics(spark, root).first()
    tp, fp, fn, tn = cells[(1.0, 1.0)], cells[(0.0, 1.0)], cells[(1.0, 0.0)], cells[(0.0, 0.0)]
    assert m["n_rows"] == tp + fp + fn + tn
    assert math.isclose(m["accuracy"], (tp + tn) / m["n_rows"])
    assert math.isclose(m["precision"], tp / (tp + fp))
    assert math.isclose(m["recall"], tp / (tp + fn))
    assert math.isclose(m["f1"], 2 * tp / (2 * tp + fp + fn))


def test_click_auc_by_country_matches_ranks(spark, root):
    import pandas as pd

    scored = visits.click_workflow(spark.read.parquet(f"{root}/ad_visits.parquet"), "country").scored
    frame = pd.DataFrame(scored.select("country", "label", "probability").collect(), columns=["country", "label", "probability"])
    frame["country"] = frame["country"].str.strip().str.lower()
    got = {r["country"]: r for r in visits.ad_click_roc_by_country(spark, root).collect()}
    assert set(got) == set(frame["country"])
    for country, part in frame.groupby("country"):
        r = got[country]
        n_pos = int((part["label"] == 1.0).sum())
        n_neg = len(part) - n_pos
        assert (r["n_visits"], r["n_clicks"]) == (len(part), n_pos)
        if n_pos == 0 or n_neg == 0:
            assert r["auc"] is None
            continue
        # Mann-Whitney: rank sum of positives with average ranks for ties.
        ranks = part["probability"].rank(method="average")
        want = (ranks[part["label"] == 1.0].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
        assert math.isclose(r["auc"], want, rel_tol=1e-9), country


def test_survival_auc_by_class_matches_ranks(spark, root):
    import pandas as pd

    scored = passengers.survival_workflow(spark.read.parquet(f"{root}/voyage_passengers.parquet"), "pclass").scored
    frame = pd.DataFrame(scored.select("pclass", "label", "probability").collect(), columns=["pclass", "label", "probability"])
    got = {r["pclass"]: r for r in passengers.passenger_survival_auc_by_class(spark, root).collect()}
    assert set(got) == set(frame["pclass"])
    for pclass, part in frame.groupby("pclass"):
        n_pos = int((part["label"] == 1.0).sum())
        n_neg = len(part) - n_pos
        r = got[pclass]
        assert (r["n_passengers"], r["n_survived"]) == (len(part), n_pos)
        ranks = part["probability"].rank(method="average")
        want = (ranks[part["label"] == 1.0].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
        assert math.isclose(r["auc"], want, rel_tol=1e-9), pclass


def test_click_calibration_matches_pandas(spark, root):
    import pandas as pd

    scored = visits.click_workflow(spark.read.parquet(f"{root}/ad_visits.parquet")).scored
    frame = pd.DataFrame(scored.select("label", "probability").collect(), columns=["label", "probability"])
    frame["bin"] = np.minimum(np.floor(frame["probability"] * 10), 9).astype(int)
    want = frame.groupby("bin").agg(n=("label", "size"), p=("probability", "mean"), r=("label", "mean"))
    got = {r["bin"]: r for r in visits.ad_click_calibration(spark, root).collect()}
    assert set(got) == set(want.index)
    assert sum(r["n_visits"] for r in got.values()) == len(frame)
    for b, row in want.iterrows():
        r = got[b]
        assert r["n_visits"] == row["n"] and math.isclose(r["lower"], b / 10) and math.isclose(r["upper"], (b + 1) / 10)
        assert math.isclose(r["mean_score"], row["p"], rel_tol=1e-9)
        assert math.isclose(r["click_rate"], row["r"], rel_tol=1e-9)


def test_calibration_edges(spark):
    from fitloom.operators.evaluation import calibration_table

    # Made-up scores at the bin edges, a score of exactly 1 and null rows.
    df = spark.createDataFrame(
        [(0.0, 0.0), (0.1, 1.0), (0.999, 1.0), (1.0, 1.0), (None, 1.0), (0.5, None)], "probability double, label double"
    )
    got = {r["bin"]: (r["n_rows"], r["positive_rate"]) for r in calibration_table(df).collect()}
    assert got == {0: (1, 0.0), 1: (1, 1.0), 9: (2, 1.0)}
