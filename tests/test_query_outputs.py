"""Registered jobs whose output is checked against an independent computation.

Each job here is compared with NumPy, pandas or a plain-Python version of its
rule, or with a law that ties it to another job's output.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array

from fitloom.functions.keyed import keyed_split
from fitloom.plans import listings, passengers, scans, sparse, streams, visits
from tests import numeric
from tests.test_sources import scan_plain_python


def _terms(df) -> dict[str, float]:
    return {r["term"]: r["value"] for r in df.collect()}


def _complete_listings(root, cols):
    frame = pd.read_parquet(f"{root}/home_listings.parquet")
    return frame.dropna(subset=cols + ["price"]).reset_index(drop=True)


def test_survival_scores_match_newton(spark, root):
    complete = passengers.passenger_complete_rows(spark, root)
    train, test = keyed_split(complete, "passenger_id", "12345", 0.7)
    train_ids = {r["passenger_id"] for r in train.select("passenger_id").collect()}
    vectors = {r["passenger_id"]: r for r in passengers.passenger_feature_vectors(spark, root).collect()}
    fit_rows = [vectors[i] for i in sorted(train_ids)]
    beta, b0 = numeric.logistic_newton(np.array([r["features"] for r in fit_rows]), np.array([r["label"] for r in fit_rows]))
    got = passengers.passenger_survival_scores(spark, root).collect()
    test_ids = {r["passenger_id"] for r in test.select("passenger_id").collect()}
    assert {r["passenger_id"] for r in got} == test_ids and len(got) == len(test_ids)
    for r in got:
        v = vectors[r["passenger_id"]]
        p = 1 / (1 + math.exp(-(np.dot(v["features"], beta) + b0)))
        assert r["label"] == v["label"]
        assert math.isclose(r["probability"], p, rel_tol=1e-5, abs_tol=1e-9)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_price_predictions_match_lstsq(spark, root):
    cols = listings.PRICE_FEATURES
    frame = _complete_listings(root, cols)
    x = frame[cols].to_numpy()
    beta, b0 = numeric.ols(x, frame["price"].to_numpy())
    want = dict(zip(frame["listing_id"], x @ beta + b0))
    prices = dict(zip(frame["listing_id"], frame["price"]))
    got = listings.price_regression_predictions(spark, root).collect()
    assert len(got) == len(frame)
    for r in got:
        assert math.isclose(r["prediction"], want[r["listing_id"]], rel_tol=1e-8)
        assert r["price"] == prices[r["listing_id"]]
        assert math.isclose(r["residual"], r["price"] - r["prediction"], rel_tol=1e-12, abs_tol=1e-9)


def test_price_batch_scoring_scores_every_listing(spark, root):
    cols = listings.PRICE_FEATURES
    fit = _terms(listings.price_regression_fit(spark, root))
    frame = pd.read_parquet(f"{root}/home_listings.parquet")
    got = {r["listing_id"]: r["prediction"] for r in listings.price_regression_batch_scoring(spark, root).collect()}
    assert len(got) == len(frame)
    for _, row in frame.iterrows():
        values = [row[c] for c in cols]
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            assert got[row["listing_id"]] is None
        else:
            want = fit["intercept"] + sum(fit[c] * v for c, v in zip(cols, values))
            assert math.isclose(got[row["listing_id"]], want, rel_tol=1e-9)


def test_listing_holdout_metrics_follow_predictions(spark, root):
    preds = listings.listing_tuned_predictions(spark, root).collect()
    y = np.array([r["price"] for r in preds])
    p = np.array([r["prediction"] for r in preds])
    m = listings.listing_holdout_metrics(spark, root).first()
    sse = float(np.sum((y - p) ** 2))
    assert m["n_rows"] == len(preds)
    assert math.isclose(m["rmse"], math.sqrt(sse / len(y)), rel_tol=1e-9)
    assert math.isclose(m["r2"], 1 - sse / float(np.sum((y - y.mean()) ** 2)), rel_tol=1e-9)


def test_sparse_residuals_follow_coefficients(spark, root):
    rows, width = sparse.source_vectors(spark, root, "regression")
    fit = _terms(sparse.sparse_regression_elastic_net(spark, root))
    features = {r["line_id"]: (r["label"], r["f"]) for r in rows.select("line_id", "label", vector_to_array("features").alias("f")).collect()}
    got = sparse.sparse_regression_residuals(spark, root).collect()
    assert len(got) == len(features) == fit["n_rows"]
    beta = np.array([fit[f"x{i + 1}"] for i in range(width)])
    for r in got:
        label, f = features[r["line_id"]]
        want = fit["intercept"] + float(np.dot(f, beta))
        assert r["label"] == label
        assert math.isclose(r["prediction"], want, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["residual"], label - r["prediction"], rel_tol=1e-12, abs_tol=1e-12)


def test_sparse_tuned_predictions_are_the_winner_refit(spark, root):
    rows, width = sparse.source_vectors(spark, root, "regression")
    train, test = keyed_split(rows, "line_id", sparse.OUTER_SALT, 0.9)
    winner = next(r for r in sparse.sparse_elastic_net_tuning(spark, root).collect() if r["is_best"])
    fit = sparse.fit_linear(
        train,
        [f"x{i + 1}" for i in range(width)],
        reg_param=winner["reg_param"],
        elastic_net_param=winner["elastic_net_param"],
        fit_intercept=winner["fit_intercept"],
    )
    data = train.select("label", vector_to_array("features").alias("f")).collect()
    x = np.array([r["f"] for r in data])
    y = np.array([r["label"] for r in data])
    beta = np.array(fit.coefficients)
    kkt = numeric.elastic_net_kkt(x, y, beta, fit.intercept, winner["reg_param"], winner["elastic_net_param"], winner["fit_intercept"])
    assert kkt < 1e-3
    test_rows = {r["line_id"]: (r["label"], r["f"]) for r in test.select("line_id", "label", vector_to_array("features").alias("f")).collect()}
    got = sparse.sparse_tuned_predictions(spark, root).collect()
    assert {r["line_id"] for r in got} == set(test_rows) and len(got) == len(test_rows)
    for r in got:
        label, f = test_rows[r["line_id"]]
        assert r["label"] == label
        assert math.isclose(r["prediction"], fit.intercept + float(np.dot(f, beta)), rel_tol=1e-9, abs_tol=1e-9)


def test_scan_ingest_matches_plain_python(spark, root):
    lines = pd.read_parquet(f"{root}/csv_lines.parquet")
    lines = lines[lines["file_name"].str.endswith("scan_data") & (lines["line_no"] > 1)]
    want = {}
    for _, r in lines.iterrows():
        if r["text"].rstrip("\r") == "":
            continue
        values = scan_plain_python(r["text"], len(scans.SCAN_COLUMNS))
        if values is not None:
            want[(r["file_name"], r["line_no"])] = values
    got = scans.csv_ingest_scan_files(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        assert [r["row_index"]] + [r[c] for c in scans.SCAN_COLUMNS] == want[(r["file_name"], r["line_no"])]


def test_click_holdout_metrics_follow_confusion(spark, root):
    cells = {(r["label"], r["prediction"]): r["n"] for r in visits.ad_click_confusion(spark, root).collect()}
    m = visits.ad_click_holdout_metrics(spark, root).first()
    tp, fp, fn, tn = cells[(1.0, 1.0)], cells[(0.0, 1.0)], cells[(1.0, 0.0)], cells[(0.0, 0.0)]
    assert m["n_rows"] == tp + fp + fn + tn
    assert math.isclose(m["accuracy"], (tp + tn) / m["n_rows"])
    assert math.isclose(m["precision"], tp / (tp + fp))
    assert math.isclose(m["recall"], tp / (tp + fn))
    assert math.isclose(m["f1"], 2 * tp / (2 * tp + fp + fn))


def test_stream_scoring_job_scores_each_visit_once(spark, root):
    got = streams.ad_click_stream_scoring(spark, root).collect()
    raw = pd.read_parquet(f"{root}/ad_visits.parquet", columns=["visit_id"])
    assert len(got) == raw["visit_id"].nunique() == len({r["visit_id"] for r in got})
    fit = visits.click_model(spark, root)
    clean = visits.clean_click_rows(spark, root, "country", "logged_at")
    want = {r["visit_id"]: r["p"] for r in clean.select("visit_id", fit.probability_columns(visits.CLICK_FEATURES).alias("p")).collect()}
    for r in got:
        if r["visit_id"] in want:
            assert math.isclose(r["probability"], want[r["visit_id"]], rel_tol=1e-12)
            assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
        else:
            assert r["probability"] is None and r["prediction"] is None
