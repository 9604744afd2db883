"""Jobs that judge fitted models and their inputs, compared with NumPy versions of their rules."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from fitloom.operators.stats import distribution_shift
from fitloom.plans import listings, passengers, scans
from tests import numeric


def test_price_influence_matches_the_hat_matrix(spark, root):
    cols = listings.PRICE_FEATURES
    frame = pd.read_parquet(f"{root}/home_listings.parquet").dropna(subset=[*cols, "price"])
    x = np.column_stack([(frame[cols] - frame[cols].mean()) / frame[cols].std(), np.ones(len(frame))])
    y = frame["price"].to_numpy()
    h = np.einsum("ij,jk,ik->i", x, np.linalg.inv(x.T @ x), x)
    residual = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    standard = residual / np.sqrt(residual @ residual / (len(y) - 6) * (1 - h))
    want = dict(zip(frame["listing_id"], zip(h, standard, standard**2 * h / ((1 - h) * 6))))
    got = listings.price_regression_influence(spark, root).collect()
    assert len(got) == len(frame)
    for r in got:
        assert np.allclose([r["leverage"], r["std_residual"], r["cooks_distance"]], want[r["listing_id"]], rtol=1e-6, atol=1e-12)


def test_scan_reconstruction_matches_svd(spark, root):
    frame = pd.read_parquet(f"{root}/tumour_scans.parquet")
    scaled = (frame[scans.SCAN_COLUMNS] / frame[scans.SCAN_COLUMNS].std()).to_numpy()
    centred = scaled - scaled.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:4]
    residual = dict(zip(frame["scan_id"], centred - centred @ axes.T @ axes))
    for r in scans.scan_reconstruction_error(spark, root).collect():
        own = residual[r["scan_id"]]
        top = int(np.argmax(np.abs(own)))
        assert math.isclose(r["error"], own @ own, rel_tol=1e-6)
        assert r["top_feature"] == scans.SCAN_COLUMNS[top] and math.isclose(r["top_residual"], own[top], rel_tol=1e-6)


def test_exported_passengers_are_read_back_exactly(spark, root):
    want = [(r["label"], [(i, v) for i, v in enumerate(r["features"]) if v]) for r in passengers.passenger_feature_vectors(spark, root).collect()]
    got = [(r["label"], list(zip(r["indices"], r["vals"]))) for r in passengers.passenger_libsvm_export(spark, root).collect()]
    assert sorted(got) == sorted(want)


def _survival_matrix(frame: pd.DataFrame) -> np.ndarray:
    ports = frame["embarked"].value_counts().index[:2]
    columns = [frame["pclass"], frame["sex"] == "male", frame["age"], frame["sibsp"], frame["parch"], frame["fare"]]
    return np.column_stack([*columns, *[frame["embarked"] == p for p in ports]]).astype(float)


def test_imputed_scores_match_newton(spark, root):
    got = passengers.passenger_survival_imputed_scores(spark, root).toPandas()
    frame = pd.read_parquet(f"{root}/voyage_passengers.parquet").merge(got, on="passenger_id")
    train = frame["split"] == "train"
    gaps = frame[["age", "fare", "sex", "embarked"]].isna().sum(axis=1)
    assert len(frame) == len(got) and (gaps == frame["n_filled"]).all() and gaps.any()
    for c in ("age", "fare"):
        frame[c] = frame[c].fillna(frame.loc[train, c].mean())
    for c in ("sex", "embarked"):
        frame[c] = frame[c].fillna(frame.loc[train, c].mode()[0])
    x = _survival_matrix(frame)
    beta, b0 = numeric.logistic_newton(x[train], frame.loc[train, "survived"].to_numpy(float))
    assert np.allclose(frame["probability"], 1 / (1 + np.exp(-(x @ beta + b0))), rtol=1e-5)


def test_cross_validation_marks_the_lowest_loss_and_refits(spark, root, monkeypatch):
    monkeypatch.setattr(passengers, "PENALTY_GRID", [{"reg_param": p, "elastic_net_param": 0.0} for p in (10.0, 1e-9)])
    found = passengers.survival_cross_validation(spark, root)
    heavy, free = found.candidates
    assert free.is_best and not heavy.is_best and free.metric < heavy.metric
    complete = passengers.passenger_complete_rows(spark, root)
    frame = complete.withColumn("fold", passengers.F.floor(3 * passengers.unit_hash("54321", "passenger_id"))).toPandas()
    x, y = _survival_matrix(frame), frame["label"].to_numpy()
    losses = []
    for fold in range(3):  # practically without a penalty, so Newton finds the same optimum
        own = frame["fold"] == fold
        beta, b0 = numeric.logistic_newton(x[~own], y[~own])
        losses.append(np.logaddexp(0, -(2 * y[own] - 1) * (x[own] @ beta + b0)).mean())
    assert math.isclose(free.metric, np.mean(losses), rel_tol=1e-4)
    assert found.best_model.transform(complete).count() == len(frame)


def test_distribution_shift_counts_ties_together(spark):
    draw = np.random.default_rng(5)
    frame = pd.DataFrame({"part": np.repeat([1, 2, 3], 400), "a": draw.integers(0, 30, 1200) * 1.0, "b": draw.normal(size=1200), "c": 1.0})
    frame.loc[frame["part"] == 3, "b"] += 5
    rows = spark.createDataFrame(frame)
    got = distribution_shift(rows, "part", ["a", "b", "c"]).collect()
    assert len(got) == 6
    first = frame[frame["part"] == 1]
    for r in got:
        c, own = r["feature"], frame[frame["part"] == r["part"]]
        at = np.unique(frame[c])
        share = [np.searchsorted(np.sort(f[c]), at, "right") / len(f) for f in (first, own)]
        assert math.isclose(r["ks"], np.abs(share[0] - share[1]).max(), abs_tol=1e-12)
        assert math.isclose(r["mean_value"], own[c].mean(), abs_tol=1e-9) and math.isclose(r["baseline_mean"], first[c].mean(), abs_tol=1e-9)
    assert distribution_shift(rows.where("part = 1"), "part", ["a"]).count() == 0
