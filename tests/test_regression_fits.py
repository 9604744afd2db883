"""Regression jobs against NumPy solutions on the stored tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fitloom.plans import listings, members, sparse
from tests import numeric


def _terms(df) -> dict[str, float]:
    return {r["term"]: r["value"] for r in df.collect()}


def test_spend_fit_matches_lstsq(spark, root, duck):
    cols = members.SPEND_FEATURES
    data = duck.sql(f"SELECT {', '.join(cols)}, yearly_amount_spent FROM shop_members").fetchnumpy()
    x = np.column_stack([data[c] for c in cols])
    y = data["yearly_amount_spent"]
    beta, b0 = numeric.ols(x, y)
    got = _terms(members.spend_regression_fit(spark, root))
    for c, b in zip(cols, beta):
        assert math.isclose(got[c], b, rel_tol=1e-8, abs_tol=1e-8)
    assert math.isclose(got["intercept"], b0, rel_tol=1e-8)
    resid = y - x @ beta - b0
    assert math.isclose(got["rmse"], float(np.sqrt(np.mean(resid**2))), rel_tol=1e-8)
    assert math.isclose(got["r2"], 1 - np.sum(resid**2) / np.sum((y - y.mean()) ** 2), rel_tol=1e-8)
    assert got["n_rows"] == len(y)


def test_spend_residuals_laws(spark, root):
    rows = members.spend_regression_residuals(spark, root).collect()
    fit = _terms(members.spend_regression_fit(spark, root))
    resid = np.array([r["residual"] for r in rows])
    assert abs(resid.sum()) < 1e-6 * len(rows)
    assert math.isclose(float(np.sqrt(np.mean(resid**2))), fit["rmse"], rel_tol=1e-9)


def _complete_listings(duck, cols):
    where = " AND ".join(f"{c} IS NOT NULL AND lower(CAST({c} AS VARCHAR)) <> 'nan'" for c in cols + ["price"])
    data = duck.sql(f"SELECT listing_id, {', '.join(cols)}, price FROM home_listings WHERE {where}").fetchnumpy()
    return data, np.column_stack([data[c] for c in cols]), data["price"]


def test_price_fit_and_variants(spark, root, duck):
    cols = listings.PRICE_FEATURES
    _, x, y = _complete_listings(duck, cols)
    beta, b0 = numeric.ols(x, y)
    got = _terms(listings.price_regression_fit(spark, root))
    for c, b in zip(cols, beta):
        assert math.isclose(got[c], b, rel_tol=1e-6, abs_tol=1e-6)
    assert got["n_rows"] == len(y)
    variants = {}
    for r in listings.price_regression_variants(spark, root).collect():
        variants.setdefault(r["variant"], {})[r["term"]] = r["value"]
    no_b, _ = numeric.ols(x, y, intercept=False)
    for c, b in zip(cols, no_b):
        assert math.isclose(variants["no_intercept"][c], b, rel_tol=1e-4, abs_tol=1e-6)
    assert variants["no_intercept"]["intercept"] == 0.0
    rb, rb0 = numeric.ridge(x, y, 0.1)
    for c, b in zip(cols, rb):
        assert math.isclose(variants["ridge"][c], b, rel_tol=1e-4, abs_tol=1e-6)
    assert math.isclose(variants["ridge"]["intercept"], rb0, rel_tol=1e-4)
    lasso = np.array([variants["lasso"][c] for c in cols])
    assert numeric.elastic_net_kkt(x, y, lasso, variants["lasso"]["intercept"], 0.1, 1.0) < 1e-3


def test_sparse_elastic_net_optimality(spark, root):
    rows, width = sparse.source_vectors(spark, root, "regression")
    from pyspark.ml.functions import vector_to_array

    data = rows.select("label", vector_to_array("features").alias("f")).collect()
    x = np.array([r["f"] for r in data])
    y = np.array([r["label"] for r in data])
    got = _terms(sparse.sparse_regression_elastic_net(spark, root))
    beta = np.array([got[f"x{i + 1}"] for i in range(width)])
    assert numeric.elastic_net_kkt(x, y, beta, got["intercept"], 0.3, 0.8) < 1e-3
    assert math.isclose(got["intercept"], y.mean() - x.mean(axis=0) @ beta, rel_tol=1e-6)
    assert got["n_rows"] == len(y)


def test_ridge_tuning_matches_closed_form(spark, root, duck):
    cols = listings.TUNING_FEATURES
    data, x, y = _complete_listings(duck, cols)
    ids = data["listing_id"]

    def u(salt):
        got = duck.sql(
            f"SELECT listing_id, ('0x' || substr(md5('{salt}:' || CAST(listing_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296e0 AS u FROM home_listings"
        ).fetchnumpy()
        lookup = dict(zip(got["listing_id"], got["u"]))
        return np.array([lookup[i] for i in ids])

    train = u("12345") < 0.7
    fit = train & (u("54321") < 0.8)
    val = train & ~fit
    expected = {}
    for lam in listings.RIDGE_GRID:
        b, b0 = numeric.ridge(x[fit], y[fit], lam)
        pred = x[val] @ b + b0
        expected[lam] = 1 - np.sum((y[val] - pred) ** 2) / np.sum((y[val] - y[val].mean()) ** 2)
    got = {r["reg_param"]: (r["r2"], r["is_best"]) for r in listings.listing_ridge_tuning(spark, root).collect()}
    for lam, r2 in expected.items():
        assert math.isclose(got[lam][0], r2, rel_tol=1e-6)
    best = max(expected, key=expected.get)
    assert got[best][1] and sum(v[1] for v in got.values()) == 1
    preds = listings.listing_tuned_predictions(spark, root).collect()
    assert len(preds) == int((~train).sum())
    b, b0 = numeric.ridge(x[train], y[train], best)
    lookup = dict(zip(ids, x @ b + b0))
    for r in preds:
        assert math.isclose(r["prediction"], lookup[r["listing_id"]], rel_tol=1e-6)


def test_holdout_metrics_match_numpy(spark, root):
    from fitloom.functions.keyed import keyed_split

    sets = {}
    table = spark.read.parquet(f"{root}/shop_members.parquet")
    for name, part in zip(("train", "test"), keyed_split(table, "member_id", members.SPLIT_SALT, 0.7)):
        data = np.array(part.select(*members.SPEND_FEATURES, members.SPEND_LABEL).collect(), float)
        sets[name] = data[:, :-1], data[:, -1]
    beta, b0 = numeric.ols(*sets["train"])
    rows = {r["split"]: r for r in members.spend_regression_holdout_metrics(spark, root).collect()}
    assert set(rows) == set(sets)
    for name, (x, y) in sets.items():
        errors = y - x @ beta - b0
        assert rows[name]["n_rows"] == len(y)
        assert math.isclose(rows[name]["rmse"], np.sqrt(np.mean(errors**2)), rel_tol=1e-6)
        assert math.isclose(rows[name]["r2"], 1 - np.mean(errors**2) / y.var(), rel_tol=1e-6)


def test_sparse_tuning_marks_lowest_rmse(spark, root):
    rows = sparse.sparse_elastic_net_tuning(spark, root).collect()
    assert len(rows) == 12
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["rmse"] == min(r["rmse"] for r in rows)

    from pyspark.ml.functions import vector_to_array

    from fitloom.functions.keyed import keyed_split

    lines, width = sparse.source_vectors(spark, root, "regression")
    train, _ = keyed_split(lines, "line_id", sparse.OUTER_SALT, 0.9)
    fit_rows, validation = keyed_split(train, "line_id", sparse.INNER_SALT, 0.8)
    data = validation.select("label", vector_to_array("features").alias("f")).collect()
    x, y = np.array([r["f"] for r in data]), np.array([r["label"] for r in data])
    for r in rows:
        params = {k: r[k] for k in ("reg_param", "fit_intercept", "elastic_net_param")}
        fit = sparse.fit_linear(fit_rows, [str(i) for i in range(width)], **params)
        errors = y - x @ np.array(fit.coefficients) - fit.intercept
        assert math.isclose(r["rmse"], np.sqrt(np.mean(errors**2)), rel_tol=1e-6)


def test_objective_history_is_monotone(spark, root):
    rows = sparse.regression_objective_history(spark, root).collect()
    enet = [r["objective"] for r in sorted(rows, key=lambda r: r["iteration"]) if r["fit"] == "sparse_regression_elastic_net"]
    assert len(enet) >= 2
    assert all(b <= a + 1e-12 for a, b in zip(enet, enet[1:]))


@pytest.mark.parametrize("lam,alpha", [(0.1, 0.5), (0.01, 1.0), (0.1, 0.0)])
def test_no_intercept_candidates_are_optimal(spark, root, lam, alpha):
    from pyspark.ml.functions import vector_to_array

    rows, width = sparse.source_vectors(spark, root, "regression")
    data = rows.select("label", vector_to_array("features").alias("f")).collect()
    x = np.array([r["f"] for r in data])
    y = np.array([r["label"] for r in data])
    fit = sparse.fit_linear(rows, [str(i) for i in range(width)], reg_param=lam, elastic_net_param=alpha, fit_intercept=False)
    assert fit.intercept == 0.0
    beta = np.array(fit.coefficients)
    if alpha > 0:
        assert numeric.elastic_net_kkt(x, y, beta, 0.0, lam, alpha, fit_intercept=False) < 1e-3
    else:
        sd = (x - x.mean(axis=0)).std(axis=0)
        sd_y = (y - y.mean()).std()
        a = x.T @ x / len(y) + (lam / sd_y) * np.diag(sd**2)
        want = np.linalg.solve(a, x.T @ y / len(y))
        assert np.allclose(beta, want, rtol=1e-6, atol=1e-9)


def test_price_coefficient_intervals_match_numpy(spark, root, duck):
    cols = listings.PRICE_FEATURES
    _, x, y = _complete_listings(duck, cols)
    a = np.column_stack([x, np.ones(len(y))])
    sol = np.linalg.lstsq(a, y, rcond=None)[0]
    resid = y - a @ sol
    dof = len(y) - a.shape[1]
    se = np.sqrt(np.diag(np.linalg.inv(a.T @ a)) * (resid @ resid) / dof)
    got = {r["term"]: r for r in listings.listing_price_coefficient_intervals(spark, root).collect()}
    assert set(got) == set(cols) | {"intercept"}
    for term, b, s in zip(cols + ["intercept"], sol, se):
        r = got[term]
        assert math.isclose(r["value"], b, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r["std_error"], s, rel_tol=1e-6)
        assert math.isclose(r["t_value"], b / s, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r["p_value"], numeric.student_t_two_sided(b / s, dof), rel_tol=1e-6, abs_tol=1e-12)


def test_student_t_helper_known_values():
    # Two-sided tail probabilities of Student's t from standard tables.
    assert math.isclose(numeric.student_t_two_sided(2.228, 10), 0.05, abs_tol=1e-4)
    assert math.isclose(numeric.student_t_two_sided(1.96, 1e9), 0.05, abs_tol=1e-4)
    assert math.isclose(numeric.student_t_two_sided(0.0, 5), 1.0, abs_tol=1e-12)


def test_spend_coefficient_intervals_match_numpy(spark, root, duck):
    cols = members.SPEND_FEATURES
    data = duck.sql(f"SELECT {', '.join(cols)}, yearly_amount_spent FROM shop_members").fetchnumpy()
    a = np.column_stack([data[c] for c in cols] + [np.ones(len(data["yearly_amount_spent"]))])
    y = data["yearly_amount_spent"]
    sol = np.linalg.lstsq(a, y, rcond=None)[0]
    resid = y - a @ sol
    dof = len(y) - a.shape[1]
    se = np.sqrt(np.diag(np.linalg.inv(a.T @ a)) * (resid @ resid) / dof)
    got = {r["term"]: r for r in members.spend_regression_coefficient_intervals(spark, root).collect()}
    assert set(got) == set(cols) | {"intercept"}
    for term, b, s in zip(cols + ["intercept"], sol, se):
        assert math.isclose(got[term]["std_error"], s, rel_tol=1e-6)
        assert math.isclose(got[term]["t_value"], b / s, rel_tol=1e-6)
        assert math.isclose(got[term]["p_value"], numeric.student_t_two_sided(b / s, dof), rel_tol=1e-6, abs_tol=1e-12)
