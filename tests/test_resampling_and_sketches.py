"""Bootstrap ranges of linear fits, and percentiles merged from daily sketches."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitloom.operators import resampling
from fitloom.operators.sketches import merged_percentiles, sketch_columns
from fitloom.plans import listings, visits
from tests.helpers import to_pandas


def test_resampled_fits_equal_weighted_least_squares(spark):
    draw = np.random.default_rng(2)
    x = draw.normal([5, -300], [1, 40], (500, 2))
    y = 3 * x[:, 0] - 0.5 * x[:, 1] + draw.normal(size=500) * np.abs(x[:, 0])
    rows = spark.createDataFrame([(i, *map(float, v), 7.0, float(t)) for i, (v, t) in enumerate(zip(x, y))], "id long, a double, b double, same double, y double")
    found = to_pandas(resampling.bootstrap_coefficients(rows.repartition(5), "id", ["a", "b", "same"], "y", resamples=40)).set_index("term")
    keys = np.array([r[0] for r in rows.orderBy("id").select(F.xxhash64(F.lit(resampling.SEED), "id")).collect()])
    copies = resampling.row_copies(keys, 40)
    design = np.column_stack([x, np.ones(500)])
    fits = np.array([np.linalg.lstsq(design * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=None)[0] for w in copies.T])
    plain = np.linalg.lstsq(design, y, rcond=None)[0]
    for i, term in enumerate(["a", "b", "intercept"]):
        wanted = [plain[i], fits[:, i].std(ddof=1), *np.quantile(fits[:, i], [0.025, 0.975])]
        assert found.loc[term].tolist() == pytest.approx(wanted, rel=1e-7)
    assert found.loc["same"].tolist() == [0, 0, 0, 0]


def test_draws_follow_the_poisson_law():
    copies = resampling.row_copies(np.arange(-5000, 5000), 100)
    shares = np.bincount(copies.ravel(), minlength=4)[:4] / copies.size
    assert shares == pytest.approx([0.3679, 0.3679, 0.1839, 0.0613], abs=0.003)
    assert abs(np.corrcoef(copies.T)[np.triu_indices(100, 1)]).max() < 0.06


def test_resampling_odd_tables(spark):
    empty = spark.createDataFrame([], "id long, a double, y double")
    assert {tuple(r)[1:] for r in resampling.bootstrap_coefficients(empty, "id", ["a"], "y").collect()} == {(None,) * 4}
    level = spark.createDataFrame([(i, float(i), 4.0) for i in range(30)], "id long, a double, y double")
    slope, intercept = resampling.bootstrap_coefficients(level, "id", ["a"], "y").collect()
    assert tuple(slope)[1:] == (0, 0, 0, 0) and tuple(intercept)[1:] == (4, 0, 4, 4)


def test_price_ranges_agree_with_standard_errors(spark, root):
    resampled = to_pandas(listings.price_fit_bootstrap(spark, root)).set_index("term")
    theory = to_pandas(listings.listing_price_coefficient_intervals(spark, root)).set_index("term")
    assert resampled["value"].to_dict() == pytest.approx(theory["value"].to_dict(), rel=1e-6)
    assert resampled["std_error"].to_dict() == pytest.approx(theory["std_error"].to_dict(), rel=0.3)
    assert ((resampled["low"] < resampled["value"]) & (resampled["value"] < resampled["high"])).all()


def test_merged_sketches_keep_ranks(spark, root):
    found = to_pandas(visits.visit_measure_percentiles(spark, root))
    rows = pd.read_parquet(f"{root}/ad_visits.parquet").drop_duplicates("visit_id")
    month = rows["logged_at"].dt.strftime("%Y-%m")
    assert len(found) == month.nunique() * 4 * 5
    for r in found.itertuples():
        values = rows.loc[month == r.month, r.feature].dropna().to_numpy()
        assert r.n_rows == len(values)
        assert (values < r.value).mean() - 0.005 <= r.level <= (values <= r.value).mean() + 0.005


def test_sketches_leave_out_missing_values(spark):
    rows = spark.createDataFrame([("a", 1.0, None), ("a", float("nan"), None), ("a", None, None), (None, 5.0, 2)], "day string, x double, y int")
    daily = sketch_columns(rows, ["day"], ["x", "y"])
    assert {(r["day"], r["feature"], r["n_rows"]) for r in daily.collect()} == {("a", "x", 1), (None, "x", 1), (None, "y", 1)}
    assert {tuple(r) for r in merged_percentiles(daily, F.lit("all"), [1.0]).collect()} == {("all", "x", 2, 1.0, 5.0), ("all", "y", 1, 1.0, 2.0)}
