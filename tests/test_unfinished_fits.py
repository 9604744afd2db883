"""Fits without an optimum, or stopped too early, are never taken for finished ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fitloom.operators.classification import UnfinishedFit, fit_logistic
from fitloom.operators.features import assemble
from fitloom.plans.passengers import survival_workflow


@pytest.fixture(scope="module")
def points(spark):
    rows = [(float(i), float(i * i % 11), float(i > 50), float(i * i % 7 > 2)) for i in range(100)]
    return spark.createDataFrame(rows, "x double, z double, apart double, mixed double")


def test_separated_classes_have_no_fit(points):
    rows = assemble(points, ["x", "z"])
    with pytest.raises(UnfinishedFit):
        fit_logistic(rows, ["x", "z"], label_col="apart")
    with pytest.raises(UnfinishedFit):
        fit_logistic(rows.where("apart = 1"), ["x", "z"], label_col="apart")
    assert fit_logistic(rows, ["x", "z"], label_col="mixed").iterations < 10
    assert fit_logistic(rows, ["x", "z"], label_col="apart", reg_param=0.1).iterations < 500


def test_stopped_solver_has_no_fit(points):
    rows = assemble(points, ["x", "z"])
    with pytest.raises(UnfinishedFit):
        fit_logistic(rows, ["x", "z"], label_col="mixed", max_iter=1)


def test_survival_model_refuses_separated_passengers(spark):
    rows = [(i, i % 2, 1 + i % 3, "n", "female" if i % 2 else "male", 20.0 + i % 9, 0, i % 4, 7.0 + i % 5, "SCQ"[i % 3]) for i in range(300)]
    names = "passenger_id long, survived int, pclass int, name string, sex string, age double, sibsp int, parch int, fare double, embarked string"
    with pytest.raises(UnfinishedFit):
        survival_workflow(spark.createDataFrame(rows, names))
