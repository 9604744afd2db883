"""Values with a trailing line end are not valid numbers, lines or times."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fitloom.functions.timeparse import hour_of_day
from fitloom.operators.evaluation import regression_metrics
from fitloom.sources.csv_lines import parse_spend_files
from fitloom.sources.libsvm import parse_libsvm_lines


@pytest.mark.parametrize("end, hour", [("", 7), ("\n", None), ("\r", None), ("\r\r", None)])
def test_time_must_end_the_text(spark, end, hour):
    df = spark.createDataFrame([("2026-03-01 07:08:09" + end,)], "t string")
    assert df.select(hour_of_day("t")).first()[0] == hour


def test_spend_line_loses_one_carriage_return_only(spark):
    # Made-up uploads: a valid line, then the same one with further line ends.
    header = "Channel,Region,Fresh,Milk,Grocery,Frozen,Detergents_Paper,Delicassen\r"
    line = "1,2,3,4,5,6,7,8"
    ends = ["\r", "", "\r\r", "\n"]
    rows = [(0, "a/wholesale.csv", 1, header)] + [(i + 1, "a/wholesale.csv", i + 2, line + end) for i, end in enumerate(ends)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, text string")
    parsed = parse_spend_files(lines, [c.lower() for c in header.strip().split(",")])
    assert (parsed.rows.count(), parsed.quarantine.count()) == (2, 2)


def test_sparse_line_must_end_after_its_last_value(spark):
    rows = [(i, "points", "1 1:2" + end) for i, end in enumerate(["", "\t ", "\n", " \r"])]
    good, bad = parse_libsvm_lines(spark.createDataFrame(rows, "line_id long, source string, line string"))
    assert {r["line_id"] for r in good.collect()} == {0, 1}
    assert {r["line_id"] for r in bad.collect()} == {2, 3}


def test_constant_label_keeps_its_error(spark):
    df = spark.range(4).select(F.lit(2.0).alias("label"), F.lit(3.0).alias("prediction"))
    row = regression_metrics(df).first()
    assert (row["n_rows"], row["rmse"], row["r2"]) == (4, 1.0, None)
