"""Property tests: generated inputs against brute-force versions of the rules.

Every example packs many generated rows into one Spark job, so a few dozen
examples cover thousands of rows.
"""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitloom.functions.arrays import dense_from_sparse
from fitloom.operators.evaluation import area_under_roc_by_group
from fitloom.sources.libsvm import parse_libsvm_lines
from tests.test_operators import _pairwise_auc
from tests.test_sources import libsvm_plain_python

SETTINGS = settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

# Made-up scored rows: a few groups, scores on a coarse grid so ties are common.
scored_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.one_of(st.none(), st.integers(0, 20).map(lambda i: i / 20)),
        st.one_of(st.none(), st.sampled_from([0.0, 1.0])),
    ),
    min_size=1,
    max_size=300,
)


@SETTINGS
@given(rows=scored_rows, rows_per_range=st.integers(1, 40))
def test_auc_equals_pairwise_count(spark, rows, rows_per_range):
    df = spark.createDataFrame(rows, "g string, probability double, label double").repartition(3)
    got = {r["g"]: r for r in area_under_roc_by_group(df, "g", rows_per_range=rows_per_range).collect()}
    groups = {g for g, s, y in rows if s is not None and y is not None}
    assert set(got) == groups
    for g in groups:
        kept = [(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None]
        want = _pairwise_auc(kept)
        assert got[g]["n_rows"] == len(kept)
        if want is None:
            assert got[g]["auc"] is None
        else:
            assert math.isclose(got[g]["auc"], want, rel_tol=1e-12, abs_tol=1e-15)


# Made-up LIBSVM tokens, valid and broken, joined into lines.
decimals = st.one_of(
    st.integers(-999, 999).map(str),
    st.floats(-1e3, 1e3, allow_nan=False).map(lambda v: f"{v:.4g}"),
    st.sampled_from(["1.", ".5", "-0.25", "2e3", "+7", "1E-2"]),
)
broken = st.sampled_from(["n/a", "", "1..2", "e5", "--1", "0x10", "NaN"])
entries = st.tuples(st.integers(0, 40), st.one_of(decimals, broken)).map(lambda t: f"{t[0]}:{t[1]}")
lines = st.builds(
    lambda label, parts, sep, pad: pad + label + "".join(sep + p for p in parts) + pad,
    st.one_of(decimals, broken, st.just("#")),
    st.lists(entries, max_size=6),
    st.sampled_from([" ", "  ", "\t"]),
    st.sampled_from(["", " ", "\t", " \t"]),
)


@SETTINGS
@given(texts=st.lists(lines, min_size=1, max_size=120))
def test_libsvm_lines_follow_plain_rules(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string").withColumn("source", F.lit("s"))
    parsed, quarantine = parse_libsvm_lines(df)
    good = {r["line_id"]: (r["label"], list(r["indices"]), list(r["vals"])) for r in parsed.collect()}
    bad = {r["line_id"] for r in quarantine.collect()}
    assert not (set(good) & bad) and len(good) + len(bad) == len(texts)
    for i, text in enumerate(texts):
        want = libsvm_plain_python(text)
        if want is None:
            assert i in bad, text
        else:
            assert good.get(i) == (want[0], want[1], want[2]), text


sparse_rows = st.integers(1, 12).flatmap(
    lambda size: st.tuples(
        st.just(size),
        st.lists(st.integers(0, size - 1), unique=True, max_size=size).map(sorted),
    )
)


@SETTINGS
@given(rows=st.lists(sparse_rows, min_size=1, max_size=60), seed=st.integers(0, 1000))
def test_dense_from_sparse_equals_numpy(spark, rows, seed):
    rng = np.random.default_rng(seed)
    data = [(i, size, idx, [float(v) for v in rng.normal(size=len(idx))]) for i, (size, idx) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, size int, indices array<int>, vals array<double>")
    got = {r["id"]: r["dense"] for r in df.select("id", dense_from_sparse("indices", "vals", F.col("size")).alias("dense")).collect()}
    for i, size, idx, vals in data:
        want = np.zeros(size)
        want[idx] = vals
        assert got[i] == want.tolist()
