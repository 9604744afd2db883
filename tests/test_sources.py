"""Parsers and column functions against plain-Python versions of the rules."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.functions.arrays import dense_from_sparse
from fitloom.functions.keyed import keyed_split, unit_hash
from fitloom.functions.timeparse import hour_of_day, parse_strict_timestamp
from fitloom.plans import scans, sparse
from fitloom.sources import csv_lines
from fitloom.sources.csv_lines import parse_scan_files, read_csv_files
from fitloom.sources.libsvm import parse_libsvm_lines, read_libsvm_files

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def libsvm_plain_python(line):
    """The validity rule written out directly: (label, indices, vals) or None."""
    t = line.strip(" \t")
    if not t or t.startswith("#"):
        return None
    tokens = re.split(" +", t)
    if not DECIMAL.fullmatch(tokens[0]):
        return None
    idx, vals, prev = [], [], 0
    for tok in tokens[1:]:
        m = re.fullmatch(r"([0-9]+):(.*)", tok)
        if not m or not DECIMAL.fullmatch(m.group(2)):
            return None
        i = int(m.group(1))
        if i < 1 or i <= prev:
            return None
        prev = i
        idx.append(i - 1)
        vals.append(float(m.group(2)))
    return float(tokens[0]), idx, vals


def test_libsvm_parse_matches_plain_python(spark, root):
    lines = spark.read.parquet(f"{root}/libsvm_lines.parquet")
    parsed, quarantine = parse_libsvm_lines(lines)
    got = {r["line_id"]: r for r in parsed.collect()}
    bad = {r["line_id"] for r in quarantine.collect()}
    for r in lines.collect():
        want = libsvm_plain_python(r["line"])
        if want is None:
            assert r["line_id"] in bad and r["line_id"] not in got
        else:
            g = got[r["line_id"]]
            assert (g["label"], g["indices"], g["vals"]) == want


ODD_LINES = [
    # Made-up lines covering each rule.
    (1, "1 1:0.5 3:2", (1.0, [0, 2], [0.5, 2.0])),
    (2, "  0 2:1e-3\t", (0.0, [1], [0.001])),
    (3, "2", (2.0, [], [])),
    (4, "1 0:1", None),
    (5, "1 3:1 2:1", None),
    (6, "1 2:1 2:1", None),
    (7, "abc 1:1", None),
    (8, "", None),
    (9, "# comment", None),
    (10, "1 1:x", None),
    (11, "1 1:1\t2:2", None),
    (12, "-1.5e2   4:-.5", (-150.0, [3], [-0.5])),
]


def test_libsvm_odd_lines(spark):
    df = spark.createDataFrame([(i, "s", line) for i, line, _ in ODD_LINES], "line_id long, source string, line string")
    parsed, quarantine = parse_libsvm_lines(df)
    got = {r["line_id"]: (r["label"], r["indices"], r["vals"]) for r in parsed.collect()}
    bad = {r["line_id"]: r["reason"] for r in quarantine.collect()}
    for i, line, want in ODD_LINES:
        assert want == libsvm_plain_python(line)
        if want is None:
            assert i in bad and i not in got, line
        else:
            assert got[i] == want, line


def test_libsvm_file_reader(spark, tmp_path):
    # A made-up LIBSVM file with a gap and an all-zero row.
    path = tmp_path / "points.txt"
    path.write_text("1 1:0.5 3:2\n0\n")
    rows = read_libsvm_files(spark, str(path), num_features=3).collect()
    assert rows[0]["features"].toArray().tolist() == [0.5, 0.0, 2.0]
    assert rows[1]["features"].toArray().tolist() == [0.0, 0.0, 0.0]


def test_sparse_column_stats_from_parsed(spark, root):
    parsed = parse_libsvm_lines(spark.read.parquet(f"{root}/libsvm_lines.parquet"))[0].collect()
    expected = {}
    widths = {}
    for r in parsed:
        for i, v in zip(r["indices"], r["vals"]):
            n, t = expected.get((r["source"], i), (0, 0.0))
            expected[(r["source"], i)] = (n + 1, t + v)
            widths[r["source"]] = max(widths.get(r["source"], 0), i + 1)
    got = sparse.sparse_column_stats(spark, root).collect()
    assert len(got) == len(expected)
    for r in got:
        n, t = expected[(r["source"], r["pos"])]
        assert r["n_entries"] == n and math.isclose(r["total"], t, rel_tol=1e-12)
        assert r["width"] == widths[r["source"]]


def test_dense_from_sparse(spark):
    # Made-up sparse rows: gaps, an empty row, a trailing entry, a full row.
    df = spark.createDataFrame(
        [([0, 2], [1.0, 3.0], 4), ([], [], 3), ([3], [7.0], 4), ([0, 1, 2], [1.0, 2.0, 3.0], 3)],
        "i array<int>, v array<double>, n int",
    )
    got = [r[0] for r in df.select(dense_from_sparse("i", "v", F.col("n"))).collect()]
    assert got == [[1.0, 0.0, 3.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 7.0], [1.0, 2.0, 3.0]]


def test_strict_timestamp(spark):
    # Made-up visit times: valid, impossible dates and times, and junk text.
    cases = [
        ("2026-03-01 00:05:00", 0),
        ("2026-03-01 23:59:59", 23),
        ("2026-02-29 10:00:00", None),
        ("2024-02-29 10:00:00", 10),
        ("2026-13-45 25:61:00", None),
        ("2026-03-01 24:00:00", None),
        ("2026-03-01 10:00:60", None),
        ("2026/03/01 10:00:00", None),
        ("yesterday", None),
        ("", None),
        ("n/a", None),
        (" 2026-03-01 10:00:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(hour_of_day("s")).collect()]
    assert got == [h for _, h in cases]
    ts = df.select(parse_strict_timestamp("s").alias("t")).schema["t"].dataType.simpleString()
    assert ts == "timestamp_ntz"


def test_unit_hash_matches_md5(spark):
    import hashlib

    keys = [0, 1, 12345, 7000001485551, -3]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r[0] for r in df.select(unit_hash("12345", "k")).collect()]
    for k, g in zip(keys, got):
        want = int(hashlib.md5(f"12345:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert g == want


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    sets = []
    for n in (1, 3, 7):
        train, test = keyed_split(df.repartition(n), "k", "12345", 0.7)
        a = {r[0] for r in train.collect()}
        b = {r[0] for r in test.collect()}
        assert not (a & b) and len(a | b) == 5000
        sets.append(a)
    assert sets[0] == sets[1] == sets[2]


def spend_plain_python(text):
    t = text[:-1] if text.endswith("\r") else text
    if t == "":
        return "skip"
    fields = t.split(",")
    if len(fields) != 8 or not all(re.fullmatch(r"-?[0-9]+", f) and -(2**31) <= int(f) < 2**31 for f in fields):
        return None
    return [int(f) for f in fields]


def scan_plain_python(text, n):
    fields = text.rstrip("\r").split(",")
    if len(fields) != n + 1 or not re.fullmatch(r"[0-9]+", fields[0]):
        return None
    if not all(DECIMAL.fullmatch(f) for f in fields[1:]):
        return None
    return [int(fields[0])] + [float(f) for f in fields[1:]]


@pytest.mark.parametrize("salted", [False, True])
def test_scan_files_match_plain_python(spark, root, monkeypatch, salted):
    if salted:
        monkeypatch.setattr(csv_lines, "MAX_BROADCAST_HEADERS", 0)
    lines = spark.read.parquet(f"{root}/csv_lines.parquet")
    parsed = parse_scan_files(lines, scans.SCAN_COLUMNS)
    got = {(r["file_name"], r["line_no"]): r for r in parsed.rows.collect()}
    bad = {(r["file_name"], r["line_no"]) for r in parsed.quarantine.collect()}
    for r in lines.filter(F.col("file_name").endswith("scan_data") & (F.col("line_no") > 1)).collect():
        key = (r["file_name"], r["line_no"])
        if r["text"].rstrip("\r") == "":
            assert key not in got and key not in bad
            continue
        want = scan_plain_python(r["text"], 30)
        if want is None:
            assert key in bad
        else:
            assert [got[key]["row_index"]] + [got[key][c] for c in scans.SCAN_COLUMNS] == want


def test_scan_header_names_align_by_name(spark):
    names = ["b value", "a value"]
    rows = [
        # Made-up file whose header lists the columns in another order.
        ("u/scan_data", 1, ",".join(names)),
        ("u/scan_data", 2, "0,1.5,2.5"),
        ("u/scan_data", 3, "1,1.5"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, text string")
    parsed = parse_scan_files(df, ["a_value", "b_value"])
    got = parsed.rows.collect()
    assert len(got) == 1 and got[0]["a_value"] == 2.5 and got[0]["b_value"] == 1.5
    assert [r["reason"] for r in parsed.quarantine.collect()] == ["field_count"]


def test_csv_reader_leading_index(spark, tmp_path):
    # A made-up CRLF file without extension: one unnamed leading index field.
    path = tmp_path / "measures"
    path.write_bytes(b"mean radius,mean area\r\n0,1.5,10\r\n1,2.5,20\r\n")
    aligned = read_csv_files(spark, str(path), leading_index="row_index")
    assert aligned.columns == ["row_index", "mean radius", "mean area"]
    assert [tuple(r) for r in aligned.collect()] == [(0, 1.5, 10.0), (1, 2.5, 20.0)]
    with pytest.raises(Exception):
        from pyspark.sql.types import DoubleType, StructField, StructType

        schema = StructType([StructField("mean radius", DoubleType()), StructField("mean area", DoubleType())])
        read_csv_files(spark, str(path), schema=schema, strict=True).collect()


def test_csv_reader_infers_types(spark, tmp_path):
    # A made-up CRLF upload with a space in a column name.
    path = tmp_path / "wholesale.csv"
    path.write_bytes(b"Channel,Fresh Spend\r\n1,100\r\n2,250\r\n")
    df = read_csv_files(spark, str(path))
    assert df.columns == ["Channel", "Fresh Spend"]
    assert [tuple(r) for r in df.collect()] == [(1, 100), (2, 250)]


def test_vector_build_dense_equals_sparse(spark):
    # Made-up vectors: the same values dense and sparse, and a row with neither.
    from fitloom.sources.vectors import build_vectors

    rows = [
        (1, 5, [0.0, 2.0, 0.0, 0.0, 3.5], None, None),
        (2, 5, None, [1, 4], [2.0, 3.5]),
        (3, 5, None, None, None),
    ]
    df = spark.createDataFrame(rows, "vec_id long, size int, dense array<double>, indices array<int>, vals array<double>")
    got = {r["vec_id"]: r["values"] for r in build_vectors(df).collect()}
    assert got == {1: [0.0, 2.0, 0.0, 0.0, 3.5], 2: [0.0, 2.0, 0.0, 0.0, 3.5]}
    assert np is not None


def test_one_very_wide_line_leaves_the_others_narrow(spark):
    from fitloom.sources.libsvm import libsvm_vectors, source_width

    # Made-up lines; the last has an index far beyond all others.
    rows = [(1, "s", "1 1:2 3:4"), (2, "s", "0"), (3, "s", "1 500000:7")]
    parsed = parse_libsvm_lines(spark.createDataFrame(rows, "line_id long, source string, line string"))[0]
    width = source_width(parsed)
    vectors = {r["line_id"]: r["features"] for r in libsvm_vectors(parsed, width).collect()}
    assert width == 500000 and all(v.size == width for v in vectors.values())
    assert {k: list(zip(v.indices, v.values)) for k, v in vectors.items()} == {1: [(0, 2.0), (2, 4.0)], 2: [], 3: [(499999, 7.0)]}


def test_parsed_and_rejected_lines_are_both_written(spark, root, tmp_path):
    from fitloom.plans import sparse

    returned = sparse.libsvm_parse(spark, root, str(tmp_path / "out"))
    parsed, rejected = parse_libsvm_lines(spark.read.parquet(f"{root}/libsvm_lines.parquet"))
    written = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert sorted(returned.collect()) == sorted(parsed.collect())
    assert sorted(written.collect()) == sorted(rejected.collect()) and written.count() > 0
