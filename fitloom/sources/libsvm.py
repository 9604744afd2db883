"""Sparse labelled vectors in LIBSVM text form: ``label index:value ...``.

Lines are parsed with Spark string and higher-order functions. File indices
start at 1 and become zero-based vector positions; a source's width is its
largest file index. Malformed lines go to the quarantine with a reason.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fitloom.functions.text import DECIMAL_PATTERN, whole
from fitloom.session import run_dir

# A whole valid line: a decimal label, then zero or more index:value tokens.
_LINE_PATTERN = whole(f"{DECIMAL_PATTERN}( +[0-9]+:{DECIMAL_PATTERN})*")
_LABEL_TOKEN = r"^([^ ]*)"
_INT_MAX = 2147483647


def check_libsvm_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines with a ``reason`` each, null for valid ones.

    Spaces and tabs are trimmed at both ends. A valid line is non-empty, is
    not a ``#`` comment, and splits on runs of spaces into a decimal label
    and zero or more ``i:v`` tokens with integer i >= 1 strictly increasing
    and decimal v.

    The shape is checked by one regular expression per line, and tokens are
    pulled out with ``regexp_extract_all`` and array casts, so the common
    path runs no per-token lambdas.
    """
    t = F.regexp_replace(F.col(line_col), r"\A[ \t]+|[ \t]+\z", "")
    staged = lines.withColumn("_t", t).withColumn(
        "_idx", F.regexp_extract_all(F.col("_t"), F.lit(" ([0-9]+):"), 1).try_cast("array<bigint>")
    )
    idx = F.col("_idx")
    label_token = F.regexp_extract(F.col("_t"), _LABEL_TOKEN, 1)
    reason = (
        F.when(F.col("_t").isNull() | (F.col("_t") == ""), F.lit("empty"))
        .when(F.col("_t").startswith("#"), F.lit("comment"))
        .when(
            ~F.col("_t").rlike(_LINE_PATTERN),
            F.when(~label_token.rlike(whole(DECIMAL_PATTERN)), F.lit("bad_label")).otherwise(F.lit("bad_token")),
        )
        .when(
            (F.size(F.array_compact(idx)) != F.size(idx)) | (F.coalesce(F.array_max(idx), F.lit(0)) > _INT_MAX),
            F.lit("bad_index"),
        )
        .when(F.coalesce(F.array_min(idx), F.lit(1)) < 1, F.lit("index_zero"))
        .when(
            (F.array_sort(idx) != idx) | (F.size(F.array_distinct(idx)) != F.size(idx)),
            F.lit("not_increasing"),
        )
    )
    return staged.withColumn("reason", reason)


def split_checked_lines(
    checked: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id", "source")
) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantine) of checked lines.

    Parsed rows carry ``label``, zero-based ``indices`` and ``vals``;
    quarantined rows carry the original line and its ``reason``.
    """
    parsed = checked.filter(F.col("reason").isNull()).select(
        *keep,
        F.regexp_extract(F.col("_t"), _LABEL_TOKEN, 1).cast("double").alias("label"),
        F.transform(F.col("_idx").cast("array<int>"), lambda i: i - 1).alias("indices"),
        F.regexp_extract_all(F.col("_t"), F.lit(":([^ ]+)"), 1).cast("array<double>").alias("vals"),
    )
    quarantine = checked.filter(F.col("reason").isNotNull()).select(*keep, line_col, "reason")
    return parsed, quarantine


def parse_libsvm_lines(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id", "source")
) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantine) from a table of LIBSVM text lines."""
    return split_checked_lines(check_libsvm_lines(lines, line_col), line_col, keep)


def source_width(parsed: DataFrame) -> int:
    """Largest file index (largest zero-based position plus one); 0 if none."""
    row = parsed.select(F.max(F.array_max("indices")).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1


def libsvm_vectors(parsed: DataFrame, width: int, output_col: str = "features") -> DataFrame:
    """Parsed rows with a sparse ML vector of the given width.

    Vectors are written in their stored form and read back as vectors, so a
    row costs what its own entries cost, however wide the vectors are. The
    column carries the width as ML attribute metadata, so estimators read it
    from the schema instead of running a job for it.
    """
    stored = F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(width).alias("size"), F.col("indices"), F.col("vals").alias("values")
    )
    path = run_dir(parsed.sparkSession, "checkpoints")
    parsed.withColumn(output_col, stored).write.parquet(path)
    vector = StructField(output_col, VectorUDT(), metadata={"ml_attr": {"num_attrs": width}})
    fields = [f for f in parsed.schema.fields if f.name != output_col]
    return parsed.sparkSession.read.schema(StructType([*fields, vector])).parquet(path)


def write_libsvm_lines(rows: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write a label and a dense ``array<double>`` per row as text lines ``label index:value ...``.

    Zero entries are left out. Numbers are written with all the digits that
    they need to be read back unchanged.
    """
    entries = F.transform(features, lambda x, i: F.when(x != 0, F.concat((i + 1).cast("string"), F.lit(":"), x.cast("string"))))
    line = F.concat_ws(" ", F.col(label).cast("double").cast("string"), F.array_compact(entries))
    rows.select(line.alias("value")).write.text(path)


def read_libsvm_files(
    spark: SparkSession, path: str, num_features: int | None = None
) -> DataFrame:
    """``(label, features)`` with sparse vectors from LIBSVM files.

    Passing ``num_features`` skips the extra pass that finds the width.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)
