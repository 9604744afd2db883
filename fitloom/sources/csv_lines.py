"""CSV ingestion from a table of uploaded lines, and from CSV files.

Uploaded files arrive as rows ``(file_name, line_no, text)``. Line 1 of each
file is its header; data lines are validated field by field with Spark string
functions. Valid lines become typed rows and every other non-empty data line
goes to the quarantine with a reason. Because a line is judged on its own and
its file's header is joined by name, the result does not depend on how lines
are spread over files or partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FractionalType, IntegralType, LongType, StringType, StructField, StructType

from fitloom.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, UNSIGNED_PATTERN, whole

# Broadcast the per-file header table only while it has at most this many files
# (a header holds a few dozen names, so this keeps the broadcast to megabytes).
MAX_BROADCAST_HEADERS = 20_000
# Beyond that, copies of each header for a salted shuffle join.
HEADER_SALTS = 32


@dataclass
class ParsedLines:
    """Typed rows and the quarantined lines, both taken from the ``checked`` lines."""

    rows: DataFrame
    quarantine: DataFrame
    checked: DataFrame

    def write(self, path: str) -> None:
        """Write ``rows`` and ``quarantine`` below ``path``; lines are read and checked once for both."""
        checked = self.checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.rows.write.mode("overwrite").parquet(f"{path}/rows")
            self.quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
        finally:
            checked.unpersist()


def _strip_cr(text: Column) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    return F.regexp_replace(text, r"\r\z", "")


def _quarantine(lines: DataFrame, reason: Column) -> DataFrame:
    return lines.select(
        "file_name", "line_no", F.col("text"), reason.alias("reason")
    )


def parse_spend_files(
    lines: DataFrame,
    columns: Sequence[str],
    name_suffix: str = "wholesale.csv",
) -> ParsedLines:
    """Typed integer rows from uploaded spend files.

    ``columns`` names the fields in header order. A data line is valid when
    it splits on commas into exactly ``len(columns)`` fields, each an optional
    minus sign and digits that fits a 32-bit integer. Empty data lines are
    skipped.
    """
    data = lines.filter(F.col("file_name").endswith(name_suffix) & (F.col("line_no") > 1))
    checked = _check_spend_lines(data, len(columns))
    rows = checked.filter(F.col("reason").isNull()).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), *_spend_fields(columns)
    )
    return ParsedLines(rows, _quarantine(checked.filter(F.col("reason").isNotNull()), F.col("reason")), checked)


def _spend_fields(columns: Sequence[str]) -> list[Column]:
    return [F.col("fields")[i].cast("int").alias(name) for i, name in enumerate(columns)]


def _check_spend_lines(data: DataFrame, width: int) -> DataFrame:
    """The non-empty data lines with their ``fields`` and a ``reason``, null for valid ones."""
    data = data.withColumn("text", _strip_cr(F.col("text"))).filter("text <> ''").withColumn("fields", F.split("text", ",", -1))
    shape_ok = F.col("text").rlike(whole(f"{INTEGER_PATTERN}(,{INTEGER_PATTERN}){{{width - 1}}}"))
    in_range = F.size(F.array_compact(F.col("fields").try_cast("array<int>"))) == width
    reason = (
        F.when(F.size("fields") != width, F.lit("field_count"))
        .when(~shape_ok, F.lit("not_integer"))
        .when(~in_range, F.lit("out_of_range"))
    )
    return data.withColumn("reason", reason)


def read_spend_uploads(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """``file_name`` and the typed columns of every valid data line of uploaded spend files.

    Each upload lies in a folder ``file_name=<name>`` below ``path``. The first
    line of a file is its header; lines are valid as in ``parse_spend_files``.
    """
    whole_lines = {"header": True, "sep": "\u0001", "quote": "", "lineSep": "\n"}
    lines = spark.read.schema("text string, file_name string").options(**whole_lines).csv(path)
    checked = _check_spend_lines(lines, len(columns))
    return checked.filter(F.col("reason").isNull()).select("file_name", *_spend_fields(columns))


def _header_join(data: DataFrame, headers: DataFrame) -> DataFrame:
    """Each data line with its file's header (null when the file has none).

    Few files: broadcast the headers. Many files: a shuffle join on the file
    name salted by line number, with one header copy per salt, so the lines
    of a very large file spread over ``HEADER_SALTS`` tasks instead of one.
    """
    n_files = headers.count()
    if n_files <= MAX_BROADCAST_HEADERS:
        return data.join(F.broadcast(headers), "file_name", "left")
    salted = data.withColumn("_salt", F.pmod(F.xxhash64("line_no"), F.lit(HEADER_SALTS)))
    copies = headers.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(HEADER_SALTS - 1).cast("bigint"))))
    return salted.join(copies, ["file_name", "_salt"], "left").drop("_salt")


def parse_scan_files(
    lines: DataFrame,
    columns: Sequence[str],
    name_suffix: str = "scan_data",
    index_column: str = "row_index",
) -> ParsedLines:
    """Typed rows from measurement files whose rows carry a leading index.

    Line 1 of each file names the measurements; a name maps to a column by
    replacing spaces with underscores. Every data line must have one more
    field than the header: the first is a non-negative integer row index,
    the others decimal numbers under the header's names. Lines of any other
    width are quarantined, never realigned. ``columns`` is the expected set
    of column names, in output order; a file whose header names a different
    set has all its data lines quarantined.
    """
    width = len(columns)
    files = (
        lines.filter(F.col("file_name").endswith(name_suffix))
        .withColumn("text", _strip_cr(F.col("text")))
    )
    headers = files.filter(F.col("line_no") == 1).select(
        "file_name",
        F.transform(
            F.split(F.col("text"), ",", -1),
            lambda n: F.regexp_replace(F.trim(n), " ", "_"),
        ).alias("names"),
    )
    data = (
        files.filter((F.col("line_no") > 1) & (F.col("text") != ""))
        .withColumn("fields", F.split(F.col("text"), ",", -1))
    )
    joined = _header_join(data, headers)
    expected = F.array_sort(F.array(*[F.lit(c) for c in columns]))
    values = F.slice(F.col("fields"), 2, width)
    shape_ok = F.col("text").rlike(whole(f"{UNSIGNED_PATTERN}(,{DECIMAL_PATTERN}){{{width}}}"))
    index_ok = F.col("fields")[0].rlike(whole(UNSIGNED_PATTERN)) & F.col("fields")[0].try_cast("bigint").isNotNull()
    reason = (
        F.when(F.col("names").isNull(), F.lit("no_header"))
        .when(
            (F.size("names") != width) | (F.array_sort(F.col("names")) != expected),
            F.lit("header_mismatch"),
        )
        .when(F.size("fields") != width + 1, F.lit("field_count"))
        .when(~index_ok, F.lit("bad_index"))
        .when(~shape_ok, F.lit("not_decimal"))
    )
    checked = joined.withColumn("reason", reason)
    valid = checked.filter(F.col("reason").isNull()).withColumn(
        "by_name", F.map_from_arrays(F.col("names"), values)
    )
    rows = valid.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("fields")[0].cast("bigint").alias(index_column),
        *[F.col("by_name")[c].cast("double").alias(c) for c in columns],
    )
    return ParsedLines(rows, _quarantine(checked.filter(F.col("reason").isNotNull()), F.col("reason")), checked)


def read_csv_files(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    leading_index: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read CSV files with a header line.

    Names come from the header (spaces kept) and types are inferred unless a
    schema is given. CRLF line ends and paths without an extension are read
    as they are. ``leading_index`` names an unnamed first field that every
    data row carries in front of the header's names: the header names are
    then aligned to the fields after it (as doubles, unless a schema is
    given) instead of being shifted onto the index. ``strict`` turns a row
    whose width differs from the schema into an error instead of nulls.
    """
    mode = "FAILFAST" if strict else "PERMISSIVE"
    reader = spark.read.option("header", True).option("mode", mode)
    if leading_index is not None and schema is None:
        first = spark.read.text(path).first()
        names = [n.strip() for n in first["value"].rstrip("\r").split(",")] if first else []
        schema = StructType(
            [StructField(leading_index, LongType())]
            + [StructField(n, DoubleType()) for n in names]
        )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


#: Stands for an unquoted empty field, so that a quoted one stays an empty text.
_NULL = "\u0000null"


def import_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files whose quoted texts may hold line breaks, without a given schema.

    Names come from the header. A column of whole numbers becomes ``bigint``,
    one of numbers ``double``, any other text, whose white space, commas,
    quotes (doubled) and line breaks stay. An empty field is null, a quoted
    empty one an empty text. Files are not divided, as a line break may lie
    within a text, so large imports should come as many files.
    """
    reader = spark.read.options(header=True, multiLine=True, escape='"', nullValue=_NULL, emptyValue="")
    inferred = reader.option("inferSchema", True).csv(path).schema

    def kind(found):
        if isinstance(found, IntegralType):
            return LongType()
        return DoubleType() if isinstance(found, FractionalType) else StringType()

    return reader.schema(StructType([StructField(f.name, kind(f.dataType)) for f in inferred])).csv(path)
