"""Readers that turn raw inputs into typed tables.

Text inputs arrive as tables of lines; each reader validates lines with
Spark's own string functions, returns the typed rows, and keeps the rest in
a quarantine table with a reason.
"""

from fitloom.sources.csv_lines import (
    ParsedLines,
    parse_scan_files,
    parse_spend_files,
    read_csv_files,
)
from fitloom.sources.libsvm import (
    libsvm_vectors,
    parse_libsvm_lines,
    read_libsvm_files,
    source_width,
)
from fitloom.sources.vectors import build_vectors
from fitloom.sources.visits import (
    VISIT_FEATURES,
    dedup_visits,
    split_clean_visits,
    validate_visits,
)

__all__ = [
    "ParsedLines",
    "parse_scan_files",
    "parse_spend_files",
    "read_csv_files",
    "libsvm_vectors",
    "parse_libsvm_lines",
    "read_libsvm_files",
    "source_width",
    "build_vectors",
    "VISIT_FEATURES",
    "dedup_visits",
    "split_clean_visits",
    "validate_visits",
]
