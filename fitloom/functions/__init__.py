"""Column expressions built from Spark's own functions (no Python UDFs)."""

from fitloom.functions.keyed import keyed_split, unit_hash
from fitloom.functions.timeparse import hour_of_day, parse_strict_timestamp
from fitloom.functions.arrays import (
    dense_from_sparse,
    dot_with,
    nearest_index,
    squared_distance,
)
from fitloom.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, UNSIGNED_PATTERN

__all__ = [
    "keyed_split",
    "unit_hash",
    "hour_of_day",
    "parse_strict_timestamp",
    "dense_from_sparse",
    "dot_with",
    "nearest_index",
    "squared_distance",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "UNSIGNED_PATTERN",
]
