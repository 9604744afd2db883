"""Keyed pseudo-random numbers and splits.

``randomSplit`` depends on partitioning and file order. A keyed split draws a
number from the row key alone, so a row lands in the same set however the
data is partitioned, and copies of a row share their set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def unit_hash(salt: str, key: Column | str) -> Column:
    """u(salt, key) in [0, 1).

    The first 8 hex digits of the MD5 of the UTF-8 text ``salt:key`` (key in
    decimal), read as an unsigned 32-bit integer and divided by 2^32.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:"), key_col.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(TWO_TO_32)


def keyed_split(
    df: DataFrame, key: str, salt: str, ratio: float
) -> tuple[DataFrame, DataFrame]:
    """Split into (first, second): first holds rows with u(salt, key) < ratio."""
    u = unit_hash(salt, key)
    return df.filter(u < F.lit(ratio)), df.filter(u >= F.lit(ratio))
