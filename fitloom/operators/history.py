"""What was known about a row's group when the row arrived.

Counts cover a trailing span of time and stop before the row's own moment, so
features never hold what only the future knew.

A count over a span is the number of earlier rows less the number of those from
before the span. Both are running totals of one group in order of time, for
which every row is dealt out once.

A group with very many rows would keep one task busy for long. Its time is cut
into short pieces, and only pieces that lie whole spans apart are counted
together. A total of the pieces in between is added as one more row to each piece.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fitloom.functions.timeparse import microseconds
from fitloom.session import checkpointed

DAY = 86_400_000_000
#: A group is cut into pieces if it has more rows than this, and more than one in ``MOST_BUSY`` of all rows:
#: so fewer groups than that are cut, however many rows there are.
GROUP_ROWS = 100_000
MOST_BUSY = 10_000
#: Pieces in a span.
PIECES = 1_000


def _earlier(column: str, group: WindowSpec, span: int) -> Column:
    """The sum of ``column`` over the rows of ``group`` before the current one, by at most ``span``."""
    until = lambda gap: F.coalesce(F.sum(column).over(group.rangeBetween(Window.unboundedPreceding, -gap)), F.lit(0))
    return until(1) - until(span + 1)


def _with_counts(rows: DataFrame, stored: DataFrame, name: str, span: int, many: float) -> DataFrame:
    """Add ``<name>_rows`` and ``<name>_flagged`` to ``rows``, whose groups and times are ``stored``."""
    of, piece = f"of_{name}", span // PIECES
    busy = stored.groupBy(F.col(of).alias("busy_group")).count().where(F.col("count") > many).select("busy_group", F.lit(True).alias("busy"))
    in_pieces = lambda table, how: (
        table.join(F.broadcast(busy), F.col(of).eqNullSafe(F.col("busy_group")), how)
        .withColumn("start", F.when(F.col("busy"), F.col("at") - F.pmod("at", F.lit(piece))))
        .drop("busy_group", "busy")
    )
    totals = in_pieces(stored, "inner").groupBy(of, "start").agg(F.sum("row").alias("row"), F.sum("flagged").alias("flagged"))
    by_piece = Window.partitionBy(of).orderBy("start")
    between = totals.select(
        of, "start", (F.col("start") - 1).alias("at"), *[_earlier(c, by_piece, span - piece).alias(c) for c in ("row", "flagged")], F.lit(True).alias("total")
    )
    together = in_pieces(rows, "left").unionByName(between, allowMissingColumns=True).withColumn("part", F.pmod("start", F.lit(span))).drop("start")
    in_time = Window.partitionBy(of, "part").orderBy("at")
    counts = {f"{name}_rows": _earlier("row", in_time, span), f"{name}_flagged": _earlier("flagged", in_time, span)}
    return together.withColumns(counts).where("total is null").drop(of, "part", "total")


def trailing_counts(rows: DataFrame, key: str, time: str, groups: Mapping[str, Column], flag: str, days: int) -> DataFrame:
    """``key`` and, for every name in ``groups``, ``<name>_rows`` and ``<name>_flagged``.

    They count the rows of the same group, and those of them whose ``flag`` is
    1, that are earlier than the row by at most so many days. Rows of equal time
    are not earlier. Keys are unique; a null group is a group of its own. Rows
    without a time are left out.
    """
    timed = rows.select(
        F.col(key).alias("id"),
        microseconds(F.col(time)).alias("at"),
        F.lit(1).alias("row"),
        F.when(F.col(flag) == 1, 1).otherwise(0).alias("flagged"),
        *[of.cast("string").alias(f"of_{name}") for name, of in groups.items()],
    )
    stored = checkpointed(rows.sparkSession, timed.where("at is not null"))
    many = max(GROUP_ROWS, stored.count() / MOST_BUSY)
    counted = stored
    for name in groups:
        counted = _with_counts(counted, stored, name, days * DAY, many)
    return counted.select(F.col("id").alias(key), *[f"{name}_{what}" for name in groups for what in ("rows", "flagged")])
