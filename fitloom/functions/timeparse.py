"""Strict parsing of ``yyyy-MM-dd HH:mm:ss`` text timestamps.

A value is valid only when it has exactly that shape, a real calendar date,
hour 00-23 and minute and second 00-59. The result is a timestamp without
zone, independent of the session time zone; anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_strict_timestamp(text: Column | str) -> Column:
    s = F.col(text) if isinstance(text, str) else text

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    stamp = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(s.rlike(STRICT_SHAPE), stamp)


def hour_of_day(text: Column | str) -> Column:
    """Hour 0-23 of a strictly valid text timestamp, else null."""
    return F.hour(parse_strict_timestamp(text)).cast("int")


def microseconds(stamp: Column) -> Column:
    """Microseconds from 1970 to a timestamp without zone, whatever the session's time zone."""
    days = F.unix_date(F.to_date(stamp)) * F.lit(86_400_000_000)
    minutes = (F.hour(stamp) * 60 + F.minute(stamp)).cast("long")
    return days + minutes * F.lit(60_000_000) + (F.date_part(F.lit("SECOND"), stamp) * 1_000_000).cast("long")
