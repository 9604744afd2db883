"""Adding columns that a Python function computes from a text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


#: Rows that are computed and sent on at once, so results of a whole batch never add up in a worker.
SLICE_ROWS = 500


def add_text_columns(
    df: DataFrame,
    text: str,
    added: str,
    compute: Callable[[pa.Array], list[pa.Array]],
    done: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Append the columns of schema ``added``, computed from ``text`` in Arrow batches.

    ``compute`` gets some texts and returns one array per new column; ``done``
    is called at the end of every task to free what ``compute`` has kept.
    Columns that already have such a name are replaced. Runs without a shuffle.
    """
    fields = _parse_datatype_string(added)
    rest = df.drop(*fields.names)
    if text not in rest.columns:
        raise ValueError(f"column {text!r} is missing or has the name of a result")
    place = rest.columns.index(text)
    names = [*rest.columns, *fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(place))], names=names)
        done()
        pa.default_memory_pool().release_unused()  # idle workers keep what they hold

    return rest.mapInArrow(run, StructType([*rest.schema.fields, *fields.fields]))


def word_count(text: str):
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
