"""Array and vector arithmetic as Spark higher-order functions.

These stay inside the JVM and whole-stage code generation; model constants
(coefficients, centres) enter as literals, so no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot_with(values: Column | str, weights: Sequence[float]) -> Column:
    """Dot product of an array<double> column with constant weights."""
    lit_weights = F.array(*[F.lit(float(w)) for w in weights])
    products = F.zip_with(_col(values), lit_weights, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def dense_from_sparse(
    indices: Column | str, vals: Column | str, size: Column | int
) -> Column:
    """Dense array<double> of length ``size`` with vals at zero-based indices.

    ``indices`` must be strictly increasing and below ``size``. The array is
    built by concatenating, for each stored entry, the run of zeros since
    the previous entry and the entry itself, then the trailing zeros: work is
    linear in size plus entries, with no per-position search.
    """
    idx = _col(indices)
    values = _col(vals).cast("array<double>")
    size_col = F.lit(size) if isinstance(size, int) else _col(size)
    previous = F.slice(F.concat(F.array(F.lit(-1)), idx), 1, F.size(idx))
    pieces = F.transform(
        F.arrays_zip(idx.alias("i"), previous.alias("p"), values.alias("v")),
        lambda e: F.concat(F.array_repeat(F.lit(0.0), e["i"] - e["p"] - F.lit(1)), F.array(e["v"])),
    )
    last = F.coalesce(F.array_max(idx), F.lit(-1))
    return F.concat(F.flatten(pieces), F.array_repeat(F.lit(0.0), size_col - F.lit(1) - last))


def squared_distance(columns: Sequence[Column | str], center: Sequence[float]) -> Column:
    """Squared Euclidean distance from feature columns to a constant point."""
    terms = [(_col(c) - F.lit(float(v))) * (_col(c) - F.lit(float(v))) for c, v in zip(columns, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_index(
    columns: Sequence[Column | str], centers: Sequence[Sequence[float]]
) -> tuple[Column, Column]:
    """(index of the nearest centre, squared distance to it).

    Ties go to the lower index: ``array_position`` finds the first minimum.
    """
    dists = F.array(*[squared_distance(columns, c) for c in centers])
    best = F.array_min(dists)
    return (F.array_position(dists, best) - F.lit(1)).cast("int"), best
