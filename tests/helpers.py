"""Comparison helpers for tests."""

from __future__ import annotations

import math

import pandas as pd


def frames_match(left: pd.DataFrame, right: pd.DataFrame, keys, rel=1e-9, abs_tol=1e-9) -> None:
    """Assert two frames hold the same rows (matched on keys), floats close."""
    assert sorted(left.columns) == sorted(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    lk = left.sort_values(list(keys)).reset_index(drop=True)
    rk = right[list(left.columns)].sort_values(list(keys)).reset_index(drop=True)
    for col in left.columns:
        for a, b in zip(lk[col].tolist(), rk[col].tolist()):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
                    assert (a is None or math.isnan(a)) and (b is None or (isinstance(b, float) and math.isnan(b))), (col, a, b)
                    continue
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (col, a, b)
            else:
                assert a == b, (col, a, b)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
