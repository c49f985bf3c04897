"""Order-free comparison of Spark results with expected rows."""

from __future__ import annotations

import math

import pandas as pd


def _normal(value):
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if hasattr(value, "tolist"):
        return _normal(value.tolist())
    if value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in frame[columns].itertuples(index=False)]


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same multiset of rows; floats equal within relative tolerance ``rel``."""
    columns = list(expected.columns)
    assert sorted(actual.columns) == sorted(columns), (list(actual.columns), columns)
    float_cols = {i for i, c in enumerate(columns) if pd.api.types.is_float_dtype(expected[c])}
    exact = [i for i in range(len(columns)) if i not in float_cols]
    a = sorted(rows_of(actual, columns), key=lambda r: _key(tuple(r[i] for i in exact)))
    e = sorted(rows_of(expected, columns), key=lambda r: _key(tuple(r[i] for i in exact)))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for i, (va, ve) in enumerate(zip(ra, re_)):
            if i in float_cols and va is not None and ve is not None:
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=0.0), (columns[i], ra, re_)
            else:
                assert va == ve, (columns[i], ra, re_)
