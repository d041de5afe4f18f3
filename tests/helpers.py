"""Comparison helpers for query results."""

from __future__ import annotations

import math


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(df_or_rows, places: int = 6) -> list[tuple]:
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return sorted((tuple(norm(x, places) for x in r) for r in rows), key=repr)


def assert_same_rows(got, expected, places: int = 6):
    g = rows_of(got, places)
    e = rows_of(expected, places)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"got {a}\nexpected {b}"
