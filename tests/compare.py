"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import math
from datetime import date, datetime


def _norm(v, places: int):
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (date, datetime)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def normalise_rows(rows, places: int = 6) -> list:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual, expected, places: int = 6) -> None:
    a, e = normalise_rows(actual, places), normalise_rows(expected, places)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"rows differ:\n  spark:    {x}\n  expected: {y}"
