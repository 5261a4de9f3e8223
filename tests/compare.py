"""Row comparison helpers for tests: multisets of rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, float)):
        f = float(v)
        return round(f, digits) if abs(f) < 1e12 else round(f, 0)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):  # numpy scalars
        return norm(v.item(), digits)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 6):
    return sorted((tuple(norm(v, digits) for v in r) for r in rows), key=sort_key)


def assert_same_rows(actual, expected, digits: int = 6):
    a, e = normalized(actual, digits), normalized(expected, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y), f"width {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"
