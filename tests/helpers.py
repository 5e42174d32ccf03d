"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def same_multiset(a, b) -> bool:
    return Counter(norm_rows(a)) == Counter(norm_rows(b))


def diff(a, b, limit: int = 5):
    ca, cb = Counter(norm_rows(a)), Counter(norm_rows(b))
    return list((ca - cb).items())[:limit], list((cb - ca).items())[:limit]
