"""Comparison helpers for tests: multisets of rows with float tolerance."""

from __future__ import annotations

import math
from collections import Counter


def _flat(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    return tuple("" if x is None else str(x) for x in row if not isinstance(x, float))


def _same(u, v, tol: float) -> bool:
    if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, (float, int)):
        return abs(u - v) <= tol * max(1.0, abs(u), abs(v))
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_same(a, b, tol) for a, b in zip(u, v))
    return u == v


def same_rows(a, b, tol: float = 1e-6) -> bool:
    """Equal as multisets: rows paired by their non-float values, floats within ``tol``."""
    ra = sorted((tuple(_flat(x) for x in r) for r in a), key=_sort_key)
    rb = sorted((tuple(_flat(x) for x in r) for r in b), key=_sort_key)
    return len(ra) == len(rb) and all(
        len(x) == len(y) and all(_same(u, v, tol) for u, v in zip(x, y)) for x, y in zip(ra, rb)
    )


def multiset(rows) -> Counter:
    return Counter(tuple(_flat(x) for x in r) for r in rows)
