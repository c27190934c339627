"""Comparison of query results as multisets of normalised rows."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal


def _value(v):
    if isinstance(v, Decimal):
        return ("dec", str(v))
    if isinstance(v, float):
        return ("num", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    return ("v", v)


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_value(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, label: str = ""):
    a, e = as_multiset(actual), as_multiset(expected)
    if a != e:
        extra = list((a - e).items())[:5]
        missing = list((e - a).items())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())}; "
                             f"unexpected {extra}; missing {missing}")
