"""Order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def canon(value):
    if hasattr(value, "asDict"):  # a nested struct compares like a mapping of its fields
        return canon(value.asDict())
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in rows)


def assert_same(actual_rows, expected_rows, show: int = 5) -> None:
    a, e = as_bag(actual_rows), as_bag(expected_rows)
    if a != e:
        extra = list((a - e).elements())[:show]
        missing = list((e - a).elements())[:show]
        raise AssertionError(f"{sum(a.values())} rows vs {sum(e.values())} expected\n"
                             f"unexpected: {extra}\nmissing: {missing}")
