"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, Decimal)):
        return float(f"{float(v):.10g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(rows):
    return [norm(tuple(r)) for r in rows]


def assert_same_rows(actual, expected, label=""):
    a, e = Counter(rows_of(actual)), Counter(rows_of(expected))
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
                             f"missing: {missing}\nextra: {extra}")
