"""Column helpers for text work inside Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used.

    A lambda variable is bound once per row, where a repeated expression
    inside a lambda would be computed again for every element.
    """
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null text."""
    return F.coalesce(F.array_remove(F.split(text, SPACES), ""), F.array().cast("array<string>"))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, as for running sums and maxima.

    Every round combines elements twice as far apart as the one before, so a
    long array takes a few passes and never a copy for each element.
    """
    apart = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(apart, values, lambda done, step: F.transform(
        done, lambda x, i: F.when(i >= step, combine(x, F.get(done, i - step))).otherwise(x)))
