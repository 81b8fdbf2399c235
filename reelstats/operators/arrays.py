"""Position series and per-day record arrays, handled inside each row.

Work that concerns one document only (aligning two arrays by position,
dropping repeated days) is done with higher-order functions on the arrays
before they are exploded, so it needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.times import strict_date


def aligned_positions(values: str, other: str) -> Column:
    """array<struct<second_index, engagement_value, rewatch_value>>.

    One element per element of ``values`` with its 0-based index; the element
    of ``other`` at the same index, NULL when ``other`` is NULL or shorter.
    Elements of ``other`` beyond the length of ``values`` are dropped.
    """
    return F.transform(
        F.col(values),
        lambda v, i: F.struct(
            i.cast("int").alias("second_index"),
            v.alias("engagement_value"),
            F.get(F.col(other), i).alias("rewatch_value"),
        ),
    )


def explode_curve(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per second of each curve document (see ``aligned_positions``).

    NULL or empty ``engagement_data`` gives no rows.
    """
    points = aligned_positions("engagement_data", "rewatch_data")
    return df.select(*keep, F.explode(points).alias("__p")).select(*keep, "__p.*")


def valid_days(records: str) -> Column:
    """The elements of a daily records array with a valid YYYY-MM-DD date.

    Each kept element gains ``stat_date``. When a day is listed twice, only
    its later element is kept: the dated elements are sorted natively by
    (stat_date, later position first) and an element is kept when its
    predecessor has another date, which is linear after the sort.
    """
    tagged = F.transform(
        F.col(records),
        lambda r, i: F.struct(
            strict_date(r["date"]).alias("stat_date"),
            (-i).alias("neg_pos"),
            r["load_count"].alias("load_count"),
            r["play_count"].alias("play_count"),
            r["hours_watched"].alias("hours_watched"),
        ),
    )
    ordered = F.sort_array(F.filter(tagged, lambda x: x["stat_date"].isNotNull()))
    previous = F.concat(F.array(F.lit(None).cast("date")),
                        F.transform(ordered, lambda x: x["stat_date"]))
    firsts = F.zip_with(ordered, previous,
                        lambda x, p: F.when(p.isNull() | (p != x["stat_date"]), x))
    return F.filter(firsts, lambda x: x.isNotNull())


def invalid_days(records: str) -> Column:
    """array<struct<position, value>> of elements whose date is not valid."""
    tagged = F.transform(
        F.col(records),
        lambda r, i: F.struct(i.alias("position"), r["date"].alias("value"),
                              strict_date(r["date"]).alias("__d")),
    )
    bad = F.filter(tagged, lambda x: x["__d"].isNull())
    return F.transform(bad, lambda x: F.struct(x["position"].alias("position"), x["value"].alias("value")))
