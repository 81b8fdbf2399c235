"""Exact medians of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A sketch of this accuracy misses a rank by at most a part in so many.
ACCURACY = 10_000


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys, median``: the middle of each group's non-NULL values, or the mean of its two middle ones.

    A sketch first gives two values that surely enclose the middle. Then only
    the distinct values between them are sorted; all smaller ones are counted.
    So what a task holds of a group stays a small part of it.
    """
    known = rows.where(F.col(value).isNotNull()).select(*keys, value)
    margin = 2 / ACCURACY
    bounds = known.groupBy(*keys).agg(
        F.count("*").alias("n"), F.percentile_approx(value, [0.5 - margin, 0.5 + margin], ACCURACY).alias("near"))
    near = F.when(F.col(value) >= F.col("near")[0], F.col(value))  # NULL stands for everything below
    counts = (known.join(bounds, list(keys)).where(F.col(value) <= F.col("near")[1])
              .groupBy(*keys, "n", near.alias("near_value")).agg(F.count("*").alias("count")))
    upward = Window.partitionBy(*keys).orderBy("near_value").rowsBetween(Window.unboundedPreceding, 0)
    last = F.sum("count").over(upward)  # rank of the last row with this value
    middle = [F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1]
    at = [F.max(F.when((F.col("last") >= m) & (F.col("last") - F.col("count") < m), F.col("near_value"))) for m in middle]
    return counts.withColumn("last", last).groupBy(*keys).agg(((at[0] + at[1]) / 2).alias("median"))
