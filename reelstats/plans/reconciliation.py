"""Where the sources that report a media's plays contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.arrays import valid_days
from reelstats.plans.bronze import KEY

# Days that one daily document reports, its load date included.
DAYS_REPORTED = 15


def source_reconciliation(fact: DataFrame, aggregated: DataFrame, curve_docs: DataFrame, daily_docs: DataFrame) -> DataFrame:
    """Media and load dates whose plays differ between the statistics, the aggregate, the curve and the daily figures.

    The first three are running totals and must be equal. The daily plays since
    the previous load must add up to what the total gained. A missing figure
    contradicts nothing. Curves and daily records are read inside their
    documents, so every source has one row per media and load date.
    """
    previous = Window.partitionBy("media_id").orderBy("load_date")
    totals = fact.select(*KEY, F.lag("load_date").over(previous).alias("previous_load_date"), F.col("play_count").alias("stats_plays"),
                         (F.col("play_count") - F.lag("play_count").over(previous)).alias("added_plays"))
    rows = (totals.join(aggregated.select(*KEY, F.col("plays").alias("aggregated_plays")), KEY, "left")
            .join(curve_docs.select(*KEY, F.get("engagement_data", F.lit(0)).alias("curve_plays")), KEY, "left")
            .join(daily_docs.select(*KEY, F.coalesce(valid_days("records"), F.array()).alias("days")), KEY, "left"))
    since = F.filter("days", lambda d: (d["stat_date"] > F.col("previous_load_date")) & (d["stat_date"] <= F.col("load_date")))
    daily_plays = F.aggregate(since, F.lit(0).cast("long"), lambda total, d: total + F.coalesce(d["play_count"], F.lit(0)))
    reported = F.date_diff("load_date", "previous_load_date") <= DAYS_REPORTED
    return (rows.withColumn("daily_plays", F.when(reported, daily_plays))
            .where(F.coalesce(F.col("aggregated_plays") != F.col("stats_plays"), F.lit(False))
                   | F.coalesce(F.col("curve_plays") != F.col("stats_plays"), F.lit(False))
                   | F.coalesce(F.col("daily_plays") != F.col("added_plays"), F.lit(False)))
            .select(*KEY, "previous_load_date", "stats_plays", "aggregated_plays", "curve_plays", "added_plays", "daily_plays"))
