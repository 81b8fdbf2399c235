"""Gold layer: keyed facts and snapshot dimensions.

Every key is SHA-256 over natural-key text joined by '||'. The engagement
fact holds running totals as of each load date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.keys import surrogate_key
from reelstats.plans.run import Run


def fact_media_engagement(silver_stats: DataFrame, run: Run) -> DataFrame:
    return (silver_stats
            .select("media_id", "play_count", "play_rate", "engagement", "hours_watched",
                    "visitors", "load_date", F.col("load_date").alias("engagement_date"))
            .withColumn("surrogate_key", surrogate_key("media_id", "engagement_date"))
            .withColumn("load_timestamp", run.ts))


def dim_media(silver_metadata: DataFrame, run: Run) -> DataFrame:
    """Snapshot dimension; its key has no date, so it repeats on every date."""
    return silver_metadata.select(
        "media_id", "hashed_id", F.col("id").alias("source_id"),
        F.col("name").alias("media_title"), "duration",
        F.col("created").alias("created_at"), F.col("updated").alias("updated_at"),
        "status", F.col("type").alias("media_type"), "load_date",
        surrogate_key("media_id", "hashed_id").alias("media_surrogate_key"),
        run.ts.alias("processed_timestamp"))


def fact_engagement_curve(silver_curve: DataFrame, run: Run) -> DataFrame:
    return silver_curve.select(
        "media_id", "load_date", "second_index", "engagement", "engagement_value",
        "rewatch_value", "processed_timestamp",
        surrogate_key("media_id", "load_date", "second_index").alias("curve_surrogate_key"),
        run.ts.alias("load_timestamp"))


def fact_media_daily_stats(silver_daily: DataFrame, run: Run) -> DataFrame:
    """By-date fact; the key leaves out load_date, as overlapping loads repeat days."""
    return silver_daily.select(
        "media_id", "load_date", "stat_date", "load_count", "play_count", "hours_watched",
        "processed_timestamp",
        surrogate_key("media_id", "stat_date").alias("daily_surrogate_key"),
        run.ts.alias("load_timestamp"))


def dim_media_inventory(silver_inventory: DataFrame, run: Run) -> DataFrame:
    return silver_inventory.select(
        "source_id", "media_id", "media_title", "duration", "created_at", "updated_at",
        "status", "media_type", "archived", "folder_name", "folder_hashed_id", "section",
        "thumbnail_url", "load_date", "processed_timestamp",
        surrogate_key("media_id", "load_date").alias("media_inventory_surrogate_key"),
        run.ts.alias("load_timestamp"))
