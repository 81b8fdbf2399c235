"""Silver layer: typed, flat, one row per grain key, from the bronze tables.

Bronze already holds one document per (media_id, load_date), so these
builders are narrow: no shuffle except the inventory's per-media choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.times import parse_utc_instant
from reelstats.operators.arrays import explode_curve, valid_days
from reelstats.operators.current import keep_first
from reelstats.plans.run import Run


def silver_media_stats(bronze: DataFrame, run: Run) -> DataFrame:
    return bronze.select("media_id", "load_date",
                         parse_utc_instant("ingested_at_utc").alias("ingested_at_utc"),
                         "play_count", "play_rate", "engagement", "hours_watched", "visitors",
                         run.ts.alias("processed_timestamp"))


def silver_media_metadata(bronze: DataFrame, run: Run) -> DataFrame:
    return bronze.select("media_id", "load_date",
                         parse_utc_instant("ingested_at_utc").alias("ingested_at_utc"),
                         "id", "hashed_id", "name", "duration",
                         parse_utc_instant("created").alias("created"),
                         parse_utc_instant("updated").alias("updated"),
                         "status", "type", run.ts.alias("processed_timestamp"))


def silver_engagement_curve(bronze: DataFrame, run: Run) -> DataFrame:
    """One row per second of each curve; rewatch values aligned by position."""
    rows = explode_curve(bronze, ["media_id", "load_date", "engagement"])
    return rows.select("media_id", "load_date", "second_index", "engagement",
                       "engagement_value", "rewatch_value",
                       run.ts.alias("processed_timestamp"))


def silver_daily_stats(bronze: DataFrame, run: Run) -> DataFrame:
    """One row per valid-dated day of each daily document."""
    rows = bronze.select("media_id", "load_date", F.explode(valid_days("records")).alias("__r"))
    return rows.select("media_id", "load_date", F.col("__r.stat_date").alias("stat_date"),
                       F.col("__r.load_count").alias("load_count"),
                       F.col("__r.play_count").alias("play_count"),
                       F.col("__r.hours_watched").alias("hours_watched"),
                       run.ts.alias("processed_timestamp"))


def silver_daily_stats_latest(silver_daily: DataFrame) -> DataFrame:
    """Each (media_id, stat_date) once, from the newest load date reporting it."""
    latest = keep_first(silver_daily, ["media_id", "stat_date"], [F.col("load_date").desc()])
    return latest.select("media_id", "stat_date", "load_date", "load_count", "play_count",
                         "hours_watched")


def silver_aggregated_stats(bronze: DataFrame, run: Run) -> DataFrame:
    return bronze.select("media_id", F.col("id").alias("source_id"), "hashed_id",
                         F.col("name").alias("media_title"),
                         F.col("stats.pageLoads").alias("page_loads"),
                         F.col("stats.visitors").alias("visitors"),
                         F.col("stats.percentOfVisitorsClickingPlay").alias("percent_visitors_clicking_play"),
                         F.col("stats.plays").alias("plays"),
                         F.col("stats.averagePercentWatched").alias("average_percent_watched"),
                         "load_date", run.ts.alias("processed_timestamp"))


def silver_media_inventory(bronze_inventory: DataFrame, run: Run) -> DataFrame:
    """One row per listed media and load date from the landed inventory pages.

    A media listed twice on one date keeps the record of the later-fetched
    document (then the later request, page and position).
    """
    recs = bronze_inventory.select("load_date", "ingested_at_utc", "request_id", "page",
                                   F.posexplode("records").alias("position", "r"))
    recs = recs.where(F.col("r.hashed_id").isNotNull()).withColumn("media_id", F.col("r.hashed_id"))
    chosen = keep_first(recs, ["media_id", "load_date"],
                        [F.col("ingested_at_utc").desc_nulls_last(), F.col("request_id").desc(),
                         F.col("page").desc(), F.col("position").desc()])
    return chosen.select(F.col("r.id").alias("source_id"), "media_id",
                         F.col("r.name").alias("media_title"),
                         F.col("r.duration").alias("duration"),
                         parse_utc_instant("r.created").alias("created_at"),
                         parse_utc_instant("r.updated").alias("updated_at"),
                         F.col("r.status").alias("status"),
                         F.col("r.type").alias("media_type"),
                         F.col("r.archived").alias("archived"),
                         F.col("r.folder.name").alias("folder_name"),
                         F.col("r.folder.hashed_id").alias("folder_hashed_id"),
                         F.col("r.section").alias("section"),
                         F.col("r.thumbnail.url").alias("thumbnail_url"),
                         "load_date", run.ts.alias("processed_timestamp"))
