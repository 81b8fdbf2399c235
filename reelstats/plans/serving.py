"""Serving queries: facts joined to the same-day media dimension.

The dimension is a snapshot per load date, so every join is on
(media_id, load_date). No side is forced to broadcast: the dimension grows
with media x days, and adaptive execution picks a broadcast only when the
measured side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.arrays import explode_curve, valid_days

KEY = ["media_id", "load_date"]

ENGAGEMENT_COLUMNS = ["media_id", "media_title", "duration", "status", "media_type",
                      "play_count", "play_rate", "engagement", "hours_watched", "visitors",
                      "load_date", "engagement_date", "surrogate_key", "load_timestamp"]


def titled_engagement(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Engagement fact with same-day title, duration, status and type, in no order: what reports build on."""
    attrs = dim.select(*KEY, "media_title", "duration", "status", "media_type")
    return fact.join(attrs, KEY, "left").select(*ENGAGEMENT_COLUMNS)


def media_engagement(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """``titled_engagement``, newest load date first."""
    return titled_engagement(fact, dim).orderBy(F.col("load_date").desc(), F.col("media_id").asc())


def engagement_curve(curve_fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per-second curve fact with the same-day title."""
    titles = dim.select(*KEY, "media_title")
    return (curve_fact.join(titles, KEY, "left")
            .select("media_id", "media_title", "load_date", "second_index", "engagement",
                    "engagement_value", "rewatch_value")
            .orderBy("media_id", "load_date", "second_index"))


def titled_curve_documents(bronze_curve: DataFrame, dim: DataFrame) -> DataFrame:
    """Current curve documents with their same-day title, one row per document."""
    titles = dim.select(*KEY, "media_title")
    docs = bronze_curve.select(*KEY, "engagement", "engagement_data", "rewatch_data")
    return docs.join(titles, KEY, "left")


def explode_titled_curve(titled_docs: DataFrame) -> DataFrame:
    """One row per second of titled curve documents (engagement_curve columns)."""
    rows = explode_curve(titled_docs, ["media_id", "media_title", "load_date", "engagement"])
    return rows.select("media_id", "media_title", "load_date", "second_index", "engagement",
                       "engagement_value", "rewatch_value")


def engagement_curve_from_documents(bronze_curve: DataFrame, dim: DataFrame) -> DataFrame:
    """``engagement_curve`` built from the current curve documents.

    The title is joined once per document, before the curve is exploded, so
    the shuffle moves one row per document instead of one per second.
    """
    return (explode_titled_curve(titled_curve_documents(bronze_curve, dim))
            .orderBy("media_id", "load_date", "second_index"))


DAILY_COLUMNS = ["media_id", "media_title", "load_date", "stat_date", "load_count", "play_count",
                 "hours_watched"]


def titled_daily_documents(bronze_daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Current daily documents with the title of their load date, one row per document."""
    titles = dim.select(*KEY, "media_title")
    return bronze_daily.select(*KEY, "records").join(titles, KEY, "left")


def explode_titled_daily(titled_docs: DataFrame) -> DataFrame:
    """One row per valid-dated day of titled daily documents (daily_stats columns)."""
    days = titled_docs.select(*KEY, "media_title", F.explode(valid_days("records")).alias("__r"))
    return days.select("media_id", "media_title", "load_date", F.col("__r.stat_date").alias("stat_date"),
                       F.col("__r.load_count").alias("load_count"),
                       F.col("__r.play_count").alias("play_count"),
                       F.col("__r.hours_watched").alias("hours_watched"))


def daily_stats_from_documents(bronze_daily: DataFrame, dim: DataFrame) -> DataFrame:
    """``daily_stats`` built from the current daily documents, titled before exploding."""
    return (explode_titled_daily(titled_daily_documents(bronze_daily, dim))
            .orderBy(F.col("stat_date").desc(), F.col("media_id").asc(), F.col("load_date").desc()))


def daily_stats(daily_fact: DataFrame, dim: DataFrame) -> DataFrame:
    """By-date fact with the title of its load date (not its stat date)."""
    titles = dim.select(*KEY, "media_title")
    return (daily_fact.join(titles, KEY, "left")
            .select("media_id", "media_title", "load_date", "stat_date", "load_count",
                    "play_count", "hours_watched")
            .orderBy(F.col("stat_date").desc(), F.col("media_id").asc(), F.col("load_date").desc()))


def media_inventory(inventory_dim: DataFrame) -> DataFrame:
    """Every inventory snapshot, most recently updated first."""
    return (inventory_dim
            .select("media_id", "media_title", "duration", "status", "media_type", "archived",
                    "folder_name", "section", "created_at", "updated_at", "load_date")
            .orderBy(F.col("updated_at").desc_nulls_last(), F.col("media_id").asc(),
                     F.col("load_date").asc()))
