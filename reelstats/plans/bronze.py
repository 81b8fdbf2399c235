"""Bronze layer: the current landed document per media and load date.

The file path fixes each document's media id and load date; the body's own
stamps are ignored. When a path was landed more than once (same-day reruns,
exact copies), the landing with the newest ``ingested_at_utc`` is current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.paths import good_path, path_load_date, path_media_id
from reelstats.functions.times import parse_utc_instant
from reelstats.operators.current import keep_first
from reelstats.plans.run import Run

KEY = ["media_id", "load_date"]

# What decides between landings of one path with equal times, by landed table: the greater value is current.
TIE_BREAKERS = {
    "stats_docs": ["play_count", "visitors", "ingested_at_utc", "play_rate", "engagement", "hours_watched"],
    "metadata_docs": ["ingested_at_utc", "updated", "name", "id", "hashed_id", "duration", "created", "status", "type"],
    "curve_docs": ["ingested_at_utc", "engagement", "engagement_data", "rewatch_data"],
    "daily_docs": ["ingested_at_utc", "records"],
    "aggregate_docs": ["ingested_at_utc", "stats", "id", "hashed_id", "name"],
}


def keyed_from_path(docs: DataFrame) -> DataFrame:
    """Rows with a well-formed path, media_id and load_date taken from it."""
    return (docs.where(good_path("source_path"))
            .withColumn("media_id", path_media_id("source_path"))
            .withColumn("load_date", path_load_date("source_path")))


def newest_first(*tie_breakers: str) -> list[Column]:
    """Newest landing first (unreadable or NULL time last), then tie-breakers."""
    return ([parse_utc_instant("ingested_at_utc").desc_nulls_last()]
            + [F.col(c).desc_nulls_last() for c in tie_breakers])


def current_documents(docs: DataFrame, *tie_breakers: str) -> DataFrame:
    """One row per (media_id, load_date): the current landing of its path."""
    return keep_first(keyed_from_path(docs), KEY, newest_first(*tie_breakers))


def bronze_media_stats(stats_docs: DataFrame, run: Run) -> DataFrame:
    cur = current_documents(stats_docs, *TIE_BREAKERS["stats_docs"])
    return cur.select("media_id", "load_date", "ingested_at_utc", "play_count", "play_rate",
                      "engagement", "hours_watched", "visitors",
                      run.ts.alias("ingestion_timestamp"))


def bronze_media_metadata(metadata_docs: DataFrame, run: Run) -> DataFrame:
    cur = current_documents(metadata_docs, *TIE_BREAKERS["metadata_docs"])
    return cur.select("media_id", "load_date", "ingested_at_utc", "id", "hashed_id", "name",
                      "duration", "created", "updated", "status", "type",
                      run.ts.alias("ingestion_timestamp"))


def bronze_engagement_curve(curve_docs: DataFrame, run: Run) -> DataFrame:
    cur = current_documents(curve_docs, *TIE_BREAKERS["curve_docs"])
    return cur.select("media_id", "load_date", "ingested_at_utc", "engagement",
                      "engagement_data", "rewatch_data", run.ts.alias("ingestion_timestamp"))


def bronze_daily_stats(daily_docs: DataFrame, run: Run) -> DataFrame:
    cur = current_documents(daily_docs, *TIE_BREAKERS["daily_docs"])
    return cur.select("media_id", "load_date", "ingested_at_utc", "records",
                      run.ts.alias("ingestion_timestamp"))


def bronze_aggregated_stats(aggregate_docs: DataFrame, run: Run) -> DataFrame:
    cur = current_documents(aggregate_docs, *TIE_BREAKERS["aggregate_docs"])
    return cur.select("media_id", "load_date", "ingested_at_utc", "id", "hashed_id", "name",
                      "stats", run.ts.alias("ingestion_timestamp"))


def bronze_media_inventory(inventory_pages: DataFrame, run: Run) -> DataFrame:
    """Landed inventory pages (see ``ingest.land_inventory``) with the run time."""
    return inventory_pages.select("project_id", "request_id", "ingested_at_utc",
                                  "record_count", "page", "records", "load_date",
                                  run.ts.alias("ingestion_timestamp"))
