"""Declared schemas of the landed inputs and of every layer table.

Reads never infer types: a day whose values happen to be whole numbers, or
whose arrays are empty, would otherwise change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

DOC_HEAD = [
    T.StructField("source_path", T.StringType()),
    T.StructField("media_id", T.StringType()),
    T.StructField("load_date", T.StringType()),
    T.StructField("ingested_at_utc", T.StringType()),
]

STATS_FIELDS = [
    T.StructField("play_count", T.LongType()),
    T.StructField("play_rate", T.DoubleType()),
    T.StructField("engagement", T.DoubleType()),
    T.StructField("hours_watched", T.DoubleType()),
    T.StructField("visitors", T.LongType()),
]

METADATA_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("hashed_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("created", T.StringType()),
    T.StructField("updated", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("type", T.StringType()),
]

CURVE_FIELDS = [
    T.StructField("engagement", T.DoubleType()),
    T.StructField("engagement_data", T.ArrayType(T.LongType())),
    T.StructField("rewatch_data", T.ArrayType(T.LongType())),
]

DAILY_RECORD = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("load_count", T.LongType()),
    T.StructField("play_count", T.LongType()),
    T.StructField("hours_watched", T.DoubleType()),
])

DAILY_FIELDS = [T.StructField("records", T.ArrayType(DAILY_RECORD))]

AGGREGATE_STATS = T.StructType([
    T.StructField("pageLoads", T.LongType()),
    T.StructField("visitors", T.LongType()),
    T.StructField("percentOfVisitorsClickingPlay", T.DoubleType()),
    T.StructField("plays", T.LongType()),
    T.StructField("averagePercentWatched", T.DoubleType()),
])

AGGREGATE_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("hashed_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("stats", AGGREGATE_STATS),
]

STATS_DOCS = T.StructType(DOC_HEAD + STATS_FIELDS)
METADATA_DOCS = T.StructType(DOC_HEAD + METADATA_FIELDS)
CURVE_DOCS = T.StructType(DOC_HEAD + CURVE_FIELDS)
DAILY_DOCS = T.StructType(DOC_HEAD + DAILY_FIELDS)
AGGREGATE_DOCS = T.StructType(DOC_HEAD + AGGREGATE_FIELDS)

LISTING_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("load_date", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PROBE_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("media_id", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("load_date", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

RUN_CHECKPOINTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("last_successful_run_utc", T.StringType()),
    T.StructField("last_load_date", T.StringType()),
])

# One listed media record of the inventory listing, as landed in the raw area.
INVENTORY_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("hashed_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("updated", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("section", T.StringType()),
    T.StructField("thumbnail", T.StructType([T.StructField("url", T.StringType())])),
    T.StructField("folder", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("hashed_id", T.StringType()),
    ])),
])

# Landed inventory: one row per page read of the landed listing request, so
# no row grows with the size of a project.
INVENTORY_PAGES = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("ingested_at_utc", T.TimestampType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("records", T.ArrayType(INVENTORY_RECORD)),
    T.StructField("load_date", T.DateType()),
])

# Landed documents by table name: (dataset folder name, schema).
LANDED = {
    "stats_docs": ("media_stats", STATS_DOCS),
    "metadata_docs": ("media_metadata", METADATA_DOCS),
    "curve_docs": ("media_engagement_curve", CURVE_DOCS),
    "daily_docs": ("media_daily_stats", DAILY_DOCS),
    "aggregate_docs": ("media_aggregated_stats", AGGREGATE_DOCS),
}

MEDIA_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("media_id", T.StringType()),
    T.StructField("load_date", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# JSON documents whose fields grow from one load date to the next.
GROWING_DOCS = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("load_date", T.StringType()),
    T.StructField("media_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

STORED_RESPONSES = {
    "media_responses": MEDIA_RESPONSES,
    "growing_docs": GROWING_DOCS,
    "listing_pages": LISTING_PAGES,
    "probe_pages": PROBE_PAGES,
    "run_checkpoints": RUN_CHECKPOINTS,
}
