"""Which documents the raw area lacks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.paths import good_path, path_load_date, path_media_id

# What a media should have on every day: column, landed table.
EXPECTED = {"has_stats": "stats_docs", "has_metadata": "metadata_docs", "has_curve": "curve_docs",
            "has_daily": "daily_docs", "has_aggregated": "aggregate_docs"}


def missing_documents(landed: Mapping[str, DataFrame], inventory: DataFrame) -> DataFrame:
    """Each media's days, from the first to the last on which it is seen, that lack a document or listing.

    Only paths are read of the landed tables. Days on which nothing landed are
    filled in between a media's successive dates, so no calendar is joined.
    """
    columns = [*EXPECTED, "has_inventory"]
    seen = [landed[table].where(good_path("source_path")).select(
                path_media_id("source_path").alias("media_id"), path_load_date("source_path").alias("load_date"),
                F.lit(1 << bit).alias("found")) for bit, table in enumerate(EXPECTED.values())]
    seen.append(inventory.select("media_id", "load_date", F.lit(1 << len(EXPECTED)).alias("found")))
    days = reduce(DataFrame.unionByName, seen).groupBy("media_id", "load_date").agg(F.bit_or("found").alias("found"))

    following = F.lead("load_date").over(Window.partitionBy("media_id").orderBy("load_date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("load_date"))
    filled = days.withColumn("until", until).select(
        "media_id", "load_date", "found", F.explode(F.sequence("load_date", "until")).alias("day"))
    found = F.when(F.col("day") == F.col("load_date"), F.col("found")).otherwise(0)
    return (filled.select("media_id", F.col("day").alias("load_date"), found.alias("found"))
            .where(F.col("found") != (1 << len(columns)) - 1)
            .select("media_id", "load_date", *[(F.col("found").bitwiseAND(1 << bit) != 0).alias(name) for bit, name in enumerate(columns)]))
