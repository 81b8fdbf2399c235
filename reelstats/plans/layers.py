"""The seventeen layer tables of one warehouse and how each is built.

Each layer is built from the table of the layer before it as stored, so a
layer never recomputes the scans and shuffles of the one below.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.sources.layers import read_layer, write_layer

BRONZE = ["bronze_media_stats", "bronze_media_metadata", "bronze_engagement_curve",
          "bronze_daily_stats", "bronze_aggregated_stats", "bronze_media_inventory"]
SILVER = ["silver_media_stats", "silver_media_metadata", "silver_engagement_curve",
          "silver_daily_stats", "silver_aggregated_stats", "silver_media_inventory"]
GOLD = ["fact_media_engagement", "dim_media", "fact_engagement_curve",
        "fact_media_daily_stats", "dim_media_inventory"]
ALL_TABLES = BRONZE + SILVER + GOLD

# Landed table feeding each bronze table.
BRONZE_SOURCE = {
    "bronze_media_stats": "stats_docs",
    "bronze_media_metadata": "metadata_docs",
    "bronze_engagement_curve": "curve_docs",
    "bronze_daily_stats": "daily_docs",
    "bronze_aggregated_stats": "aggregate_docs",
}


@dataclass
class Warehouse:
    """Layer tables stored under one root folder, one sub-folder per table."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def write(self, table: str, df: DataFrame, mode: str = "replace",
              partition_by: str | None = "load_date", dates: Collection[date] = (),
              build: Callable[[DataFrame], DataFrame] | None = None, gather: bool = True) -> None:
        write_layer(df, self.path(table), mode=mode, fmt=self.fmt, partition_by=partition_by, dates=dates,
                    build=build, gather=gather)

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        return read_layer(self.spark, self.path(table), schema, fmt=self.fmt)
