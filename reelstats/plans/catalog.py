"""Serving tables registered in the session catalog over their stored folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.sets import concat_batches
from reelstats.plans.layers import Warehouse
from reelstats.plans.refresh import layer_schemas
from reelstats.sources.layers import exists

DATABASE = "media_analytics"
PARTITION_COLUMN = "load_date"

# Catalog name -> stored layer table.
SERVING_TABLES = {
    "bronze_media_stats": "bronze_media_stats",
    "silver_media_stats": "silver_media_stats",
    "gold_fact_media_engagement": "fact_media_engagement",
    "dim_media": "dim_media",
    "gold_fact_engagement_curve": "fact_engagement_curve",
    "gold_fact_media_daily_stats": "fact_media_daily_stats",
    "gold_dim_media_inventory": "dim_media_inventory",
}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_tables(spark: SparkSession, warehouse: Warehouse,
                    database: str = DATABASE, location: str | None = None) -> DataFrame:
    """Create the database if absent; drop and re-create each serving table.

    Each table has its declared columns over its stored folder, partitioned by
    load date, with every stored partition recovered. No data is read or
    written, and a table without any rows registers like the others. Returns
    one row per registered table: database, table_name, partition_column.
    """
    declared = layer_schemas(spark)
    db_loc = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{db_loc}")
    for name, stored in SERVING_TABLES.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in declared[stored].fields)
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}) USING {warehouse.fmt} "
                  f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {_quote(warehouse.path(stored))}")
        if exists(spark, warehouse.path(stored)):
            recover_partitions(spark, database, name)
    return registered_tables(spark, database)


def recover_partitions(spark: SparkSession, database: str, table: str) -> None:
    """Make every stored load-date partition of a table visible."""
    spark.sql(f"ALTER TABLE `{database}`.`{table}` RECOVER PARTITIONS")


def registered_tables(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """The serving tables present in ``database`` with their partition column."""
    shown = spark.sql(f"SHOW TABLES IN `{database}`").where(~F.col("isTemporary"))
    names = spark.createDataFrame([(n,) for n in SERVING_TABLES], "tableName string")
    return (shown.join(names, "tableName", "left_semi")
            .select(F.lit(database).alias("database"), F.col("tableName").alias("table_name"),
                    F.lit(PARTITION_COLUMN).alias("partition_column")))


def table_row_counts(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """COUNT(*) of each registered serving table, one row per table."""
    parts = [spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name in SERVING_TABLES]
    return concat_batches(parts)
