"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstats.sources.layers import run_folder

#: Removes the shuffle files of a query when it ends; otherwise they stay until the driver happens to collect garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then read the table instead of repeating the work behind it,
    also after an executor was lost, and joins on it start from an exchange of
    their own, which adaptive execution can split where a key is hot. The
    table lives under the session's shared checkpoint folder. Nothing reads
    the shuffle files of the write again, so they go as soon as it is done.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"llm-{name}")
    usual = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, usual)
    return spark.read.schema(df.schema).parquet(path)
