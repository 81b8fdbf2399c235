"""A Spark session configured the way the jobs are meant to run.

Adaptive execution re-plans joins from measured sizes (broadcasting only a
side that proved small), coalesces small shuffle partitions and splits skewed
ones. Dynamic partition overwrite makes every layer write replace just the
load dates it holds. The session time zone is UTC, so rendered times read as
the UTC instants they are.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def builder(app_name: str = "reelstats", **overrides: str) -> SparkSession.Builder:
    """A session builder with the recommended settings; ``overrides`` win.

    Keyword names use underscores for dots, e.g.
    ``builder(spark_sql_shuffle_partitions="2000")``.
    """
    b = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED.items():
        b = b.config(key, value)
    for key, value in overrides.items():
        b = b.config(key.replace("_", "."), value)
    return b
