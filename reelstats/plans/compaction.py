"""Compaction of the landing area: one current document for each path, in few files.

Reruns land a path again and leave the older document behind. A compaction
writes only the current ones into a folder of its own, laid out like any landed
folder, so every job can read it in place of the landings. It counts only once
all its tables are there and it is named in the log of compactions: a run that
stops earlier has changed nothing, and the next one starts anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.times import parse_utc_instant
from reelstats.operators.current import keep_first
from reelstats.operators.sets import concat_batches
from reelstats.plans.bronze import KEY, TIE_BREAKERS, keyed_from_path, newest_first
from reelstats.plans.layers import Warehouse
from reelstats.plans.refresh import run_together
from reelstats.sources.landed import read_landed
from reelstats.sources.layers import write_layer

LOG = "compactions"
LOG_SCHEMA = "folder string, compacted_at timestamp"
#: The date in a document's path; its own ``load_date`` column is kept as it landed.
PARTITION = "landed_date"


def current_landings(docs: DataFrame, name: str) -> DataFrame:
    """The current landing of each path, with every column as it landed and the date of its path."""
    landed = keyed_from_path(docs.select("source_path", F.struct("*").alias("landed"), *[
        F.col(c) for c in docs.columns if c not in ("source_path", *KEY)]))
    return keep_first(landed, KEY, newest_first(*TIE_BREAKERS[name])).select("landed.*", F.col("load_date").alias(PARTITION))


def add_landings(docs: DataFrame, folder: str, name: str) -> None:
    """Land more documents in a compacted folder; each competes with the one kept for its path."""
    rows = keyed_from_path(docs).select("source_path", F.col("load_date").alias(PARTITION)).distinct()
    write_layer(docs.join(rows, "source_path").select(*docs.columns, PARTITION), f"{folder}/{name}.parquet",
                mode="append", partition_by=PARTITION)


def latest_compaction(warehouse: Warehouse) -> str | None:
    """The folder of the newest complete compaction."""
    newest = warehouse.read(LOG, _log_schema(warehouse.spark)).orderBy(F.desc("compacted_at")).first()
    return newest and newest["folder"]


def _log_schema(spark: SparkSession):
    return spark.createDataFrame([], LOG_SCHEMA).schema


def compact(spark: SparkSession, landed: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Write a compaction of all landed tables and report landings and documents per dataset and load date."""
    folder = warehouse.path(f"landed/run={uuid.uuid4().hex}")
    run_together({name: (lambda name=name, docs=docs: write_layer(
        current_landings(docs, name), f"{folder}/{name}.parquet", partition_by=PARTITION)) for name, docs in landed.items()})
    log = spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("compacted_at"))
    warehouse.write(LOG, log, mode="append", partition_by=None)

    parts = []
    for name, docs in landed.items():
        landings = keyed_from_path(docs.select("source_path")).groupBy("load_date").agg(F.count("*").alias("landings"))
        kept = keyed_from_path(read_landed(spark, folder, name).select("source_path", "ingested_at_utc")).groupBy("load_date").agg(
            F.count("*").alias("documents"), F.min(parse_utc_instant("ingested_at_utc")).alias("earliest_current_at"))
        parts.append(landings.join(kept, "load_date").select(
            F.lit(name).alias("dataset"), "load_date", "landings", "documents",
            (F.col("landings") - F.col("documents")).alias("superseded"), "earliest_current_at"))
    return concat_batches(parts)
