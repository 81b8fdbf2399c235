"""Full and incremental refreshes: landed documents through every layer.

A refresh checks its inputs and quarantines rejected items before the first
layer write, replaces (never appends) the partitions of the dates it loads,
and commits a run checkpoint only after every table is written. A restart
after a failure simply repeats the same writes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats import schemas
from reelstats.functions.paths import path_load_date
from reelstats.functions.times import strict_date
from reelstats.operators.sets import concat_batches
from reelstats.plans import bronze, gold, ingest, silver, validation
from reelstats.plans.layers import ALL_TABLES, BRONZE_SOURCE, Warehouse
from reelstats.plans.run import Run
from reelstats.sources.layers import write_layer

RUN_LOG = "run_log"
# Each holds one kind of rejected row by load date; the validation and failure jobs keep tables of their own.
QUARANTINE = "quarantine_load_rejects"
FETCH_QUARANTINE = "quarantine_listing_failures"
RAW_INVENTORY = "raw/media_inventory"

GOLD_COUNTS = {
    "fact_media_engagement": "engagement_rows",
    "dim_media": "dim_rows",
    "fact_engagement_curve": "curve_rows",
    "fact_media_daily_stats": "daily_rows",
    "dim_media_inventory": "inventory_rows",
}

BRONZE_BUILDERS = {
    "bronze_media_stats": bronze.bronze_media_stats,
    "bronze_media_metadata": bronze.bronze_media_metadata,
    "bronze_engagement_curve": bronze.bronze_engagement_curve,
    "bronze_daily_stats": bronze.bronze_daily_stats,
    "bronze_aggregated_stats": bronze.bronze_aggregated_stats,
}

# silver table -> (bronze table, builder); gold table -> (silver table, builder)
SILVER_BUILDERS = {
    "silver_media_stats": ("bronze_media_stats", silver.silver_media_stats),
    "silver_media_metadata": ("bronze_media_metadata", silver.silver_media_metadata),
    "silver_engagement_curve": ("bronze_engagement_curve", silver.silver_engagement_curve),
    "silver_daily_stats": ("bronze_daily_stats", silver.silver_daily_stats),
    "silver_aggregated_stats": ("bronze_aggregated_stats", silver.silver_aggregated_stats),
    "silver_media_inventory": ("bronze_media_inventory", silver.silver_media_inventory),
}
GOLD_BUILDERS = {
    "fact_media_engagement": ("silver_media_stats", gold.fact_media_engagement),
    "dim_media": ("silver_media_metadata", gold.dim_media),
    "fact_engagement_curve": ("silver_engagement_curve", gold.fact_engagement_curve),
    "fact_media_daily_stats": ("silver_daily_stats", gold.fact_media_daily_stats),
    "dim_media_inventory": ("silver_media_inventory", gold.dim_media_inventory),
}

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("last_successful_run_utc", T.StringType()),
    T.StructField("last_load_date", T.StringType()),
])


def landed_source(table: str) -> str:
    """The landed table that a layer table is built from."""
    for builders in (GOLD_BUILDERS, SILVER_BUILDERS):
        table = builders[table][0] if table in builders else table
    return BRONZE_SOURCE.get(table, "listing_pages")


_SCHEMAS: dict[str, T.StructType] = {}


def layer_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Declared schema of each of the seventeen layer tables.

    Derived once from the builders' plans over empty inputs, so a table's
    schema is always what its builder writes.
    """
    if _SCHEMAS:
        return _SCHEMAS
    run = Run()
    empty = {name: spark.createDataFrame([], s) for name, (_, s) in schemas.LANDED.items()}
    lp = spark.createDataFrame([], schemas.LISTING_PAGES)
    plans: dict[str, DataFrame] = {}
    for t, b in BRONZE_BUILDERS.items():
        plans[t] = b(empty[BRONZE_SOURCE[t]], run)
    plans["bronze_media_inventory"] = bronze.bronze_media_inventory(
        ingest.land_inventory(lp, materialize=False), run)
    for layer in (SILVER_BUILDERS, GOLD_BUILDERS):
        for t, (src, b) in layer.items():
            plans[t] = b(plans[src], run)
    _SCHEMAS.update({t: plans[t].schema for t in ALL_TABLES})
    return _SCHEMAS


def run_together(tasks: Mapping[str, Callable[[], None]], threads: int = 6) -> None:
    """Run independent table writes as concurrent Spark jobs.

    Each task is submitted from its own driver thread, so small tables of one
    layer share the cluster instead of waiting for each other. The first
    failure is raised after the other tasks finish.
    """
    if len(tasks) <= 1 or threads <= 1:
        for task in tasks.values():
            task()
        return
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    for name, fut in futures.items():
        exc = fut.exception()
        if exc is not None:
            raise RuntimeError(f"writing {name} failed") from exc


def check_inputs(inputs: Mapping[str, DataFrame]) -> None:
    """Fail before any write when an input cannot be listed or has no files.

    Listing the files is driver-side metadata work; no data is read.
    """
    for name, df in inputs.items():
        try:
            files = df.inputFiles()
        except Exception as exc:
            raise RuntimeError(f"input {name} cannot be read") from exc
        if not files and not df.isLocal():
            raise RuntimeError(f"input {name} has no files")


def _on_dates(df: DataFrame, day: F.Column, dates: Sequence[date]) -> DataFrame:
    return df.where(day.isin(list(dates)))


def _landed_on_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Landed documents of ``dates``, by the load date in their path wherever they lie."""
    return df.where(path_load_date("source_path").isin(list(dates)))


def load_dates(spark: SparkSession, landed: Mapping[str, DataFrame],
               listing_pages: DataFrame | None, warehouse: Warehouse,
               dates: Sequence[date], run: Run) -> None:
    """Build and write every layer table for ``dates`` (partitions replaced).

    ``dates`` is a short list of calendar days: it becomes a literal filter,
    which prunes partitions of a partitioned landing area.
    """
    dates = sorted(set(dates))
    if not dates:
        return
    check_inputs({**landed, **({"listing_pages": listing_pages} if listing_pages is not None else {})})
    sch = layer_schemas(spark)
    picked = {name: _landed_on_dates(df, dates) for name, df in landed.items()}

    # 1. Check inputs and quarantine rejected items before any layer write. A path
    # with no readable date belongs to no load, so of other dates' documents the
    # paths are read, but nothing else.
    bad_paths = validation.bad_paths_of(landed).withColumn("load_date", path_load_date("source_path"))
    bad_days = validation.bad_daily_dates(picked["daily_docs"]).withColumn("load_date", path_load_date("source_path"))
    undated_or_loaded = F.col("load_date").isNull() | F.col("load_date").isin(dates)
    warehouse.write(QUARANTINE, concat_batches([bad_paths.where(undated_or_loaded), bad_days]), dates=dates)
    if listing_pages is not None:
        lp = _on_dates(listing_pages, strict_date("load_date"), dates)
        listing = ingest.read_listing(lp)
        warehouse.write(FETCH_QUARANTINE, ingest.failed_listings(listing), dates=dates)
        # 2. Land the inventory documents in the raw area (JSON Lines by date).
        write_layer(ingest.landed_pages(listing), warehouse.path(RAW_INVENTORY), fmt="json", dates=dates)

    # 3. Bronze from the landed documents.
    def bronze_task(table, builder):
        return lambda: warehouse.write(table, builder(picked[BRONZE_SOURCE[table]], run), dates=dates)

    tasks = {t: bronze_task(t, b) for t, b in BRONZE_BUILDERS.items()}
    if listing_pages is not None:
        raw_inv = (spark.read.schema(schemas.INVENTORY_PAGES).json(warehouse.path(RAW_INVENTORY))
                   .where(F.col("load_date").isin(dates)))
        tasks["bronze_media_inventory"] = lambda: warehouse.write(
            "bronze_media_inventory", bronze.bronze_media_inventory(raw_inv, run), dates=dates)
    run_together(tasks)

    # 4. Silver from stored bronze, gold from stored silver.
    def layer_task(table, src, builder):
        def task():
            stored = warehouse.read(src, sch[src]).where(F.col("load_date").isin(dates))
            # The inventory's choice per media deals its rows anew; all others stay by date, as they are stored.
            warehouse.write(table, builder(stored, run), dates=dates, gather=table == "silver_media_inventory")
        return task

    for layer in (SILVER_BUILDERS, GOLD_BUILDERS):
        run_together({t: layer_task(t, src, b) for t, (src, b) in layer.items()})


def gold_counts(spark: SparkSession, warehouse: Warehouse, dates: DataFrame) -> DataFrame:
    """Rows per load date of the five gold tables, 0 where a table has none."""
    sch = layer_schemas(spark)
    out = dates.select("load_date")
    for table, col in GOLD_COUNTS.items():
        counts = (warehouse.read(table, sch[table]).groupBy("load_date")
                  .agg(F.count(F.lit(1)).alias(col)))
        out = out.join(counts, "load_date", "left")
    return out.select("load_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in GOLD_COUNTS.values()])


def committed_checkpoints(spark: SparkSession, seed: DataFrame | None,
                          warehouse: Warehouse) -> DataFrame:
    """The run log: seed checkpoints plus those this warehouse has committed."""
    log = warehouse.read(RUN_LOG, RUN_LOG_SCHEMA)
    return log if seed is None else seed.select(*RUN_LOG_SCHEMA.fieldNames()).unionByName(log)


def commit(spark: SparkSession, warehouse: Warehouse, dates: DataFrame, run: Run) -> None:
    """Append one checkpoint row per loaded date, after every table is written."""
    at = run.started_at.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    epoch_s = int(run.started_at.timestamp())
    rows = dates.select(
        (F.lit(epoch_s).cast("long") * 100000 + F.datediff("load_date", F.lit("1970-01-01").cast("date")))
        .alias("run_id"),
        F.lit(at).alias("last_successful_run_utc"),
        F.col("load_date").cast("string").alias("last_load_date"))
    warehouse.write(RUN_LOG, rows, mode="append", partition_by=None)


def full_refresh(spark: SparkSession, landed: Mapping[str, DataFrame],
                 listing_pages: DataFrame | None, warehouse: Warehouse,
                 load_date: date | None = None, run: Run | None = None) -> DataFrame:
    """Build every table for one load date (default: the newest landed one).

    Returns one row per table: table_name, load_date, rows written.
    """
    run = run or Run()
    if load_date is None:
        load_date = ingest.latest_load_date(landed["stats_docs"]).first()["load_date"]
    load_dates(spark, landed, listing_pages, warehouse, [load_date], run)
    sch = layer_schemas(spark)
    parts = [warehouse.read(t, sch[t]).where(F.col("load_date") == F.lit(load_date))
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), F.lit(load_date).alias("load_date"), "rows")
             for t in ALL_TABLES]
    return concat_batches(parts)


def incremental_refresh(spark: SparkSession, landed: Mapping[str, DataFrame],
                        listing_pages: DataFrame | None, seed_checkpoints: DataFrame | None,
                        warehouse: Warehouse, run: Run | None = None) -> DataFrame:
    """Load every pending load date through all layers, then commit.

    Returns one row per date loaded by this run with its gold row counts.
    Dates already committed are not loaded again, so a second run is a no-op.
    """
    run = run or Run()
    log = committed_checkpoints(spark, seed_checkpoints, warehouse)
    pending = ingest.pending_load_dates(landed["stats_docs"], log)
    # The pending dates are calendar days: a short list, fixed for this run.
    days = sorted(r["load_date"] for r in pending.collect())
    day_rows = spark.createDataFrame([(d,) for d in days], "load_date date")
    load_dates(spark, landed, listing_pages, warehouse, days, run)
    report = gold_counts(spark, warehouse, day_rows)
    result = warehouse.path(f"reports/incremental/run={int(run.started_at.timestamp() * 1e6)}")
    report.write.mode("overwrite").parquet(result)
    commit(spark, warehouse, day_rows, run)
    return spark.read.parquet(result).select("load_date", *GOLD_COUNTS.values())
