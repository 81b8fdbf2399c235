"""The engagement fact maintained from landed statistics read as a stream.

Landings arrive in any order: a rerun's newer landing, or a late document of
an earlier load date, may come after the date was first built. The current
landing of a key is the greatest under a total order, which is associative
and idempotent, so each micro-batch only merges its own rows with the
currently kept row of each key it touches: it never rereads older landings.

Per micro-batch: its rows are added to the landing log as a part of its own, and
the tables are rebuilt for the load dates it touches from all that the log holds
for them. Once a date has many parts, its current rows are stored as well; later
batches read those and only the parts that came after, so what a batch reads
does not grow with the age of the log.

No batch rewrites what another one wrote, so a stop at any point loses nothing:
the batch that was interrupted runs again and logs its rows once more, which
changes no current landing. Stored current rows either are all there or are not
used. Parts that they cover are never read again and may be archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats import schemas
from reelstats.plans import bronze, gold, silver
from reelstats.plans.layers import Warehouse
from reelstats.plans.refresh import layer_schemas
from reelstats.plans.run import Run
from reelstats.sources.layers import subfolders

#: Landings of each batch, by load date and number of the part.
LOG = "_stream_landings"
#: Current landings of all parts up to a number, by load date and that number.
CURRENT = "_stream_current"
#: Parts of a load date after which its current landings are stored.
MOST_PARTS = 16
BRONZE = "bronze_media_stats"
FACT = "fact_media_engagement"


def _as_landed() -> list:
    """Landed columns rebuilt from a bronze row, so logged rows are ranked by
    the same rule as new landings."""
    return [
        F.concat(F.lit("raw/media_stats/load_date="), F.col("load_date").cast("string"),
                 F.lit("/media_id="), F.col("media_id"), F.lit("/media_stats.json")).alias("source_path"),
        "media_id", F.col("load_date").cast("string").alias("load_date"), "ingested_at_utc",
        "play_count", "play_rate", "engagement", "hours_watched", "visitors",
    ]


def _parts(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the parts that a load date has."""
    return [int(name.removeprefix("part=")) for name in subfolders(spark, folder) if name.startswith("part=")]


def _write_part(rows: DataFrame, path: str, number: int) -> None:
    (rows.withColumn("part", F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date", "part").parquet(path))


def merge_batch(spark: SparkSession, warehouse: Warehouse, batch: DataFrame) -> None:
    """Log one batch of landed statistics and rebuild the load dates it touches."""
    run, log, current = Run(), warehouse.path(LOG), warehouse.path(CURRENT)
    # The touched dates are the calendar days of one micro-batch: a short list.
    days = [r["d"] for r in bronze.keyed_from_path(batch).select(F.col("load_date").alias("d"))
            .distinct().collect()]
    if not days:
        return
    logged = {day: _parts(spark, f"{log}/load_date={day}") for day in days}
    covered = {day: max(_parts(spark, f"{current}/load_date={day}"), default=-1) for day in days}
    number = 1 + max(covered[day] if not logged[day] else max(covered[day], *logged[day]) for day in days)
    _write_part(bronze.bronze_media_stats(batch, run), log, number)

    recent = {day: [n for n in [*logged[day], number] if n > covered[day]] for day in days}
    schema = layer_schemas(spark)[BRONZE]
    landings = spark.read.schema(schema).option("basePath", log).parquet(
        *[f"{log}/load_date={day}/part={n}" for day in days for n in recent[day]]).select(*_as_landed())
    stored = [f"{current}/load_date={day}/part={covered[day]}" for day in days if covered[day] >= 0]
    if stored:
        landings = landings.unionByName(spark.read.schema(schema).option("basePath", current).parquet(*stored).select(*_as_landed()))
    warehouse.write(BRONZE, bronze.bronze_media_stats(landings, run))
    rebuilt = warehouse.read(BRONZE, schema).where(F.col("load_date").isin(days))
    warehouse.write(FACT, gold.fact_media_engagement(silver.silver_media_stats(rebuilt, run), run))
    full = [day for day in days if len(recent[day]) >= MOST_PARTS]
    if full:
        _write_part(rebuilt.where(F.col("load_date").isin(full)), current, number)


def start_engagement_stream(spark: SparkSession, source: str, warehouse: Warehouse,
                            checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream over the Parquet landing ``source``; it stops when caught up."""
    reader = spark.readStream.schema(schemas.STATS_DOCS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    return (stream.writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: merge_batch(spark, warehouse, df))
            .trigger(availableNow=True)
            .start())


def run_engagement_stream(spark: SparkSession, source: str, warehouse: Warehouse,
                          checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process all available landings, then return the maintained fact."""
    query = start_engagement_stream(spark, source, warehouse, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return warehouse.read(FACT, layer_schemas(spark)[FACT])
