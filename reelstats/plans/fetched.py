"""From listed media to loaded tables: ask for their documents, land the answers, load them.

The answers come from a stored response table, so a load can be repeated and
checked without calling the document service again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions.records import parse_body
from reelstats.functions.times import strict_date
from reelstats.operators.current import keep_first
from reelstats.plans import catalog, refresh
from reelstats.plans.layers import Warehouse
from reelstats.plans.run import Run
from reelstats.sources.api import DATASETS, stamp_documents, write_raw_documents
from reelstats.sources.landed import read_fetched

ANSWER_KEY = ["load_date", "media_id", "dataset"]
ANSWERS = "document_answers"
QUARANTINE = "quarantine_document_answers"


def keyed_fetch(inventory: DataFrame, responses: DataFrame) -> DataFrame:
    """The answer for each dataset of each media listed on a date that has responses.

    Of several answers the latest counts, so a later success replaces a
    failure. What was never answered has status 404 and no body.
    """
    stored = responses.withColumn("load_date", strict_date("load_date"))
    answers = keep_first(stored, ANSWER_KEY, [F.col("fetched_at").desc_nulls_last(), F.col("response_id").desc()])
    asked = (inventory.select("load_date", "media_id")
             .join(stored.select("load_date").distinct(), "load_date", "left_semi")
             .select("load_date", "media_id", F.explode(F.array(*map(F.lit, DATASETS))).alias("dataset")))
    return (asked.join(answers.select(*ANSWER_KEY, "status", "body"), ANSWER_KEY, "left")
            .select(*ANSWER_KEY, F.coalesce("status", F.lit(404)).alias("status"), "body"))


def failed() -> Column:
    """Whether an answer is refused, or its body is not the JSON its dataset has: an array of days, else an object."""
    kind = F.when(F.col("dataset") == "media_daily_stats", "ARRAY<").otherwise("OBJECT<")
    fits = F.schema_of_variant(parse_body("body")).startswith(kind)
    return ~F.coalesce((F.col("status") == 200) & fits, F.lit(False))


def fetch_and_load(spark: SparkSession, answers: DataFrame, listing_pages: DataFrame,
                   warehouse: Warehouse, run: Run | None = None) -> DataFrame:
    """Land and load the dates whose answers are all good, and report on every date.

    A date with a failed answer loads nothing; its failures go to a quarantine
    table. A date is committed to the run log after its tables are written and
    is not loaded again. The serving tables are registered at the end.
    """
    run = run or Run()
    # Stored once: everything below starts from the same answers.
    judged = answers.withColumn("failed", failed())
    warehouse.write(ANSWERS, judged)
    stored = warehouse.read(ANSWERS, judged.schema)
    warehouse.write(QUARANTINE, stored.where("failed"))
    dates = (stored.groupBy("load_date")
             .agg(F.count("*").alias("asked"), F.count_if("failed").alias("failed"))
             .withColumn("committed", F.col("failed") == 0))

    done = refresh.committed_checkpoints(spark, None, warehouse).select(F.to_date("last_load_date").alias("load_date"))
    # Calendar days: a short list.
    days = [r["load_date"] for r in dates.where("committed").join(done, "load_date", "left_anti").collect()]
    if days:
        good = stored.where(F.col("load_date").isin(days))
        write_raw_documents(stamp_documents(good, F.col("load_date"), run.started_at), warehouse.root)
        landed = {name: read_fetched(spark, warehouse.root, name) for name in schemas.LANDED}
        refresh.load_dates(spark, landed, listing_pages, warehouse, days, run)
        refresh.commit(spark, warehouse, spark.createDataFrame([(d,) for d in days], "load_date date"), run)
    catalog.register_tables(spark, warehouse, location=warehouse.path("_catalog"))

    loaded = dates.where("committed")
    fact = warehouse.read("fact_media_engagement", refresh.layer_schemas(spark)["fact_media_engagement"])
    counts = (refresh.gold_counts(spark, warehouse, loaded)
              .join(fact.groupBy("load_date").agg(F.sum("play_count").alias("play_count")), "load_date", "left"))
    return (dates.join(counts, "load_date", "left")
            .select(*dates.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts.columns[1:]]))
