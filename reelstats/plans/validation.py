"""Checks of landed documents, run before any layer is written.

Rejected items go to a quarantine table; the valid rest loads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.paths import good_path
from reelstats.operators.arrays import invalid_days
from reelstats.operators.sets import concat_batches
from reelstats.plans.bronze import current_documents

COLUMNS = ["dataset", "source_path", "ingested_at_utc", "position", "value", "reason"]


def bad_paths(name: str, docs: DataFrame) -> DataFrame:
    """Every landed row whose path is not raw/<dataset>/load_date=<date>/media_id=<id>/<file>."""
    return (docs.where(~good_path("source_path"))
            .select(F.lit(name).alias("dataset"), "source_path", "ingested_at_utc",
                    F.lit(None).cast("int").alias("position"),
                    F.col("source_path").alias("value"), F.lit("bad_path").alias("reason")))


def bad_daily_dates(daily_docs: DataFrame, name: str = "daily_docs") -> DataFrame:
    """Records of current daily documents whose date is not a valid YYYY-MM-DD."""
    cur = current_documents(daily_docs, "ingested_at_utc", "records")
    return (cur.select("source_path", "ingested_at_utc", F.explode(invalid_days("records")).alias("b"))
            .select(F.lit(name).alias("dataset"), "source_path", "ingested_at_utc",
                    F.col("b.position").cast("int").alias("position"),
                    F.col("b.value").alias("value"), F.lit("bad_date").alias("reason")))


def bad_paths_of(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Bad-path rows of all landed tables (``name -> DataFrame``)."""
    return concat_batches([bad_paths(name, df) for name, df in landed.items()]).select(*COLUMNS)


def raw_document_validation(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Rejected items of all landed tables (``name -> DataFrame``)."""
    parts = [bad_paths_of(landed)]
    if "daily_docs" in landed:
        parts.append(bad_daily_dates(landed["daily_docs"]).select(*COLUMNS))
    return concat_batches(parts).select(*COLUMNS)
