"""How the parts of the media library perform."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.current import keep_first


def library_performance(inventory: DataFrame, fact: DataFrame) -> DataFrame:
    """Media and their engagement per section, per folder and for the whole library.

    Each listed media counts once, where its newest listing puts it and with
    its newest engagement figures. NULL is a section or folder of its own.
    """
    newest = [F.desc("load_date")]
    listed = keep_first(inventory.select("media_id", "load_date", "folder_hashed_id", "folder_name", "section"), ["media_id"], newest)
    figures = keep_first(fact.select("media_id", "load_date", "play_count", "visitors", "hours_watched", "play_rate", "engagement"),
                         ["media_id"], newest).drop("load_date")

    def total(column: str, kind: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)

    parts = listed.join(figures, "media_id", "left").rollup("folder_hashed_id", "section").agg(
        F.grouping_id().alias("summed_over"), F.max(F.struct("load_date", "folder_name")).alias("name"), F.count("*").alias("media_count"),
        total("play_count", "long"), total("visitors", "long"), total("hours_watched", "double"),
        F.avg("play_rate").alias("avg_play_rate"), F.avg("engagement").alias("avg_engagement"))
    whole = F.col("summed_over") == 3
    of_folder = F.max("name").over(Window.partitionBy(whole, "folder_hashed_id"))  # sections bear their folder's newest name
    return parts.select(
        F.when(whole, "library").when(F.col("summed_over") == 1, "folder").otherwise("section").alias("level"),
        "folder_hashed_id", F.when(~whole, of_folder["folder_name"]).alias("folder_name"), "section",
        "media_count", "play_count", "visitors", "hours_watched", "avg_play_rate", "avg_engagement")
