"""What changed between successive snapshots: attribute versions, library changes, restated figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.times import parse_utc_instant
from reelstats.operators.current import keep_first
from reelstats.plans.bronze import KEY, keyed_from_path

ATTRIBUTES = ["media_title", "duration", "status", "media_type"]


def dim_media_history(dim: DataFrame) -> DataFrame:
    """Each run of equal successive snapshots of a media's attributes as one version with a validity range.

    ``valid_to`` is the first date of the next version and no longer part of
    this one. Dates without a snapshot end no version. All windows share one
    sort per media, whose rows are its load dates.
    """
    by_date = Window.partitionBy("media_id").orderBy("load_date")
    values = F.struct(*ATTRIBUTES)
    rows = dim.select("media_id", "load_date", *ATTRIBUTES,
                      F.row_number().over(by_date).alias("number"),
                      F.count("*").over(Window.partitionBy("media_id")).alias("all"),
                      (~F.lag(values).over(by_date).eqNullSafe(values)).alias("starts"))
    next_date = F.lead("load_date").over(by_date)
    return rows.where("starts").select(
        "media_id", F.col("load_date").alias("valid_from"), next_date.alias("valid_to"),
        next_date.isNull().alias("is_current"), *ATTRIBUTES,
        (F.coalesce(F.lead("number").over(by_date), F.col("all") + 1) - F.col("number")).alias("snapshot_count"))


# What is compared of two listings' records of one media.
COMPARED = {"name": "name", "status": "status", "archived": "archived", "section": "section", "folder": "folder.name"}


def _change(attribute: str, old: Column, new: Column) -> Column:
    return F.when(~old.eqNullSafe(new), F.struct(F.lit(attribute).alias("attribute"), old.alias("old_value"), new.alias("new_value")))


def inventory_changes(inventory_pages: DataFrame) -> DataFrame:
    """Media added to, removed from or changed in a project's library since its previous listing.

    ``inventory_pages`` are the landed listings (see ``ingest.land_inventory``),
    so a failed listing removes nothing and an empty one removes all. Every
    record meets the other side by key: it stands as new on its own date and as
    old on the project's next one, which takes one grouping and no self-join.
    """
    of_project = Window.partitionBy("project_id").orderBy("load_date")
    dates = (inventory_pages.select("project_id", "load_date").distinct()  # a project's load dates: calendar days
             .select("project_id", "load_date", F.lag("load_date").over(of_project).alias("previous"),
                     F.lead("load_date").over(of_project).alias("next")))
    listed = inventory_pages.select("project_id", "load_date", "page", F.posexplode("records").alias("position", "r"))
    listed = keep_first(
        listed.where("r.hashed_id is not null").select(
            "project_id", "load_date", F.col("r.hashed_id").alias("media_id"), "page", "position",
            F.struct(*[F.col(f"r.{path}").cast("string").alias(name) for name, path in COMPARED.items()]).alias("values")),
        ["project_id", "load_date", "media_id"], [F.desc("page"), F.desc("position")])

    none = F.lit(None).cast(listed.schema["values"].dataType)
    sides = F.array(
        F.struct(F.col("load_date").alias("date"), F.col("previous").alias("before"), none.alias("old"), F.col("values").alias("new")),
        F.struct(F.col("next").alias("date"), F.col("load_date").alias("before"), F.col("values").alias("old"), none.alias("new")))
    paired = (listed.join(dates, ["project_id", "load_date"]).select("project_id", "media_id", F.explode(sides).alias("s"))
              .where("s.date is not null and s.before is not null")
              .groupBy("project_id", F.col("s.date").alias("load_date"), F.col("s.before").alias("previous_load_date"), "media_id")
              .agg(F.max("s.old").alias("old"), F.max("s.new").alias("new")))

    was, now = F.col("old").isNotNull(), F.col("new").isNotNull()
    in_both = F.array(*[_change(name, F.col(f"old.{name}"), F.col(f"new.{name}")) for name in COMPARED])
    presence = F.array(_change("listed", was.cast("string"), now.cast("string")))
    changes = F.array_compact(F.when(was & now, in_both).otherwise(presence))
    return (paired.select("project_id", "load_date", "previous_load_date", "media_id", F.explode(changes).alias("c"))
            .select("project_id", "load_date", "previous_load_date", "media_id", "c.*"))


def engagement_restatements(stats_docs: DataFrame) -> DataFrame:
    """Every later landing that altered the plays or visitors of a media's load date, with old and new values.

    Landings follow each other as in the bronze table, so the last revision's
    new values are the current ones. Copies of a landing count once.
    """
    figures = ["play_count", "visitors"]
    landings = keyed_from_path(stats_docs).select(*KEY, parse_utc_instant("ingested_at_utc").alias("restated_at"), *figures).distinct()
    in_order = Window.partitionBy(*KEY).orderBy(*[F.col(c).asc_nulls_first() for c in ["restated_at", *figures]])
    values = F.struct(*figures)
    altered = landings.withColumn("old", F.lag(values).over(in_order)).where(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(values))
    return altered.select(*KEY, F.row_number().over(in_order).alias("revision"), "restated_at",
                          F.col("old.play_count").alias("old_play_count"), F.col("play_count").alias("new_play_count"),
                          F.col("old.visitors").alias("old_visitors"), F.col("visitors").alias("new_visitors"))
