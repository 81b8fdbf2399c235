"""Engagement metrics built from the curve and engagement facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.current import keep_first
from reelstats.operators.medians import exact_medians


def retention_dropoff(bronze_curve: DataFrame) -> DataFrame:
    """Each second's engagement as a share of second 0, and its fall from the last.

    Computed inside each curve document (second 0 and the previous second are
    positions of the same array), so no window, join or shuffle is needed.
    """
    points = F.transform(
        "engagement_data",
        lambda v, i: F.struct(
            i.cast("int").alias("second_index"),
            v.alias("engagement_value"),
            F.try_divide(v.cast("double"),
                         F.when(F.get(F.col("engagement_data"), 0) != 0,
                                F.get(F.col("engagement_data"), 0).cast("double"))).alias("retention"),
            F.when(i > 0, F.get(F.col("engagement_data"), i - 1) - v).alias("dropoff"),
        ),
    )
    return (bronze_curve.select("media_id", "load_date", F.explode(points).alias("__p"))
            .select("media_id", "load_date", "__p.*"))


def avg_watch_duration(fact: DataFrame) -> DataFrame:
    """Seconds watched per play; NULL without plays or hours."""
    per_play = F.when(F.col("play_count") != 0,
                      F.try_divide(F.col("hours_watched") * 3600.0, F.col("play_count")))
    return fact.select("media_id", "load_date", "play_count", "hours_watched",
                       per_play.alias("seconds_per_play"))


def play_increments(fact: DataFrame) -> DataFrame:
    """Plays, visitors and hours added since each media's previous load date.

    The engagement measures are running totals; their differences between
    consecutive snapshots can be summed across dates without counting plays
    twice. The first snapshot of a media has no previous one and gives NULL
    increments. One window per media, whose size is its number of load dates.
    """
    w = Window.partitionBy("media_id").orderBy("load_date")
    prev = {c: F.lag(c).over(w) for c in ("load_date", "play_count", "visitors", "hours_watched")}
    return fact.select(
        "media_id", "load_date", prev["load_date"].alias("previous_load_date"),
        (F.col("play_count") - prev["play_count"]).alias("plays_added"),
        (F.col("visitors") - prev["visitors"]).alias("visitors_added"),
        (F.col("hours_watched") - prev["hours_watched"]).alias("hours_added"))


def daily_plays_trend(daily_latest: DataFrame) -> DataFrame:
    """Loads, plays and hours per reported day across media, ascending.

    Starts from each media's day as reported by the newest load, so days
    repeated by overlapping loads count once; each media has one row per day.
    """
    return (daily_latest.groupBy("stat_date")
            .agg(F.count("media_id").alias("media_count"),
                 F.coalesce(F.sum("load_count"), F.lit(0)).cast("long").alias("load_count"),
                 F.coalesce(F.sum("play_count"), F.lit(0)).cast("long").alias("play_count"),
                 F.coalesce(F.sum("hours_watched"), F.lit(0.0)).alias("hours_watched"))
            .orderBy("stat_date"))


def rewatch_share(bronze_curve: DataFrame) -> DataFrame:
    """Rewatched seconds as a share of watched seconds, per curve document.

    Sums run over each document's arrays in place (no explode): watched
    seconds are the sum of engagement_data, rewatched seconds the sum of the
    rewatch values at the same positions. NULL share when nothing was watched.
    """
    eng = F.col("engagement_data")
    aligned = F.slice(F.coalesce(F.col("rewatch_data"), F.array().cast("array<bigint>")), 1,
                      F.coalesce(F.size(eng), F.lit(0)))
    def total(arr):
        return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))

    watched = F.when(F.size(eng) > 0, total(eng))
    rewatched = F.when(F.size(eng) > 0, total(aligned))
    return (bronze_curve.where(F.size(eng) > 0)
            .select("media_id", "load_date", watched.alias("watched_seconds"),
                    rewatched.alias("rewatched_seconds"))
            .withColumn("rewatch_share",
                        F.try_divide(F.col("rewatched_seconds").cast("double"),
                                     F.when(F.col("watched_seconds") != 0, F.col("watched_seconds")))))


def probe_audience(probe_records: DataFrame) -> DataFrame:
    """Distinct visitors and events seen by the probes, per media and load date.

    Distinct counts aggregate in two phases (keys are deduplicated per task
    before the shuffle), so a media with most of the probe pages does not
    gather its records into one task.
    """
    visitor = F.when(F.col("endpoint") == "visitors", F.col("record_key"))
    event = F.when(F.col("endpoint") == "events", F.col("record_key"))
    event_time = F.when(F.col("endpoint") == "events", F.col("record_time"))
    return (probe_records.groupBy("media_id", "load_date")
            .agg(F.countDistinct(visitor).cast("long").alias("visitors_seen"),
                 F.countDistinct(event).cast("long").alias("events_seen"),
                 F.min(event_time).alias("first_event_at"),
                 F.max(event_time).alias("last_event_at")))


def retention_benchmark(bronze_curve: DataFrame) -> DataFrame:
    """Mean and median retention of all media at each whole percent of their running time.

    Each media counts once, with its newest curve that has any seconds. Curves
    are sampled inside their arrays, so a media gives a hundred rows whatever
    its length. Media without a start value to compare with are left out.
    """
    newest = keep_first(bronze_curve.where(F.size("engagement_data") > 0).select("media_id", "load_date", "engagement_data"),
                        ["media_id"], [F.desc("load_date")])
    curve, start = F.col("engagement_data"), F.get("engagement_data", F.lit(0))
    points = F.transform(F.sequence(F.lit(0), F.lit(99)), lambda p: F.struct(
        p.alias("percent"), F.try_divide(F.get(curve, F.floor(p * F.size(curve) / 100).cast("int")), start).alias("retention")))
    rows = newest.where(start != 0).select(F.explode(points).alias("p")).select("p.*").where("retention is not null")
    means = rows.groupBy("percent").agg(F.count("*").alias("media_count"), F.avg("retention").alias("mean_retention"))
    medians = exact_medians(rows, ["percent"], "retention").withColumnRenamed("median", "median_retention")
    return means.join(medians, "percent")


def rewatch_highlights(bronze_curve: DataFrame) -> DataFrame:
    """The passage of each media that viewers rewatch most, from its newest curve that has any seconds.

    It is the run of seconds that exceeds the curve's mean by the greatest sum;
    of equal ones the earliest, then the shortest. One pass over the array
    finds it. Values are scaled by the curve's length instead of divided by
    it, so sums are whole numbers and compare exactly. Curves without any
    difference have no highlight.
    """
    newest = keep_first(bronze_curve.where(F.size("engagement_data") > 0).select("media_id", "load_date", "engagement_data", "rewatch_data"),
                        ["media_id"], [F.desc("load_date")])
    values = F.transform("engagement_data", lambda _, i: F.coalesce(F.get("rewatch_data", i), F.lit(0)).cast("long"))
    whole, nothing = "decimal(38,0)", F.lit(0).cast("long")
    total = F.aggregate(values, nothing, lambda done, v: done + v)

    def run(excess: Column, start: Column, end: Column, rewatches: Column) -> Column:
        return F.struct(excess.cast(whole).alias("excess"), start.cast("int").alias("start"), end.cast("int").alias("end"),
                        rewatches.cast("long").alias("rewatches"))

    def longer(state: Column, value: Column) -> Column:
        """Extend the run that ends before this second, or start anew where that run only costs."""
        here, before = state["current"]["end"] + 1, state["current"]
        excess = (value.cast("decimal(19,0)") * state["size"] - state["total"]).cast(whole)
        goes_on = before["excess"] >= 0
        current = run(F.when(goes_on, before["excess"] + excess).otherwise(excess), F.when(goes_on, before["start"]).otherwise(here),
                      here, F.when(goes_on, before["rewatches"] + value).otherwise(value))
        return F.struct(state["size"].alias("size"), state["total"].alias("total"), current.alias("current"),
                        F.when(current["excess"] > state["best"]["excess"], current).otherwise(state["best"]).alias("best"))

    none = run(nothing, nothing, F.lit(-1), nothing)
    first = F.struct(F.size(values).alias("size"), total.alias("total"), none.alias("current"), none.alias("best"))
    found = newest.select("media_id", "load_date", F.aggregate(values, first, longer).alias("found")).where("found.best.excess > 0")
    return found.select("media_id", "load_date", F.col("found.best.start").alias("start_second"), F.col("found.best.end").alias("end_second"),
                        F.col("found.best.rewatches").alias("rewatches"),
                        F.try_divide("found.best.rewatches", "found.total").alias("rewatch_fraction"))
