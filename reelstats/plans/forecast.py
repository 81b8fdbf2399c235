"""Expected plays of the coming days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.current import keep_first

# Days before the newest load from which forecasts are made if no date is given, and days that they cover.
HORIZON = 7


def play_forecast(daily: DataFrame, as_of: date | None = None, horizon: int = HORIZON) -> DataFrame:
    """``media_id, stat_date, forecast_plays`` for the ``horizon`` days after ``as_of``.

    A media keeps the level of its last seven days, spread over the week as
    the whole library's last two weeks were: one media's own weekdays are too
    noisy. Both are measured in square roots, so that a few large media do not
    set the pattern. Days without a report had no plays. Only loads up to
    ``as_of`` are used.
    """
    if as_of is None:
        newest = daily.agg(F.max("load_date")).first()[0]
        as_of = (newest or date(2000, 1, 1)) - timedelta(days=HORIZON)  # without any load there is no row, whatever the date
    known = keep_first(daily.where(F.col("load_date") <= F.lit(as_of)).select("media_id", "stat_date", "load_date", "play_count"),
                       ["media_id", "stat_date"], [F.desc("load_date")])
    age, plays = F.date_diff(F.lit(as_of), "stat_date"), F.sqrt(F.greatest("play_count", F.lit(0)))  # greatest skips NULL
    level = known.groupBy("media_id").agg(F.sum(F.when(age.between(0, 6), plays)).alias("level"))
    weekdays = known.groupBy(F.weekday("stat_date").alias("weekday")).agg(F.sum(F.when(age.between(0, 13), plays)).alias("plays"))
    share = F.try_divide("plays", F.sum("plays").over(Window.partitionBy(F.lit(0))))  # of seven rows
    days = F.sequence(F.lit(as_of + timedelta(days=1)), F.lit(as_of + timedelta(days=horizon)))
    rows = level.withColumn("stat_date", F.explode(days)).withColumn("weekday", F.weekday("stat_date"))
    return rows.join(F.broadcast(weekdays.select("weekday", share.alias("share"))), "weekday", "left").select(
        "media_id", "stat_date", F.coalesce(F.pow(F.col("level") * F.col("share"), 2), F.lit(0.0)).alias("forecast_plays"))
