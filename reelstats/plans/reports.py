"""Report figures over the engagement query, each one Catalyst plan.

The report's selection is a list of titles and a list of load dates. By
default it is every non-NULL title and every load date of the engagement
query, which keeps exactly the titled rows. The engagement measures are
running totals: the plain figures sum them across load dates as the
dashboard did; the ``latest`` figures count each media once, on its newest
selected load date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.current import keep_first


class Selection:
    """Titles and load dates chosen in the report; ``None`` means all."""

    def __init__(self, titles: Sequence[str] | None = None,
                 dates: Sequence[date] | None = None):
        self.titles = None if titles is None else list(titles)
        self.dates = None if dates is None else list(dates)

    def apply(self, rows: DataFrame, engagement: DataFrame | None = None) -> DataFrame:
        """Rows whose title and load date are selected; NULL titles never match.

        With a default list the options come from ``engagement`` (the
        engagement query); when ``rows`` is that query, it may be omitted.
        """
        out, columns = rows, rows.columns
        if self.titles is None:
            if engagement is None:
                out = out.where(F.col("media_title").isNotNull())
            else:
                out = out.join(_titles(engagement), "media_title", "left_semi")
        else:
            out = out.where(F.col("media_title").isin(self.titles)) if self.titles else out.limit(0)
        if self.dates is None:
            if engagement is not None:
                out = out.join(_dates(engagement), "load_date", "left_semi")
        else:
            out = out.where(F.col("load_date").isin(self.dates)) if self.dates else out.limit(0)
        return out.select(*columns)


def _titles(engagement: DataFrame) -> DataFrame:
    return engagement.select("media_title").where(F.col("media_title").isNotNull()).distinct()


def _dates(engagement: DataFrame) -> DataFrame:
    return engagement.select("load_date").distinct()


def title_options(engagement: DataFrame) -> DataFrame:
    """Distinct non-NULL titles, in code-point order."""
    return _titles(engagement).orderBy("media_title")


def load_date_options(engagement: DataFrame) -> DataFrame:
    """Distinct load dates, ascending."""
    return _dates(engagement).orderBy("load_date")


def selected_engagement(engagement: DataFrame, selection: Selection | None = None) -> DataFrame:
    return (selection or Selection()).apply(engagement)


def newest_per_media(rows: DataFrame) -> DataFrame:
    """Each media's row with the greatest load date."""
    return keep_first(rows, ["media_id"], [F.col("load_date").desc()])


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("long") if c != "hours_watched" \
        else F.coalesce(F.sum(c), F.lit(0.0))


def kpi_summary(selected: DataFrame) -> DataFrame:
    """One row: summed plays, visitors and hours; unweighted mean rates."""
    return selected.agg(_sum0("play_count").alias("total_plays"),
                        _sum0("visitors").alias("total_visitors"),
                        _sum0("hours_watched").alias("total_hours"),
                        F.avg("play_rate").alias("avg_play_rate"),
                        F.avg("engagement").alias("avg_engagement"))


def kpi_summary_latest(selected: DataFrame) -> DataFrame:
    return kpi_summary(newest_per_media(selected))


def load_date_trend(selected: DataFrame) -> DataFrame:
    """The five measures per load date, ascending."""
    return (selected.groupBy("load_date")
            .agg(_sum0("play_count").alias("play_count"), _sum0("visitors").alias("visitors"),
                 _sum0("hours_watched").alias("hours_watched"),
                 F.avg("play_rate").alias("play_rate"), F.avg("engagement").alias("engagement"))
            .orderBy("load_date"))


def total_by_title(selected: DataFrame, measure: str) -> DataFrame:
    """Sum of ``measure`` per exact title, largest first, ties by title."""
    return (selected.groupBy("media_title").agg(_sum0(measure).alias(measure))
            .orderBy(F.col(measure).desc(), F.col("media_title").asc()))


def plays_by_media(selected: DataFrame) -> DataFrame:
    return total_by_title(selected, "play_count")


def visitors_by_media(selected: DataFrame) -> DataFrame:
    return total_by_title(selected, "visitors")


def plays_by_media_latest(selected: DataFrame) -> DataFrame:
    return total_by_title(newest_per_media(selected), "play_count")


def visitors_by_media_latest(selected: DataFrame) -> DataFrame:
    return total_by_title(newest_per_media(selected), "visitors")


def selected_media(selected: DataFrame) -> DataFrame:
    """Distinct media attribute combinations of the selected rows."""
    return selected.select("media_id", "media_title", "duration", "status", "media_type").distinct()


def media_engagement_latest(engagement: DataFrame) -> DataFrame:
    """Each media's newest engagement row, attributes of that same date."""
    return newest_per_media(engagement)


def curve_series(curve: DataFrame, engagement: DataFrame,
                 selection: Selection | None = None) -> DataFrame:
    """Selected curve rows, unaggregated; load_date tells series apart."""
    rows = (selection or Selection()).apply(curve, engagement)
    return rows.select("media_title", "media_id", "load_date", "second_index",
                       "engagement_value", "rewatch_value")


def selected_daily_stats(daily: DataFrame, engagement: DataFrame,
                         selection: Selection | None = None) -> DataFrame:
    """Daily rows kept by title and load date (not stat date)."""
    return (selection or Selection()).apply(daily, engagement)


MEASURES = ("play_count", "visitors", "hours_watched", "play_rate", "engagement")


def top_media(engagement: DataFrame, measure: str = "play_count", k: int = 10) -> DataFrame:
    """Top ``k`` media by ``measure`` on each one's newest snapshot.

    The ranking is a distributed top-k (each partition keeps its best ``k``
    before the merge); only the ``k`` winners are numbered.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, not {measure!r}")
    newest = newest_per_media(engagement)
    scored = (newest.where(F.col(measure).isNotNull())
              .select("media_id", "media_title", "load_date",
                      F.col(measure).cast("double").alias("measure_value")))
    order = [F.col("measure_value").desc(), F.col("media_id").asc()]
    best = scored.orderBy(*order).limit(k).withColumn("__all", F.lit(0))
    w = Window.partitionBy("__all").orderBy(*order)
    return (best.withColumn("rank", F.row_number().over(w))
            .select("rank", "media_id", "media_title", "load_date", "measure_value"))
