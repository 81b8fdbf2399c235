"""Visitor tables from the stored answers of the visitor-level endpoints.

Two kinds of record tell of a visitor: one of the ``visitors`` endpoint holds
running totals up to its last activity, one of the ``events`` endpoint is a
single viewing. Totals are taken from the newest record and never added up;
events count by their key, so reading one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.records import PROBE_KEYS, field
from reelstats.functions.times import parse_utc_instant, strict_date
from reelstats.operators import paging
from reelstats.plans.ingest import PROBE_PAGE_SIZE

# Fields of either kind of record: path in the record, column, type.
FIELDS = [("visitor_key", "visitor_key", "string"), ("created_at", "created_at", "string"),
          ("last_active_at", "last_active_at", "string"), ("load_count", "load_count", "bigint"),
          ("play_count", "play_count", "bigint"), ("user_agent_details.browser", "browser", "string"),
          ("user_agent_details.platform", "platform", "string"), ("event_key", "event_key", "string"),
          ("received_at", "received_at", "string"), ("percent_viewed", "percent_viewed", "double")]
OF_EVENTS = ("event_key", "received_at", "percent_viewed")
TIMES = ("created_at", "last_active_at", "received_at")


def visitor_records(probe_pages: DataFrame) -> DataFrame:
    """Every visitor and event record that successful requests read, with its visitor's key.

    media_id and load_date are the request's. A field that belongs to the
    other kind of record is NULL, and so is a time that is not an instant.
    """
    chains = paging.resolve_chains(
        probe_pages, PROBE_KEYS, PROBE_PAGE_SIZE,
        lambda r: F.struct(*[field(r, path, kind).alias(name) for path, name, kind in FIELDS]),
        carry=["media_id", "endpoint", "load_date"])
    of_request = ["request_id", "media_id", "endpoint", "load_date"]
    records = paging.explode_records(chains.read.where(F.col("endpoint").isin("visitors", "events")), of_request)

    def value(name: str) -> Column:
        if name == "visitor_key":
            return F.col("record.visitor_key")
        kept = F.when(F.col("endpoint") == ("events" if name in OF_EVENTS else "visitors"), F.col(f"record.{name}"))
        return parse_utc_instant(kept) if name in TIMES else kept

    return (records.where("record.visitor_key is not null")
            .withColumn("load_date", strict_date("load_date"))
            .select(*of_request, "page", "position", *[value(name).alias(name) for _, name, _ in FIELDS]))


def _of_newest(*columns: str) -> Column:
    """``columns`` of the visitor record that was active last (a struct, NULL without such a record)."""
    newest = F.struct("last_active_at", "request_id", "page", "position")  # a NULL time ranks lowest
    return F.max_by(F.struct(*columns), F.when(F.col("endpoint") == "visitors", newest))


def fact_visitor_engagement(records: DataFrame) -> DataFrame:
    """What each visitor loaded, played and watched of each media, per load date."""
    found = records.groupBy("media_id", "load_date", "visitor_key").agg(
        _of_newest("load_count", "play_count").alias("totals"),
        F.countDistinct("event_key").alias("event_count"),
        F.max("percent_viewed").alias("max_percent_viewed"),
        F.max("received_at").alias("last_event_at"))
    return found.select("media_id", "load_date", "visitor_key", "totals.load_count", "totals.play_count",
                        "event_count", "max_percent_viewed", "last_event_at")


def dim_visitor(records: DataFrame) -> DataFrame:
    """Each visitor once, over all media and load dates, with the newest known browser and platform."""
    found = records.groupBy("visitor_key").agg(
        F.min(F.least("created_at", "received_at")).alias("first_seen_at"),
        F.max(F.greatest(*TIMES)).alias("last_seen_at"),
        _of_newest("browser", "platform").alias("agent"),
        F.countDistinct("media_id").alias("media_count"))
    return found.select("visitor_key", "first_seen_at", "last_seen_at", "agent.browser", "agent.platform", "media_count")


def host_of(url: Column) -> Column:
    """The host that a url names, in lower case, without user name and port; NULL if it names none."""
    host = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)", 1)
    return F.lower(F.nullif(host, F.lit("")))


def viewing_by_site(probe_pages: DataFrame) -> DataFrame:
    """Viewings, visitors and how far they get, per media and website that embeds it.

    An event read by several requests counts once, as the last one has it.
    Viewings without a site are a row of their own.
    """
    chains = paging.resolve_chains(
        probe_pages.where("endpoint = 'events'"), PROBE_KEYS, PROBE_PAGE_SIZE,
        lambda r: F.struct(*[field(r, name, kind).alias(name) for name, kind in
                             [("event_key", "string"), ("visitor_key", "string"), ("percent_viewed", "double"), ("embed_url", "string")]]),
        carry=["media_id"])
    records = paging.explode_records(chains.read, ["request_id", "media_id"]).where("record.event_key is not null")
    event = F.struct("media_id", "record.visitor_key", "record.percent_viewed", host_of(F.col("record.embed_url")).alias("site"))
    events = (records.groupBy("record.event_key").agg(F.max_by(event, F.struct("request_id", "page", "position")).alias("event"))
              .select("event.*"))
    return events.groupBy("media_id", "site").agg(
        F.count("*").alias("event_count"), F.countDistinct("visitor_key").alias("visitor_count"),
        F.avg("percent_viewed").alias("mean_percent_viewed"),
        *[F.count_if(F.col("percent_viewed") >= part / 100).alias(f"reached_{part}") for part in (25, 50, 75)])
