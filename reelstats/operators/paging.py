"""Page chains over stored API responses.

A paging client reads pages 1, 2, ... of a request and stops after the first
page that fails or holds fewer records than the page size. Here the pages of
every request are already stored, so the chain is resolved over a table:

1. each body is parsed once, its records cut to typed structs and counted;
2. a page number stored twice keeps its lower response id (shuffle on
   request and page, so one huge request still spreads over many tasks);
   this table is checkpointed with its repeats, so failures and all branches
   below read it instead of parsing the bodies again;
3. one row per request comes from two aggregations without a join: first over
   spans of its page numbers, so that a huge request is split, then over spans;
4. pages up to the end page are kept by an equi-join of pages to that
   request table, which adaptive execution broadcasts while it is small and
   otherwise sort-merges with a hot request's partition split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.records import parse_body, unwrap_records
from reelstats.sources.layers import shared_root

#: Page numbers of a request that are counted together; bounds what one aggregation row gathers.
SPAN = 1000


def parse_pages(pages: DataFrame, keys: Sequence[str], page_size: str | int,
                record: Callable[[Column], Column]) -> DataFrame:
    """Add ``failed``, ``records``, ``n_records``, ``short`` and ``error_body``.

    A page fails when its status is not 200 or its body is not valid JSON.
    ``record`` turns one VARIANT record into the struct kept for it.
    ``page_size`` names a column or gives a constant. The body text is kept
    (as ``error_body``) only for failed pages.
    """
    size = F.col(page_size) if isinstance(page_size, str) else F.lit(page_size)
    parsed = pages.withColumn("__v", parse_body("body"))
    failed = F.coalesce((F.col("status") != 200) | F.col("__v").isNull(), F.lit(True))
    parsed = (parsed.withColumn("failed", failed)
              .withColumn("records", F.when(~F.col("failed"),
                                            F.transform(unwrap_records("__v", keys), record))))
    return (parsed.drop("__v")
            .withColumn("n_records", F.coalesce(F.size("records"), F.lit(0)).cast("long"))
            .withColumn("short", F.col("n_records") < size)
            .withColumn("error_body", F.when(F.col("failed"), F.col("body")))
            .drop("body"))


def mark_repeats(parsed: DataFrame) -> DataFrame:
    """Add ``repeated``: whether a lower response id holds the same page of the request.

    ``first_fetched_at`` is the earliest fetch time of a page and its repeats.
    """
    w = Window.partitionBy("request_id", "page")
    return (parsed.withColumn("first_fetched_at", F.min("fetched_at").over(w))
            .withColumn("repeated", F.row_number().over(w.orderBy("response_id")) > 1))


def chain_summary(pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per request: where its chain ends, whether it failed, and what was read.

    Columns: request_id, the ``carry`` columns (constant within a request),
    fetched_at (earliest), end_page, end_failed, error (the failing end page's
    body), pages_read, ok and record_count (NULL when the request failed).
    Pages stored after the end page do not count.
    """
    ends_here = F.col("failed") | F.col("short")
    spans = (pages.groupBy("request_id", F.floor(F.col("page") / SPAN).alias("span"))
             .agg(*[F.min(c).alias(c) for c in carry],
                  F.min("first_fetched_at").alias("fetched_at"),
                  F.min(F.when(ends_here, F.struct("page", "failed", "error_body"))).alias("end"),
                  F.max("page").alias("last_page"),
                  F.collect_list(F.struct("page", "n_records")).alias("held")))
    read = F.filter("held", lambda p: p["page"] <= F.coalesce("end.page", "last_page"))
    counted = F.struct("span", F.size(read).alias("pages"), _total(read, "n_records").alias("records"))
    requests = (spans.withColumn("counted", counted).groupBy("request_id")
                .agg(*[F.min(c).alias(c) for c in carry],
                     F.min("fetched_at").alias("fetched_at"),
                     F.min("end").alias("end"),
                     F.max("last_page").alias("last_page"),
                     F.collect_list("counted").alias("spans"))
                .withColumn("end_page", F.coalesce("end.page", "last_page"))
                .withColumn("end_failed", F.coalesce("end.failed", F.lit(False))))
    until_end = F.filter("spans", lambda s: s["span"] <= F.floor(F.col("end_page") / SPAN))
    ok = ~F.col("end_failed")
    return requests.select(
        "request_id", *carry, "fetched_at", "end_page", "end_failed",
        F.col("end.error_body").alias("error"),
        _total(until_end, "pages").cast("int").alias("pages_read"),
        ok.alias("ok"), F.when(ok, _total(until_end, "records")).alias("record_count"))


def _total(entries: Column, name: str) -> Column:
    return F.aggregate(entries, F.lit(0).cast("long"), lambda total, e: total + e[name])


def pages_read(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """The pages a client reads: those numbered up to their request's end page."""
    light = requests.select("request_id", "end_page", "end_failed")
    return (pages.join(light, "request_id")
            .where(F.col("page") <= F.col("end_page")))


def explode_records(read: DataFrame, passthrough: Sequence[str]) -> DataFrame:
    """One row per record of the pages read of successful requests.

    Adds ``position`` (0-based index in the page) and ``record``.
    """
    ok = read.where(~F.col("end_failed"))
    return ok.select(*passthrough, "page",
                     F.posexplode("records").alias("position", "record"))


@dataclass
class Chains:
    """Resolved page chains.

    ``responses`` has every parsed response, failed and repeated ones too,
    ``pages`` each page once, ``requests`` a row per request (see
    ``chain_summary``), and ``read`` the pages that a client reads.
    """

    responses: DataFrame
    pages: DataFrame
    requests: DataFrame
    read: DataFrame


def resolve_chains(pages: DataFrame, keys: Sequence[str], page_size: str | int,
                   record: Callable[[Column], Column], carry: Sequence[str],
                   materialize: bool = True) -> Chains:
    """Parse, deduplicate and resolve the page chains of stored responses.

    With ``materialize`` the parsed responses are checkpointed to the
    session's checkpoint folder once, so bodies are parsed a single time
    however many branches read it.
    """
    responses = mark_repeats(parse_pages(pages, keys, page_size, record))
    if materialize:
        shared_root(pages.sparkSession)
        responses = responses.checkpoint(eager=True)
    once = responses.where(~F.col("repeated"))
    requests = chain_summary(once, carry)
    return Chains(responses, once, requests, pages_read(once, requests))
