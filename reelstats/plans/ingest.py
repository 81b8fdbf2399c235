"""Ingest-side plans over stored API responses and the run log.

Responses are stored once, then every branch (good records, failures,
summaries) reads the stored table, so a retried task never repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.paths import path_load_date
from reelstats.functions.records import LISTING_KEYS, PROBE_KEYS, field
from reelstats.functions.times import parse_utc_instant, strict_date
from reelstats.operators import paging
from reelstats.operators.current import keep_first, keep_top
from reelstats.schemas import INVENTORY_RECORD

PROBE_PAGE_SIZE = 100
FIRST_KEYS = 500


# --- media listing -------------------------------------------------------

def _listing_record(r):
    """A listing record as the declared inventory record struct."""
    out = []
    for f in INVENTORY_RECORD.fields:
        if f.name == "thumbnail":
            out.append(F.struct(field(r, "thumbnail.url", "string").alias("url")).alias("thumbnail"))
        elif f.name == "folder":
            out.append(F.struct(field(r, "folder.name", "string").alias("name"),
                                field(r, "folder.hashed_id", "string").alias("hashed_id"))
                       .alias("folder"))
        else:
            out.append(field(r, f.name, f.dataType.simpleString()).alias(f.name))
    return F.struct(*out)


def read_listing(listing_pages: DataFrame, materialize: bool = True) -> paging.Chains:
    """The stored listing responses with each body parsed once (see ``paging.resolve_chains``)."""
    return paging.resolve_chains(listing_pages, LISTING_KEYS, "per_page", _listing_record,
                                 carry=["project_id", "load_date"], materialize=materialize)


def listing_page_chains(listing_pages: DataFrame) -> DataFrame:
    """One row per listing request: pages read, success and record count."""
    return read_listing(listing_pages).requests.select(
        "request_id", "project_id",
        strict_date("load_date").alias("load_date"),
        "fetched_at", "pages_read", "ok", "record_count")


def listing_records(listing_pages: DataFrame) -> DataFrame:
    """One row per media record on the pages read of successful requests."""
    recs = paging.explode_records(read_listing(listing_pages).read, ["request_id"])
    return recs.select("request_id", "page", F.col("position").cast("int").alias("position"),
                       F.col("record.hashed_id").alias("media_id"),
                       F.col("record.id").alias("source_id"),
                       F.col("record.name").alias("media_title"))


def landed_pages(listing: paging.Chains) -> DataFrame:
    """Inventory documents as landed: one row per page read of each landed request.

    Per project and load date the newest successful request lands. Every row
    carries the document's stamps: project_id, load_date, request_id,
    ingested_at_utc (the request's first fetch) and record_count (records of
    the whole document). Keeping pages as rows bounds row size.
    """
    good = listing.requests.where("ok").withColumn("load_date", strict_date("load_date"))
    landed = keep_first(good, ["project_id", "load_date"],
                        [F.col("fetched_at").desc_nulls_last(), F.col("request_id").desc()])
    stamps = landed.select("request_id", "project_id", "load_date",
                           F.col("fetched_at").alias("ingested_at_utc"), "record_count", "end_page")
    return (listing.pages.select("request_id", "page", "records").join(stamps, "request_id")
            .where(F.col("page") <= F.col("end_page"))
            .select("project_id", "request_id", "ingested_at_utc", "record_count", "page",
                    "records", "load_date"))


def land_inventory(listing_pages: DataFrame, materialize: bool = True) -> DataFrame:
    """``landed_pages`` of stored listing responses."""
    return landed_pages(read_listing(listing_pages, materialize))


def landed_documents(landed: DataFrame) -> DataFrame:
    """One document per (project_id, load_date) of the ``landed_pages``.

    ``media_ids`` lists the records' hashed ids in page then position order.
    """
    ids = F.coalesce(F.transform("records", lambda r: r["hashed_id"]), F.array().cast("array<string>"))
    document = ["project_id", "load_date", "request_id", "ingested_at_utc", "record_count"]
    pages = landed.groupBy(*document).agg(F.sort_array(F.collect_list(F.struct("page", ids.alias("ids")))).alias("pages"))
    return pages.select(*document, F.flatten("pages.ids").alias("media_ids"))


def inventory_ingest(listing_pages: DataFrame) -> DataFrame:
    """``landed_documents`` of stored listing responses."""
    return landed_documents(land_inventory(listing_pages))


# --- visitor-level probes ------------------------------------------------

def _probe_record(r):
    """The key and time of one visitor or event record (the other kind's are NULL)."""
    return F.struct(field(r, "visitor_key", "string").alias("visitor_key"),
                    field(r, "event_key", "string").alias("event_key"),
                    field(r, "created_at", "string").alias("created_at"),
                    field(r, "received_at", "string").alias("received_at"))


def _probe_chains(probe_pages: DataFrame) -> paging.Chains:
    return paging.resolve_chains(probe_pages, PROBE_KEYS, PROBE_PAGE_SIZE, _probe_record,
                                 carry=["media_id", "endpoint", "load_date"])


def _record_key(endpoint, record):
    return (F.when(endpoint == "visitors", record["visitor_key"])
            .when(endpoint == "events", record["event_key"]))


def _record_time(endpoint, record):
    return parse_utc_instant(
        F.when(endpoint == "visitors", record["created_at"])
        .when(endpoint == "events", record["received_at"]))


def probe_records(probe_pages: DataFrame) -> DataFrame:
    """One row per visitor or event record of every successful probe request."""
    recs = paging.explode_records(_probe_chains(probe_pages).read, ["request_id", "media_id", "endpoint", "load_date"])
    ep, rec = F.col("endpoint"), F.col("record")
    return recs.select("request_id", "media_id", "endpoint",
                       strict_date("load_date").alias("load_date"), "page",
                       F.col("position").cast("int").alias("position"),
                       _record_key(ep, rec).alias("record_key"),
                       _record_time(ep, rec).alias("record_time"))


def probe_summary(probe_pages: DataFrame, first_n: int = FIRST_KEYS) -> DataFrame:
    """One row per probe request: status, full record count, first keys, error.

    Every page before a chain's end page is full, so the first ``first_n``
    records lie on the first ceil(first_n / page size) pages; only those
    pages, each cut to ``first_n`` records, are gathered per request. Pages
    after the end page come last among them and are left out at the end.
    """
    chains = _probe_chains(probe_pages)
    n_pages = -(-first_n // PROBE_PAGE_SIZE)
    head = keep_top(chains.pages, ["request_id"], [F.col("page").asc()], n_pages)
    cut = head.select("request_id", "page", "endpoint",
                      F.posexplode(F.slice("records", 1, first_n)).alias("position", "record"))
    keyed = cut.select("request_id", F.struct("page", "position",
                                              _record_key(F.col("endpoint"), F.col("record")).alias("k"))
                       .alias("__e"))
    firsts = (keyed.groupBy("request_id")
              .agg(F.slice(F.sort_array(F.collect_list("__e")), 1, first_n).alias("__keys")))
    out = chains.requests.join(firsts, "request_id", "left")
    ok = F.col("ok")
    read = F.filter("__keys", lambda e: e["page"] <= F.col("end_page"))
    return out.select("request_id", "media_id", "endpoint",
                      strict_date("load_date").alias("load_date"),
                      F.when(ok, "success").otherwise("failed").alias("status"),
                      "record_count",
                      F.when(ok, F.coalesce(F.transform(read, lambda e: e["k"]),
                                            F.array().cast("array<string>"))).alias("first_keys"),
                      "error")


def visitor_stats_documents(summary: DataFrame) -> DataFrame:
    """One visitor_stats document per media and load date: its endpoint summaries.

    A media has a few endpoints per probed date, so each document stays small.
    """
    entry = F.struct("endpoint", "request_id", "status", "record_count", "first_keys", "error")
    return (summary.groupBy("media_id", "load_date")
            .agg(F.sort_array(F.collect_list(entry)).alias("endpoints")))


# --- failures ------------------------------------------------------------

def _failed_responses(parsed: DataFrame, source: str, media_id, endpoint) -> DataFrame:
    """Failed rows of parsed responses (see ``paging.parse_pages``), with the reason."""
    reason = F.when(F.col("status") == 200, "bad_json").otherwise("status")
    return (parsed.where("failed")
            .select(F.lit(source).alias("source"), "response_id", "request_id",
                    media_id.alias("media_id"), endpoint.alias("endpoint"),
                    strict_date("load_date").alias("load_date"), "status", reason.alias("reason"),
                    F.col("error_body").alias("error")))


def failed_listings(listing: paging.Chains) -> DataFrame:
    """Failed listing responses (their listing is skipped, the run goes on)."""
    return _failed_responses(listing.responses, "listing", F.lit(None).cast("string"), F.lit("medias"))


def listing_failures(listing_pages: DataFrame) -> DataFrame:
    """``failed_listings`` of stored listing responses."""
    return failed_listings(read_listing(listing_pages, materialize=False))


def probe_failures(probe_pages: DataFrame) -> DataFrame:
    """Failed probe responses, kept as error rows."""
    parsed = paging.parse_pages(probe_pages, PROBE_KEYS, PROBE_PAGE_SIZE, _probe_record)
    return _failed_responses(parsed, "probe", F.col("media_id"), F.col("endpoint"))


def fetch_failures(listing_pages: DataFrame, probe_pages: DataFrame) -> DataFrame:
    """Every failed stored response (bad status or unparseable body), with its error."""
    return listing_failures(listing_pages).unionByName(probe_failures(probe_pages))


# --- run log -------------------------------------------------------------

EPOCH = "1970-01-01T00:00:00Z"


def readable_checkpoints(run_checkpoints: DataFrame) -> DataFrame:
    """Checkpoint rows whose instant parses and whose date is NULL or valid."""
    inst = parse_utc_instant("last_successful_run_utc")
    day = strict_date("last_load_date")
    return (run_checkpoints
            .withColumn("__at", inst).withColumn("__day", day)
            .where(F.col("__at").isNotNull()
                   & (F.col("last_load_date").isNull() | F.col("__day").isNotNull())))


def run_state(run_checkpoints: DataFrame) -> DataFrame:
    """Exactly one row: the newest readable checkpoint, else the epoch."""
    best = (readable_checkpoints(run_checkpoints)
            .agg(F.max(F.struct("__at", "run_id", "__day")).alias("b")))
    return best.select(
        F.coalesce(F.col("b.__at"), parse_utc_instant(F.lit(EPOCH))).alias("last_successful_run_utc"),
        F.col("b.__day").alias("last_load_date"))


def landed_load_dates(stats_docs: DataFrame) -> DataFrame:
    """Distinct valid load dates of the landed statistics' paths."""
    return (stats_docs.select(path_load_date("source_path").alias("load_date"))
            .where(F.col("load_date").isNotNull()).distinct())


def pending_load_dates(stats_docs: DataFrame, run_checkpoints: DataFrame) -> DataFrame:
    """Landed load dates that no readable checkpoint has committed."""
    committed = (readable_checkpoints(run_checkpoints)
                 .select(F.col("__day").alias("load_date")).where(F.col("load_date").isNotNull()))
    return landed_load_dates(stats_docs).join(committed, "load_date", "left_anti")


def latest_load_date(stats_docs: DataFrame) -> DataFrame:
    """One row: the greatest valid path load date; evaluating it fails if none."""
    newest = stats_docs.agg(F.max(path_load_date("source_path")).alias("d"))
    return newest.select(
        F.when(F.col("d").isNull(),
               F.raise_error(F.lit("no landed media statistics with a valid load date")))
        .otherwise(F.col("d")).cast("date").alias("load_date"))
