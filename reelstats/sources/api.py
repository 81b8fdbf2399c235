"""Keyed fetches of media documents, one per media id and dataset.

The request table is built in Spark (one row per id and dataset), spread over
``partitions`` tasks, and each task calls the caller's fetch function for its
rows, so the partition count bounds how many requests run at once. Responses
come back as rows (dataset, media_id, status, body) and are meant to be
stored once before anything branches on them: a retried task repeats its
requests, a stored table does not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timezone
from itertools import count as count_from

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five per-media datasets, by their landed folder names.
DATASETS = ("media_stats", "media_metadata", "media_engagement_curve", "media_daily_stats",
            "media_aggregated_stats")

RESPONSE_SCHEMA = "dataset string, media_id string, status int, body string"

Fetch = Callable[[str, str], tuple[int, str]]


def split_ids(text_col: str = "ids") -> F.Column:
    """A comma list of media ids as trimmed, non-empty ids (one row each once exploded)."""
    return F.filter(F.transform(F.split(F.col(text_col), ","), lambda s: F.trim(s)),
                    lambda s: s != "")


def fetch_requests(media_ids: DataFrame, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """One request row per distinct media id and dataset."""
    names = F.array(*[F.lit(d) for d in datasets])
    return (media_ids.select("media_id").where(F.col("media_id").isNotNull()).distinct()
            .select(F.explode(names).alias("dataset"), "media_id"))


def keyed_fetch(requests: DataFrame, fetch: Fetch, partitions: int | None = None) -> DataFrame:
    """Call ``fetch(dataset, media_id) -> (status, body)`` for every request row.

    A fetch that raises gives status 0 and the error text as body, so one bad
    id never fails the task.
    """
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies = [], []
            for dataset, media_id in zip(batch["dataset"], batch["media_id"]):
                try:
                    status, body = fetch(dataset, media_id)
                except Exception as exc:
                    status, body = 0, f"{type(exc).__name__}: {exc}"
                statuses.append(int(status))
                bodies.append(body)
            yield pd.DataFrame({"dataset": batch["dataset"], "media_id": batch["media_id"],
                                "status": pd.Series(statuses, dtype="int32"), "body": bodies})

    spread = requests.repartition(partitions) if partitions else requests
    return spread.select("dataset", "media_id").mapInPandas(call, RESPONSE_SCHEMA)


def keyed_fetch_stored(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer requests from a stored response table keyed on (dataset, media_id).

    A request with no stored response answers status 404 with no body.
    """
    stored = responses.select("dataset", "media_id", "status", "body")
    return (requests.select("dataset", "media_id").join(stored, ["dataset", "media_id"], "left")
            .select("dataset", "media_id",
                    F.coalesce(F.col("status"), F.lit(404)).cast("int").alias("status"), "body"))


FetchPage = Callable[[dict, int, int], tuple[int, str]]

PAGE_SCHEMA = "request_id long, page int, status int, body string, fetched_at timestamp"


def paged_fetch(requests: DataFrame, fetch_page: FetchPage, page_size: int = 100,
                keys: Sequence[str] = ("data", "items", "results", "medias"),
                partitions: int | None = None) -> DataFrame:
    """Read each request's pages 1, 2, ... as a paging client does.

    ``fetch_page(request, page, page_size) -> (status, body)`` is called with
    the request row as a dict. A chain stops after a failed page, a page with
    fewer than ``page_size`` records (kept). Pages are passed on while
    a long chain is still being read. One row per page fetched; its records are read later by the stored-page plans, so
    every fetched page is stored exactly as received.
    """
    import json

    def count(body: str) -> int | None:
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            return None
        if isinstance(doc, list):
            return len(doc)
        if isinstance(doc, dict):
            for k in keys:
                if isinstance(doc.get(k), list) and doc[k]:
                    return len(doc[k])
        return 0

    def chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                out = []
                for page in count_from(1):
                    try:
                        status, body = fetch_page(request, page, page_size)
                    except Exception as exc:
                        status, body = 0, f"{type(exc).__name__}: {exc}"
                    out.append((request["request_id"], page, int(status), body,
                                datetime.now(timezone.utc)))
                    n = count(body) if status == 200 else None
                    last = n is None or n < page_size
                    if last or len(out) == 100:
                        yield pd.DataFrame(out, columns=["request_id", "page", "status", "body", "fetched_at"])
                        out = []
                    if last:
                        break

    spread = requests.repartition(partitions) if partitions else requests
    return spread.mapInPandas(chains, PAGE_SCHEMA)


def abort_on_failure(responses: DataFrame, what: str = "fetch") -> DataFrame:
    """Raise when any response failed (per-media datasets must all succeed).

    Looks for one failed row only, so the check stops at the first failure.
    """
    failed = responses.where(F.col("status") != 200).select("dataset", "media_id", "status").limit(1).collect()
    if failed:
        r = failed[0]
        raise RuntimeError(f"{what} failed: {r['dataset']} for media {r['media_id']} answered {r['status']}")
    return responses


def stamp_documents(responses: DataFrame, load_date: date | Column, ingested_at: datetime) -> DataFrame:
    """Landed documents of successful responses, stamped with media, date and time.

    ``body`` keeps the payload text; list payloads are wrapped as
    ``{"records": [...]}`` so every document is an object.
    """
    body = F.col("body")
    wrapped = F.when(F.try_variant_get(F.try_parse_json(body), "$", "array<variant>").isNotNull(),
                     F.concat(F.lit('{"records":'), body, F.lit("}"))).otherwise(body)
    if ingested_at.tzinfo is None:
        ingested_at = ingested_at.replace(tzinfo=timezone.utc)
    stamp = ingested_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return (responses.where(F.col("status") == 200)
            .select("dataset", "media_id",
                    F.lit(load_date).cast("date").alias("load_date"),
                    F.lit(stamp).alias("ingested_at_utc"),
                    wrapped.alias("body")))


def write_raw_documents(stamped: DataFrame, raw_root: str) -> None:
    """Add stamped documents to the landing, by dataset and load date.

    Documents of one dataset and date share files, whose number follows the
    size of the landing, not the number of media. A media's document that
    lands again takes the place of the earlier one when the landing is read
    (see ``landed.read_fetched``); other documents are not touched.
    """
    (stamped.withColumn("landed_at_us", F.unix_micros(F.current_timestamp()))
     .hint("rebalance", "dataset", "load_date")
     .write.mode("append").partitionBy("dataset", "load_date").json(f"{raw_root.rstrip('/')}/raw"))
