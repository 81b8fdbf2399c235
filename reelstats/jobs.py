"""Jobs: each takes a Spark session and the folder holding the landed tables.

A landed folder holds ``stats_docs``, ``metadata_docs``, ``curve_docs``,
``daily_docs``, ``aggregate_docs``, ``listing_pages``, ``probe_pages`` and
``run_checkpoints`` as Parquet datasets. Every job returns a DataFrame.
Report jobs are one lazy plan from the landed tables to the answer. Jobs that
write tables write them into a new folder of this run under the session's
shared checkpoint root (``spark.checkpoint.dir``) and return what they wrote,
read back; pass ``warehouse=`` to write into a folder of your choice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions.paths import path_load_date
from reelstats.functions.times import strict_date
from reelstats.plans import (bronze, catalog, changes, compaction, completeness, erasure, evolution, export, fetched, forecast, gold, ingest,
                             library, metrics, reconciliation, refresh, reports, serving, silver, validation, visitors)
from reelstats.plans.layers import Warehouse
from reelstats.plans.run import Run
from reelstats.sources.landed import has_fetched, read_landed
from reelstats.sources.layers import exists, read_layer, run_folder, subfolders, write_layer
from reelstats.streaming.engagement import run_engagement_stream


def landed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five landed-document tables under ``root``."""
    return {name: read_landed(spark, root, name) for name in schemas.LANDED}


def _read(spark, root, name):
    return read_landed(spark, root, name)


def _responses(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table of stored responses or checkpoints; None if absent beside fetched documents."""
    if has_fetched(spark, root) and not exists(spark, f"{root.rstrip('/')}/{name}.parquet"):
        return None
    return _read(spark, root, name)


def _warehouse(spark: SparkSession, job: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or run_folder(spark, job))


def _stored(spark: SparkSession, job: str, df: DataFrame, warehouse: str | None = None,
            partition_by: str | None = "load_date", dates: Collection[date] = (),
            build: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write ``df``, or what ``build`` makes of it, as table ``job`` (every landed date replaced) and read it back."""
    wh = _warehouse(spark, job, warehouse)
    wh.write(job, df, partition_by=partition_by, dates=dates, build=build)
    return read_layer(spark, wh.path(job), (build(df) if build else df).schema)


def _layer(spark: SparkSession, root: str, table: str, df: DataFrame, warehouse: str | None,
           build: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write layer table ``table``; landed dates that give it no rows become empty there."""
    return _stored(spark, table, df, warehouse, dates=_landed_dates(spark, root, table) if warehouse else (), build=build)


def _landed_dates(spark: SparkSession, root: str, table: str) -> list[date]:
    """The load dates landed for a layer table: a short list of calendar days."""
    source = refresh.landed_source(table)
    day = strict_date("load_date") if source == "listing_pages" else path_load_date("source_path")
    found = _read(spark, root, source).select(day.alias("day")).where("day is not null").distinct()
    return [r["day"] for r in found.collect()]


# --- lazy layer plans over the landed tables -----------------------------

def _bronze_stats(spark, root, run):
    return bronze.bronze_media_stats(_read(spark, root, "stats_docs"), run)


def _bronze_metadata(spark, root, run):
    return bronze.bronze_media_metadata(_read(spark, root, "metadata_docs"), run)


def _bronze_curve(spark, root, run):
    return bronze.bronze_engagement_curve(_read(spark, root, "curve_docs"), run)


def _bronze_daily(spark, root, run):
    return bronze.bronze_daily_stats(_read(spark, root, "daily_docs"), run)


def _bronze_aggregate(spark, root, run):
    return bronze.bronze_aggregated_stats(_read(spark, root, "aggregate_docs"), run)


def _bronze_inventory(spark, root, run):
    return bronze.bronze_media_inventory(ingest.land_inventory(_read(spark, root, "listing_pages")), run)


def _silver_stats(spark, root, run):
    return silver.silver_media_stats(_bronze_stats(spark, root, run), run)


def _silver_metadata(spark, root, run):
    return silver.silver_media_metadata(_bronze_metadata(spark, root, run), run)


def _silver_daily(spark, root, run):
    return silver.silver_daily_stats(_bronze_daily(spark, root, run), run)


def _to_curve_fact(run: Run) -> Callable[[DataFrame], DataFrame]:
    """From current curve documents to rows of the curve fact."""
    return lambda docs: gold.fact_engagement_curve(silver.silver_engagement_curve(docs, run), run)


def _to_daily_fact(run: Run) -> Callable[[DataFrame], DataFrame]:
    """From current daily documents to rows of the by-date fact."""
    return lambda docs: gold.fact_media_daily_stats(silver.silver_daily_stats(docs, run), run)


def _silver_inventory(spark, root, run):
    return silver.silver_media_inventory(_bronze_inventory(spark, root, run), run)


def _fact(spark, root, run):
    return gold.fact_media_engagement(_silver_stats(spark, root, run), run)


def _dim(spark, root, run):
    return gold.dim_media(_silver_metadata(spark, root, run), run)


def _daily_fact(spark, root, run):
    return _to_daily_fact(run)(_bronze_daily(spark, root, run))


def _inventory_dim(spark, root, run):
    return gold.dim_media_inventory(_silver_inventory(spark, root, run), run)


# --- validation and exact duplicates -------------------------------------

def raw_document_validation(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine bad paths and invalid daily dates of the landed documents."""
    rejected = validation.raw_document_validation(landed_tables(spark, root))
    return _stored(spark, "quarantine_raw_documents", rejected, warehouse, partition_by=None)


def exact_duplicate_removal(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of the landed statistics (all nine columns compared)."""
    return _read(spark, root, "stats_docs").distinct()


# --- bronze ----------------------------------------------------------------

def bronze_media_stats(spark, root, warehouse=None):
    return _layer(spark, root, "bronze_media_stats", _bronze_stats(spark, root, Run()), warehouse)


def bronze_media_metadata(spark, root, warehouse=None):
    return _layer(spark, root, "bronze_media_metadata", _bronze_metadata(spark, root, Run()), warehouse)


def bronze_engagement_curve(spark, root, warehouse=None):
    return _layer(spark, root, "bronze_engagement_curve", _bronze_curve(spark, root, Run()), warehouse)


def bronze_daily_stats(spark, root, warehouse=None):
    return _layer(spark, root, "bronze_daily_stats", _bronze_daily(spark, root, Run()), warehouse)


def bronze_aggregated_stats(spark, root, warehouse=None):
    return _layer(spark, root, "bronze_aggregated_stats", _bronze_aggregate(spark, root, Run()), warehouse)


# --- silver ----------------------------------------------------------------

def silver_media_stats(spark, root, warehouse=None):
    return _layer(spark, root, "silver_media_stats", _silver_stats(spark, root, Run()), warehouse)


def silver_media_metadata(spark, root, warehouse=None):
    return _layer(spark, root, "silver_media_metadata", _silver_metadata(spark, root, Run()), warehouse)


def silver_engagement_curve(spark, root, warehouse=None):
    run = Run()
    return _layer(spark, root, "silver_engagement_curve", _bronze_curve(spark, root, run), warehouse,
                  lambda docs: silver.silver_engagement_curve(docs, run))


def silver_daily_stats(spark, root, warehouse=None):
    """Valid-dated days of the current daily documents; bad dates quarantined."""
    wh = _warehouse(spark, "silver_daily_stats", warehouse)
    daily = _read(spark, root, "daily_docs")
    run = Run()
    rejected = validation.bad_daily_dates(daily).withColumn("load_date", path_load_date("source_path"))
    docs = bronze.bronze_daily_stats(daily, run)
    dates = _landed_dates(spark, root, "silver_daily_stats") if warehouse else ()
    refresh.run_together({
        "quarantine_daily_dates": lambda: wh.write("quarantine_daily_dates", rejected, dates=dates),
        "silver_daily_stats": lambda: wh.write("silver_daily_stats", docs, dates=dates,
                                               build=lambda d: silver.silver_daily_stats(d, run))})
    return read_layer(spark, wh.path("silver_daily_stats"), silver.silver_daily_stats(docs, run).schema)


def silver_daily_stats_latest(spark, root):
    return silver.silver_daily_stats_latest(_silver_daily(spark, root, Run()))


def silver_aggregated_stats(spark, root, warehouse=None):
    run = Run()
    df = silver.silver_aggregated_stats(_bronze_aggregate(spark, root, run), run)
    return _layer(spark, root, "silver_aggregated_stats", df, warehouse)


def silver_media_inventory(spark, root, warehouse=None):
    return _layer(spark, root, "silver_media_inventory", _silver_inventory(spark, root, Run()), warehouse)


# --- gold ------------------------------------------------------------------

def fact_media_engagement(spark, root, warehouse=None):
    return _layer(spark, root, "fact_media_engagement", _fact(spark, root, Run()), warehouse)


def dim_media(spark, root, warehouse=None):
    return _layer(spark, root, "dim_media", _dim(spark, root, Run()), warehouse)


def fact_engagement_curve(spark, root, warehouse=None):
    run = Run()
    return _layer(spark, root, "fact_engagement_curve", _bronze_curve(spark, root, run), warehouse, _to_curve_fact(run))


def fact_media_daily_stats(spark, root, warehouse=None):
    run = Run()
    return _layer(spark, root, "fact_media_daily_stats", _bronze_daily(spark, root, run), warehouse, _to_daily_fact(run))


def dim_media_inventory(spark, root, warehouse=None):
    return _layer(spark, root, "dim_media_inventory", _inventory_dim(spark, root, Run()), warehouse)


# --- refreshes -------------------------------------------------------------

def full_refresh(spark, root, warehouse=None, load_date=None):
    """All seventeen tables for one load date (default: the newest landed)."""
    wh = _warehouse(spark, "full_refresh", warehouse)
    return refresh.full_refresh(spark, landed_tables(spark, root), _responses(spark, root, "listing_pages"),
                                wh, load_date=load_date)


def incremental_refresh(spark, root, warehouse=None):
    """Every pending load date through all layers, then a checkpoint per date."""
    wh = _warehouse(spark, "incremental_refresh", warehouse)
    return refresh.incremental_refresh(spark, landed_tables(spark, root),
                                       _responses(spark, root, "listing_pages"),
                                       _responses(spark, root, "run_checkpoints"), wh)


def streaming_refresh(spark, root, warehouse=None, checkpoint=None, files_per_batch=None):
    """The engagement fact maintained by a stream over the landed statistics."""
    wh = _warehouse(spark, "streaming_refresh", warehouse)
    source = f"{root.rstrip('/')}/stats_docs.parquet"
    if not subfolders(spark, source):  # a one-character glob lets the file source take a single landed file, too
        source = source[:-1] + "[t]"
    return run_engagement_stream(spark, source, wh,
                                 checkpoint or wh.path("_stream_checkpoint"), files_per_batch)


def landing_compaction(spark, root, warehouse=None):
    """One current document for each landed path, in a folder that every job can read in place of ``root``."""
    return compaction.compact(spark, landed_tables(spark, root), _warehouse(spark, "landing_compaction", warehouse))


def schema_evolution(spark, root, warehouse=None):
    """Documents whose fields grow over time in one table; older dates read newer columns as NULL."""
    batches = evolution.growing_batches(_read(spark, root, "growing_docs"))
    return evolution.append_evolving(spark, batches, _warehouse(spark, "schema_evolution", warehouse).path("growing"))


def keyed_fetch(spark, root):
    """The stored answers for five documents of each listed media and load date."""
    inventory = _silver_inventory(spark, root, Run())
    return fetched.keyed_fetch(inventory, _read(spark, root, "media_responses"))


def fetch_and_load(spark, root, warehouse=None):
    """Fetch every listed media's documents, land them, load complete dates, register the tables."""
    wh = _warehouse(spark, "fetch_and_load", warehouse)
    return fetched.fetch_and_load(spark, keyed_fetch(spark, root), _read(spark, root, "listing_pages"), wh)


# --- catalog -----------------------------------------------------------------

def _serving_tables(spark, root, wh: Warehouse):
    """Write the seven serving tables over every landed load date.

    The statistics pass through their layers as stored, so the landed
    statistics are scanned and deduplicated once; each other table is one
    pass over its landed documents.
    """
    run = Run()
    sch = refresh.layer_schemas(spark)
    wh.write("bronze_media_stats", _bronze_stats(spark, root, run))
    stored = wh.read("bronze_media_stats", sch["bronze_media_stats"])
    wh.write("silver_media_stats", silver.silver_media_stats(stored, run), gather=False)
    stored = wh.read("silver_media_stats", sch["silver_media_stats"])
    wh.write("fact_media_engagement", gold.fact_media_engagement(stored, run), gather=False)
    others = {"dim_media": (_dim(spark, root, run), None),
              "fact_engagement_curve": (_bronze_curve(spark, root, run), _to_curve_fact(run)),
              "fact_media_daily_stats": (_bronze_daily(spark, root, run), _to_daily_fact(run)),
              "dim_media_inventory": (_inventory_dim(spark, root, run), None)}
    refresh.run_together({t: (lambda t=t, df=df, build=build: wh.write(t, df, build=build))
                          for t, (df, build) in others.items()})


def _serving_warehouse(spark, root, job, warehouse):
    """The given warehouse as it is stored, or a new one with the serving tables built."""
    wh = _warehouse(spark, job, warehouse)
    if not warehouse:
        _serving_tables(spark, root, wh)
    return wh


def catalog_registration(spark, root, warehouse=None):
    """Register the serving tables that ``warehouse`` stores (default: built from the landed tables)."""
    wh = _serving_warehouse(spark, root, "catalog_registration", warehouse)
    return catalog.register_tables(spark, wh, location=wh.path("_catalog"))


def table_row_counts(spark, root, warehouse=None):
    """Rows of each serving table that ``warehouse`` stores (default: built from the landed tables)."""
    wh = _serving_warehouse(spark, root, "table_row_counts", warehouse)
    catalog.register_tables(spark, wh, location=wh.path("_catalog"))
    return catalog.table_row_counts(spark)


# --- listing and probes --------------------------------------------------------

def listing_page_chains(spark, root):
    return ingest.listing_page_chains(_read(spark, root, "listing_pages"))


def listing_records(spark, root):
    return ingest.listing_records(_read(spark, root, "listing_pages"))


def inventory_ingest(spark, root, warehouse=None):
    """Land inventory documents by date and quarantine failed listings."""
    wh = _warehouse(spark, "inventory_ingest", warehouse)
    listing = ingest.read_listing(_read(spark, root, "listing_pages"))
    landed = ingest.landed_pages(listing)
    refresh.run_together({
        refresh.FETCH_QUARANTINE: lambda: wh.write(refresh.FETCH_QUARANTINE, ingest.failed_listings(listing)),
        refresh.RAW_INVENTORY: lambda: write_layer(landed, wh.path(refresh.RAW_INVENTORY), fmt="json")})
    return ingest.landed_documents(landed)


def fetch_failures(spark, root, warehouse=None):
    failures = ingest.fetch_failures(_read(spark, root, "listing_pages"), _read(spark, root, "probe_pages"))
    return _stored(spark, "quarantine_fetch_failures", failures, warehouse)


def probe_records(spark, root):
    return ingest.probe_records(_read(spark, root, "probe_pages"))


def probe_summary(spark, root, warehouse=None):
    """Per-request probe summaries, also landed as visitor_stats documents."""
    wh = _warehouse(spark, "probe_summary", warehouse)
    # One row per request: small, kept once for both the documents and the result.
    summary = ingest.probe_summary(_read(spark, root, "probe_pages")).checkpoint(eager=True)
    write_layer(ingest.visitor_stats_documents(summary), wh.path("raw/visitor_stats"), fmt="json")
    return summary


# --- visitors ----------------------------------------------------------------

def fact_visitor_engagement(spark, root, warehouse=None):
    """What each visitor loaded, played and watched of each media, one partition per load date."""
    pages = _read(spark, root, "probe_pages")
    probed = pages.select(strict_date("load_date").alias("day")).where("day is not null").distinct()
    dates = [r["day"] for r in probed.collect()] if warehouse else ()  # calendar days
    fact = visitors.fact_visitor_engagement(visitors.visitor_records(pages))
    return _stored(spark, "fact_visitor_engagement", fact, warehouse, dates=dates)


def dim_visitor(spark, root):
    """Each visitor once, with first and last activity, browser and platform."""
    return visitors.dim_visitor(visitors.visitor_records(_read(spark, root, "probe_pages")))


def visitor_erasure(spark, root, cutoff=datetime(2025, 11, 15, tzinfo=timezone.utc), warehouse=None):
    """Erase visitors inactive since ``cutoff`` from the stored responses and the visitor tables; return what went where.

    The tables ``probe_pages``, ``fact_visitor_engagement`` and ``dim_visitor`` of the warehouse are replaced.
    """
    wh, source = _warehouse(spark, "visitor_erasure", warehouse), _read(spark, root, "probe_pages")
    pages, summary = erasure.erase_visitors(source, cutoff)
    wh.write("probe_pages", pages, partition_by=None)
    records = visitors.visitor_records(wh.read("probe_pages", source.schema))
    found = source.select(strict_date("load_date").alias("day")).where("day is not null").distinct()
    dates = [r["day"] for r in found.collect()]
    refresh.run_together({
        "fact_visitor_engagement": lambda: wh.write("fact_visitor_engagement", visitors.fact_visitor_engagement(records), dates=dates),
        "dim_visitor": lambda: wh.write("dim_visitor", visitors.dim_visitor(records), partition_by=None),
        "visitor_erasures": lambda: wh.write("visitor_erasures", summary, partition_by=None)})
    return wh.read("visitor_erasures", summary.schema)


def viewing_by_site(spark, root):
    """Viewings of each media per website that embeds it."""
    return visitors.viewing_by_site(_read(spark, root, "probe_pages"))


# --- run log ---------------------------------------------------------------------

def _run_log(spark, root, warehouse):
    """The landed checkpoints, with those that refreshes of ``warehouse`` committed."""
    landed = _read(spark, root, "run_checkpoints")
    return refresh.committed_checkpoints(spark, landed, Warehouse(spark, warehouse)) if warehouse else landed


def run_state(spark, root, warehouse=None):
    return ingest.run_state(_run_log(spark, root, warehouse))


def latest_load_date(spark, root):
    return ingest.latest_load_date(_read(spark, root, "stats_docs"))


def pending_load_dates(spark, root, warehouse=None):
    return ingest.pending_load_dates(_read(spark, root, "stats_docs"), _run_log(spark, root, warehouse))


# --- serving queries ----------------------------------------------------------
#
# Serving, report and metric jobs read the landed tables through lazy layer
# plans by default. Given ``warehouse=`` (a folder a refresh wrote), they read
# its stored gold tables instead, so date selections prune partitions and no
# document is deduplicated again.


class _FromLanded:
    """Layer tables as lazy plans over the landed tables."""

    def __init__(self, spark, root):
        self.spark, self.root, self.run = spark, root, Run()

    def fact(self):
        return _fact(self.spark, self.root, self.run)

    def dim(self):
        return _dim(self.spark, self.root, self.run)

    def curve_docs(self):
        return _bronze_curve(self.spark, self.root, self.run)

    def curve(self):
        return serving.engagement_curve_from_documents(self.curve_docs(), self.dim())

    def silver_daily(self):
        return _silver_daily(self.spark, self.root, self.run)

    def daily_docs(self):
        return _bronze_daily(self.spark, self.root, self.run)

    def aggregated(self):
        return silver.silver_aggregated_stats(_bronze_aggregate(self.spark, self.root, self.run), self.run)

    def daily_fact(self):
        return _daily_fact(self.spark, self.root, self.run)

    def inventory_dim(self):
        return _inventory_dim(self.spark, self.root, self.run)


class _FromWarehouse:
    """Layer tables as stored by a refresh under ``warehouse``."""

    def __init__(self, spark, warehouse):
        self.wh, self.sch = Warehouse(spark, warehouse), refresh.layer_schemas(spark)

    def _t(self, name):
        return self.wh.read(name, self.sch[name])

    def fact(self):
        return self._t("fact_media_engagement")

    def dim(self):
        return self._t("dim_media")

    def curve_docs(self):
        return self._t("bronze_engagement_curve")

    def curve(self):
        return serving.engagement_curve(self._t("fact_engagement_curve"), self.dim())

    def silver_daily(self):
        return self._t("silver_daily_stats")

    def daily_docs(self):
        return self._t("bronze_daily_stats")

    def aggregated(self):
        return self._t("silver_aggregated_stats")

    def daily_fact(self):
        return self._t("fact_media_daily_stats")

    def inventory_dim(self):
        return self._t("dim_media_inventory")


def _source(spark, root, warehouse):
    return _FromWarehouse(spark, warehouse) if warehouse else _FromLanded(spark, root)


def _engagement_of(src):
    return serving.titled_engagement(src.fact(), src.dim())


def _selected_of(src):
    return reports.selected_engagement(_engagement_of(src))


def media_engagement(spark, root, warehouse=None):
    src = _source(spark, root, warehouse)
    return serving.media_engagement(src.fact(), src.dim())


def engagement_curve(spark, root, warehouse=None):
    return _source(spark, root, warehouse).curve()


def daily_stats(spark, root, warehouse=None):
    src = _source(spark, root, warehouse)
    if isinstance(src, _FromLanded):
        return serving.daily_stats_from_documents(src.daily_docs(), src.dim())
    return serving.daily_stats(src.daily_fact(), src.dim())


def media_inventory(spark, root, warehouse=None):
    return serving.media_inventory(_source(spark, root, warehouse).inventory_dim())


# --- reports -----------------------------------------------------------------------

def title_options(spark, root, warehouse=None):
    return reports.title_options(_engagement_of(_source(spark, root, warehouse)))


def load_date_options(spark, root, warehouse=None):
    return reports.load_date_options(_engagement_of(_source(spark, root, warehouse)))


def selected_engagement(spark, root, titles=None, dates=None, warehouse=None):
    return reports.selected_engagement(_engagement_of(_source(spark, root, warehouse)),
                                       reports.Selection(titles, dates))


def selected_media(spark, root, warehouse=None):
    return reports.selected_media(_selected_of(_source(spark, root, warehouse)))


def selected_daily_stats(spark, root, titles=None, dates=None, warehouse=None):
    src = _source(spark, root, warehouse)
    selection = reports.Selection(titles, dates)
    if isinstance(src, _FromLanded):
        # Select whole documents, then explode only the chosen ones.
        docs = serving.titled_daily_documents(src.daily_docs(), src.dim())
        return serving.explode_titled_daily(selection.apply(docs, _engagement_of(src)))
    return reports.selected_daily_stats(serving.daily_stats(src.daily_fact(), src.dim()),
                                        _engagement_of(src), selection)


def curve_series(spark, root, titles=None, dates=None, warehouse=None):
    src = _source(spark, root, warehouse)
    selection = reports.Selection(titles, dates)
    if isinstance(src, _FromLanded):
        # Select whole documents, then explode only the chosen curves.
        docs = serving.titled_curve_documents(src.curve_docs(), src.dim())
        chosen = serving.explode_titled_curve(selection.apply(docs, _engagement_of(src)))
        return chosen.select("media_title", "media_id", "load_date", "second_index",
                             "engagement_value", "rewatch_value")
    return reports.curve_series(src.curve(), _engagement_of(src), selection)


def media_engagement_latest(spark, root, warehouse=None):
    return reports.media_engagement_latest(_engagement_of(_source(spark, root, warehouse)))


def kpi_summary(spark, root, warehouse=None):
    return reports.kpi_summary(_selected_of(_source(spark, root, warehouse)))


def kpi_summary_latest(spark, root, warehouse=None):
    return reports.kpi_summary_latest(_selected_of(_source(spark, root, warehouse)))


def load_date_trend(spark, root, warehouse=None):
    return reports.load_date_trend(_selected_of(_source(spark, root, warehouse)))


def plays_by_media(spark, root, warehouse=None):
    return reports.plays_by_media(_selected_of(_source(spark, root, warehouse)))


def visitors_by_media(spark, root, warehouse=None):
    return reports.visitors_by_media(_selected_of(_source(spark, root, warehouse)))


def plays_by_media_latest(spark, root, warehouse=None):
    return reports.plays_by_media_latest(_selected_of(_source(spark, root, warehouse)))


def visitors_by_media_latest(spark, root, warehouse=None):
    return reports.visitors_by_media_latest(_selected_of(_source(spark, root, warehouse)))


def top_media(spark, root, measure="play_count", k=10, warehouse=None):
    return reports.top_media(_engagement_of(_source(spark, root, warehouse)), measure, k)


# --- metrics -----------------------------------------------------------------------

def retention_dropoff(spark, root, warehouse=None):
    return metrics.retention_dropoff(_source(spark, root, warehouse).curve_docs())


def avg_watch_duration(spark, root, warehouse=None):
    return metrics.avg_watch_duration(_source(spark, root, warehouse).fact())


def play_increments(spark, root, warehouse=None):
    return metrics.play_increments(_source(spark, root, warehouse).fact())


def daily_plays_trend(spark, root, warehouse=None):
    return metrics.daily_plays_trend(silver.silver_daily_stats_latest(_source(spark, root, warehouse).silver_daily()))


def rewatch_share(spark, root, warehouse=None):
    return metrics.rewatch_share(_source(spark, root, warehouse).curve_docs())


def probe_audience(spark, root):
    return metrics.probe_audience(ingest.probe_records(_read(spark, root, "probe_pages")))


def retention_benchmark(spark, root, warehouse=None):
    """Retention of the whole library by share of running time."""
    return metrics.retention_benchmark(_source(spark, root, warehouse).curve_docs())


def rewatch_highlights(spark, root, warehouse=None):
    """The passage of each media that viewers rewatch most."""
    return metrics.rewatch_highlights(_source(spark, root, warehouse).curve_docs())


def library_performance(spark, root, warehouse=None):
    """Engagement per section, per folder and for the whole library."""
    src = _source(spark, root, warehouse)
    return library.library_performance(src.inventory_dim(), src.fact())


def play_forecast(spark, root, as_of=None, horizon=forecast.HORIZON, warehouse=None):
    """Expected plays of each media on the days after ``as_of``."""
    return forecast.play_forecast(_source(spark, root, warehouse).daily_fact(), as_of, horizon)


# --- changes and completeness --------------------------------------------------------

def dim_media_history(spark, root, warehouse=None):
    """Versions of each media's attributes with their validity ranges."""
    return changes.dim_media_history(_source(spark, root, warehouse).dim())


def inventory_changes(spark, root):
    """What was added, removed or changed between a project's successive listings."""
    return changes.inventory_changes(ingest.land_inventory(_read(spark, root, "listing_pages")))


def missing_documents(spark, root):
    """The days on which a media lacks a landed document or a listing."""
    return completeness.missing_documents(landed_tables(spark, root), _silver_inventory(spark, root, Run()))


def engagement_restatements(spark, root):
    """Every later landing that altered a media's plays or visitors for a load date."""
    return changes.engagement_restatements(_read(spark, root, "stats_docs"))


def source_reconciliation(spark, root, warehouse=None):
    """Media and load dates for which the sources report contradicting plays."""
    src = _source(spark, root, warehouse)
    return reconciliation.source_reconciliation(src.fact(), src.aggregated(), src.curve_docs(), src.daily_docs())


# --- exports ------------------------------------------------------------------------

def report_csv_export(spark, root, warehouse=None):
    """Export the engagement, daily and inventory reports as CSV; read one back.

    Each run exports into a new folder ``exports/run=<id>``. Given a warehouse,
    the reports come from its stored tables.
    """
    wh = _warehouse(spark, "report_csv_export", warehouse)
    folder = wh.path(f"exports/run={uuid.uuid4().hex}")
    engagement = media_engagement(spark, root, warehouse)
    reports_to_write = {"media_engagement": engagement,
                        "daily_stats": daily_stats(spark, root, warehouse),
                        "media_inventory": media_inventory(spark, root, warehouse)}
    refresh.run_together({name: (lambda name=name, df=df: export.export_csv(df, f"{folder}/{name}"))
                          for name, df in reports_to_write.items()})
    back = export.read_csv(spark, f"{folder}/media_engagement", engagement.schema)
    return back.orderBy(F.col("load_date").desc(), F.col("media_id").asc())
