"""Physical plans: what runs where, checked with explain()."""

import contextlib
import io
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from reelstats import jobs
from reelstats.plans import erasure, silver
from reelstats.plans.layers import Warehouse
from reelstats.plans.refresh import layer_schemas
from reelstats.plans.run import Run
from tests.conftest import data_root


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def odd():
    return f"{data_root()}/odd"


def test_curve_alignment_needs_no_exchange(spark, scratch):
    wh = Warehouse(spark, scratch)
    jobs.bronze_engagement_curve(spark, odd(), warehouse=scratch)
    stored = wh.read("bronze_engagement_curve", layer_schemas(spark)["bronze_engagement_curve"])
    text = plan(silver.silver_engagement_curve(stored, Run()))
    assert "Exchange" not in text and "Generate" in text


def test_date_filters_on_stored_tables_prune_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    jobs.fact_media_engagement(spark, odd(), warehouse=scratch)
    df = wh.read("fact_media_engagement", layer_schemas(spark)["fact_media_engagement"])
    text = plan(df.where(F.col("load_date") == F.lit(date(2025, 11, 5))))
    assert "PartitionFilters: [isnotnull(load_date" in text and "2025-11-05" in text


def test_reports_sort_only_their_result(spark):
    assert "rangepartitioning" not in plan(jobs.kpi_summary(spark, odd()))
    assert plan(jobs.load_date_trend(spark, odd())).count("Arguments: rangepartitioning") == 1
    dates = plan(jobs.load_date_options(spark, odd()))
    assert "Join" not in dates and dates.count("Arguments: rangepartitioning") == 1


def test_reports_scan_only_the_columns_they_need(spark):
    text = plan(jobs.kpi_summary(spark, odd()))
    stats_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "play_count" in line]
    assert stats_scan and all("source_path" in line for line in stats_scan)
    assert not any("engagement_data" in line for line in text.splitlines() if line.startswith("ReadSchema"))


def test_no_report_or_layer_plan_runs_python(spark):
    names = ["media_engagement", "engagement_curve", "daily_stats", "kpi_summary", "plays_by_media_latest",
             "curve_series", "retention_dropoff", "top_media", "listing_page_chains", "probe_summary",
             "silver_daily_stats_latest", "exact_duplicate_removal"]
    for name in names:
        text = plan(getattr(jobs, name)(spark, odd()))
        for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert marker not in text, (name, marker)


def test_current_document_is_limited_before_the_shuffle(spark):
    text = plan(jobs.media_engagement(spark, odd()))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_erased_visitors_are_never_broadcast(spark):
    pages, summary = erasure.erase_visitors(spark.read.parquet(f"{odd()}/probe_pages.parquet"), datetime(2025, 11, 15, tzinfo=timezone.utc))
    assert "Broadcast" not in plan(pages) + plan(summary)


def test_documents_are_gathered_by_date_before_they_become_rows(spark, scratch, monkeypatch):
    frame = type(spark.range(0))
    gathered, hint = [], frame.hint

    def noted(df, name, *keys):
        gathered.append(set(df.columns))
        return hint(df, name, *keys)

    monkeypatch.setattr(frame, "hint", noted)
    jobs.fact_engagement_curve(spark, odd())
    jobs.fact_media_daily_stats(spark, odd())
    jobs.table_row_counts(spark, odd())
    jobs.full_refresh(spark, odd(), warehouse=scratch)
    assert any("engagement_data" in columns for columns in gathered)
    assert not any(columns & {"second_index", "stat_date"} for columns in gathered)
