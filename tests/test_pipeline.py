"""Refreshes, the stream, the catalog and exports, over the odd landed tables."""

import os
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from reelstats import jobs, schemas
from reelstats.plans import export
from reelstats.plans.layers import Warehouse
from reelstats.plans.refresh import RUN_LOG, RUN_LOG_SCHEMA
from reelstats.streaming.engagement import run_engagement_stream
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root

FACT_COLS = ["media_id", "play_count", "play_rate", "engagement", "hours_watched", "visitors",
             "load_date", "engagement_date", "surrogate_key"]


def odd():
    return f"{data_root()}/odd"


def snapshot(spark, wh, tables):
    out = {}
    for t in tables:
        df = spark.read.parquet(wh.path(t))
        cols = [c for c in df.columns if not c.endswith("_timestamp")]
        out[t] = Counter(rows_of(df.select(*cols).collect()))
    return out


def test_incremental_refresh_is_rerunnable(spark, scratch):
    first = jobs.incremental_refresh(spark, odd(), warehouse=scratch)
    report = sorted(tuple(r) for r in first.collect())
    pending = sorted(r.load_date for r in jobs.pending_load_dates(spark, odd()).collect())
    assert [r[0] for r in report] == pending and len(pending) > 0
    wh = Warehouse(spark, scratch)
    tables = ["bronze_media_stats", "silver_daily_stats", "fact_media_engagement", "dim_media_inventory",
              "fact_engagement_curve"]
    before = snapshot(spark, wh, tables)
    second = jobs.incremental_refresh(spark, odd(), warehouse=scratch)
    assert second.count() == 0
    assert snapshot(spark, wh, tables) == before
    log = wh.read(RUN_LOG, RUN_LOG_SCHEMA).collect()
    assert sorted(r.last_load_date for r in log) == [d.isoformat() for d in pending]
    # every pending date got exactly its gold rows
    fact = jobs.fact_media_engagement(spark, odd()).where(F.col("load_date").isin(pending))
    assert dict((r[0], r[1]) for r in report) == {
        r.load_date: r["count"] for r in fact.groupBy("load_date").count().collect()}


def test_full_refresh_loads_one_date_twice_the_same(spark, scratch):
    a = sorted(tuple(r) for r in jobs.full_refresh(spark, odd(), warehouse=scratch).collect())
    b = sorted(tuple(r) for r in jobs.full_refresh(spark, odd(), warehouse=scratch).collect())
    assert a == b and len(a) == 17 and len({r[1] for r in a}) == 1
    assert dict((r[0], r[2]) for r in a)["fact_media_engagement"] > 0


def test_stream_equals_batch_whatever_the_batches(spark, scratch):
    src = f"{scratch}/landing"
    stats = spark.read.schema(schemas.STATS_DOCS).parquet(f"{odd()}/stats_docs.parquet")
    # newest landings first, so reruns and late documents arrive before older ones
    ordered = stats.orderBy(F.col("ingested_at_utc").desc_nulls_first()).coalesce(1).collect()
    chunks = [ordered[i::4] for i in range(4)]
    wh = Warehouse(spark, f"{scratch}/wh")
    ck = f"{scratch}/ck"
    for i, chunk in enumerate(chunks[:2]):
        spark.createDataFrame(chunk, schemas.STATS_DOCS).coalesce(1).write.parquet(f"{src}/part{i}")
    run_engagement_stream(spark, f"{src}/*", wh, ck, files_per_batch=1)
    # a restart with the same checkpoint picks up only the new files
    for i, chunk in enumerate(chunks[2:], start=2):
        spark.createDataFrame(chunk, schemas.STATS_DOCS).coalesce(1).write.parquet(f"{src}/part{i}")
    got = run_engagement_stream(spark, f"{src}/*", wh, ck, files_per_batch=1)
    want = jobs.fact_media_engagement(spark, odd(), warehouse=f"{scratch}/batch")
    assert_same_rows(got.select(*FACT_COLS).collect(), want.select(*FACT_COLS).collect(), "stream")


def test_catalog_registers_what_is_stored(spark, scratch):
    jobs.fact_media_engagement(spark, odd(), warehouse=scratch)
    files = {str(p): p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet") if p.is_file()}
    a = sorted(tuple(r) for r in jobs.catalog_registration(spark, odd(), warehouse=scratch).collect())
    b = sorted(tuple(r) for r in jobs.catalog_registration(spark, odd(), warehouse=scratch).collect())
    assert a == b and len(a) == 7
    counts = {r.table_name: r.row_count for r in jobs.table_row_counts(spark, odd(), warehouse=scratch).collect()}
    assert counts.pop("gold_fact_media_engagement") == jobs.fact_media_engagement(spark, odd()).count()
    assert set(counts.values()) == {0}
    assert files == {str(p): p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet") if p.is_file()}


def test_csv_round_trip_keeps_awkward_titles(spark, scratch):
    # made-up titles with a comma, quotes, an emoji, a line break, spaces and a very long one
    titles = ['a, b', 'say "hi"', 'clip 🎬', 'two\nlines', '  padded  ', '', None, 'x' * 5000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, media_title string")
    path = f"{scratch}/csv"
    export.export_csv(df, path)
    back = export.read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.i) == sorted(df.collect(), key=lambda r: r.i)
    first = next(p for p in sorted(os.listdir(path)) if p.endswith(".csv"))
    with open(os.path.join(path, first), encoding="utf-8") as fh:
        assert fh.readline().strip() == "i,media_title"


def test_report_csv_export_of_stored_tables_twice(spark, scratch):
    jobs.fact_media_engagement(spark, odd(), warehouse=scratch)
    jobs.dim_media(spark, odd(), warehouse=scratch)
    want = jobs.media_engagement(spark, odd(), warehouse=scratch)
    for runs in (1, 2):
        got = jobs.report_csv_export(spark, odd(), warehouse=scratch)
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
        assert_same_rows(got.collect(), want.collect(), "csv")
        exports = list(Path(scratch, "exports").iterdir())
        assert len(exports) == runs
        assert sorted(os.listdir(exports[0])) == ["daily_stats", "media_engagement", "media_inventory"]


def test_missing_input_stops_before_any_write(spark, scratch):
    import pytest

    from reelstats.plans import refresh
    from reelstats.sources.landed import read_landed

    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(Exception):
        landed = jobs.landed_tables(spark, odd())
        landed["curve_docs"] = read_landed(spark, f"{scratch}/nowhere", "curve_docs")
        refresh.incremental_refresh(spark, landed, None, None, wh)
    assert not os.path.exists(f"{scratch}/wh")
    # an input whose folder exists but holds no files also stops the load
    os.makedirs(f"{scratch}/empty/curve_docs.parquet")
    landed = jobs.landed_tables(spark, odd())
    landed["curve_docs"] = read_landed(spark, f"{scratch}/empty", "curve_docs")
    with pytest.raises(RuntimeError):
        refresh.incremental_refresh(spark, landed, None, None, wh)
    assert not os.path.exists(f"{scratch}/wh/bronze_media_stats")


def test_full_refresh_counts_equal_each_table_on_its_date(spark, scratch):
    out = {r.table_name: (r.load_date, r.rows) for r in jobs.full_refresh(spark, odd(), warehouse=scratch).collect()}
    day = out["fact_media_engagement"][0]
    assert day == jobs.latest_load_date(spark, odd()).first().load_date
    for table in ["bronze_media_stats", "silver_media_stats", "fact_media_engagement", "dim_media",
                  "fact_engagement_curve", "fact_media_daily_stats", "silver_aggregated_stats",
                  "dim_media_inventory", "silver_media_inventory", "bronze_engagement_curve"]:
        whole = getattr(jobs, table)(spark, odd(), warehouse=f"{scratch}/whole")
        assert out[table][1] == whole.where(F.col("load_date") == F.lit(day)).count(), table


def test_reports_from_stored_tables_equal_reports_from_landed(spark, scratch):
    # load every date: the seed run log commits most dates, so start from none
    wh = Warehouse(spark, scratch)
    from reelstats.plans import refresh

    landed = jobs.landed_tables(spark, odd())
    refresh.incremental_refresh(spark, landed, jobs._read(spark, odd(), "listing_pages"), None, wh)
    for name in ["media_engagement", "engagement_curve", "daily_stats", "media_inventory", "kpi_summary",
                 "plays_by_media_latest", "selected_daily_stats", "curve_series", "retention_dropoff",
                 "daily_plays_trend", "top_media", "play_increments"]:
        stored = getattr(jobs, name)(spark, odd(), warehouse=scratch)
        lazy = getattr(jobs, name)(spark, odd())
        cols = [c for c in lazy.columns if not c.endswith("_timestamp")]
        assert_same_rows(stored.select(*cols).collect(), lazy.select(*cols).collect(), name)


def test_restart_after_failure_repeats_the_run_safely(spark, scratch, monkeypatch):
    import pytest

    from reelstats.plans import refresh

    landed = jobs.landed_tables(spark, odd())
    listing = jobs._read(spark, odd(), "listing_pages")
    seed = jobs._read(spark, odd(), "run_checkpoints")
    crashing = Warehouse(spark, f"{scratch}/crash")
    src, builder = refresh.GOLD_BUILDERS["fact_engagement_curve"]

    def broken(df, run):
        raise RuntimeError("executor lost")

    monkeypatch.setitem(refresh.GOLD_BUILDERS, "fact_engagement_curve", (src, broken))
    with pytest.raises(RuntimeError):
        refresh.incremental_refresh(spark, landed, listing, seed, crashing)
    assert crashing.read(RUN_LOG, RUN_LOG_SCHEMA).count() == 0
    monkeypatch.setitem(refresh.GOLD_BUILDERS, "fact_engagement_curve", (src, builder))
    after = sorted(tuple(r) for r in refresh.incremental_refresh(spark, landed, listing, seed, crashing).collect())
    clean = Warehouse(spark, f"{scratch}/clean")
    want = sorted(tuple(r) for r in refresh.incremental_refresh(spark, landed, listing, seed, clean).collect())
    assert after == want
    tables = ["bronze_media_stats", "silver_engagement_curve", "fact_engagement_curve", "dim_media_inventory"]
    assert snapshot(spark, crashing, tables) == snapshot(spark, clean, tables)
    assert crashing.read(RUN_LOG, RUN_LOG_SCHEMA).count() == clean.read(RUN_LOG, RUN_LOG_SCHEMA).count()
