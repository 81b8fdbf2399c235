"""Loads and reports over a few landed rows, with results written by hand.

All titles, ids and numbers here are made up for the tests.
"""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from reelstats import jobs, schemas
from reelstats.plans.layers import Warehouse
from reelstats.sources.api import stamp_documents, write_raw_documents
from reelstats.sources.landed import read_fetched
from reelstats.streaming import engagement

D1, D2 = date(2025, 11, 1), date(2025, 11, 2)


def doc(dataset, media, day, at="T06:00:00Z", **body):
    return {"source_path": f"raw/{dataset}/load_date={day}/media_id={media}/{dataset}.json",
            "ingested_at_utc": f"{day}{at}", **body}


def land(spark, folder, **tables):
    """Write the given rows, and every other input table without rows."""
    declared = {name: schema for name, (_, schema) in schemas.LANDED.items()} | schemas.STORED_RESPONSES
    for name, schema in declared.items():
        rows = [tuple(r.get(f) for f in schema.fieldNames()) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def stats(media, day, plays, visitors=1, hours=1.0, **more):
    return doc("media_stats", media, day, play_count=plays, visitors=visitors, hours_watched=hours,
               play_rate=0.5, engagement=0.25, **more)


def listing(day, *records):
    return {"response_id": 1, "request_id": 1, "project_id": 9, "load_date": str(day), "page": 1, "per_page": 100,
            "status": 200, "body": json.dumps(records), "fetched_at": datetime(2025, 11, 1, 6)}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    day = {"date": "2025-10-30", "load_count": 4, "play_count": 2, "hours_watched": 0.5}
    later = {"date": "2025-10-31", "load_count": 7, "play_count": 3, "hours_watched": 1.5}
    return land(
        spark, str(tmp_path_factory.mktemp("small")),
        stats_docs=[stats("a", D1, 10, 5, 1.0), stats("a", D2, 16, 8, 2.0), stats("b", D2, 0, 1, 0.0),
                    stats("untitled", D2, 99)],
        metadata_docs=[doc("media_metadata", m, d, hashed_id=m, name=m.upper(), duration=3.0)
                       for m, d in [("a", D1), ("a", D2), ("b", D2)]],
        curve_docs=[doc("media_engagement_curve", "a", D2, engagement=0.5, engagement_data=[8, 6, 4],
                        rewatch_data=[0, 3])],
        daily_docs=[doc("media_daily_stats", "a", D1, records=[day]),
                    doc("media_daily_stats", "a", D2, records=[{**day, "play_count": 5}, later,
                                                               {**later, "date": "2025-02-30"}])],
        aggregate_docs=[doc("media_aggregated_stats", "a", D1, id=1, hashed_id="a", name="A", stats=(
            40, 5, 12.5, 10, 25.0))],
        listing_pages=[listing(D1, {"id": 1, "hashed_id": "a", "name": "A", "duration": 3, "archived": False,
                                    "updated": "2025-10-01T00:00:00+00:00", "folder": {"name": "F"}},
                               {"id": 2, "name": "no id"})])


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_silver_aggregated_stats(spark, small):
    out = jobs.silver_aggregated_stats(spark, small)
    assert rows(out, "media_id", "load_date", "page_loads", "average_percent_watched") == [("a", D1, 40, 25.0)]


@pytest.mark.parametrize("job", ["silver_media_inventory", "dim_media_inventory", "media_inventory"])
def test_inventory(spark, small, job):
    out = getattr(jobs, job)(spark, small)
    assert rows(out, "media_id", "media_title", "duration", "archived", "folder_name", "load_date") == [
        ("a", "A", 3.0, False, "F", D1)]


@pytest.mark.parametrize("job", ["daily_stats", "selected_daily_stats"])
def test_daily_reports(spark, small, job):
    out = getattr(jobs, job)(spark, small)
    assert rows(out, "media_title", "load_date", "stat_date", "play_count") == [
        ("A", D1, date(2025, 10, 30), 2), ("A", D2, date(2025, 10, 30), 5), ("A", D2, date(2025, 10, 31), 3)]


def test_daily_plays_trend_takes_the_newest_load(spark, small):
    out = jobs.daily_plays_trend(spark, small)
    assert rows(out, "stat_date", "media_count", "play_count") == [
        (date(2025, 10, 30), 1, 5), (date(2025, 10, 31), 1, 3)]


def test_curves(spark, small):
    assert [tuple(r) for r in jobs.curve_series(spark, small).orderBy("second_index").collect()] == [
        ("A", "a", D2, 0, 8, 0), ("A", "a", D2, 1, 6, 3), ("A", "a", D2, 2, 4, None)]
    assert rows(jobs.rewatch_share(spark, small), "watched_seconds", "rewatched_seconds") == [(18, 3)]


def test_trend_watch_time_and_increments(spark, small):
    assert rows(jobs.load_date_trend(spark, small), "load_date", "play_count", "visitors", "hours_watched") == [
        (D1, 10, 5, 1.0), (D2, 16, 9, 2.0)]
    watched = jobs.avg_watch_duration(spark, small).where("media_id in ('a', 'b')")
    assert {(r.media_id, r.load_date): r.seconds_per_play for r in watched.collect()} == {
        ("a", D1): 360.0, ("a", D2): 450.0, ("b", D2): None}
    added = jobs.play_increments(spark, small).where("previous_load_date is not null")
    assert rows(added, "media_id", "load_date", "plays_added", "hours_added") == [("a", D2, 6, 1.0)]


def test_paths_anywhere_load_and_bad_ones_are_quarantined(spark, tmp_path):
    good, other = stats("a", D1, 1), stats("b", D1, 2)
    other["source_path"] = other["source_path"].replace("raw/media_stats", "raw/older_stats")
    undated, flat = stats("c", "2025-13-01", 3), {**stats("d", D1, 4), "source_path": f"raw/load_date={D1}/d.json"}
    root = land(spark, f"{tmp_path}/in", stats_docs=[good, other, undated, flat])
    jobs.full_refresh(spark, root, warehouse=f"{tmp_path}/wh", load_date=D1)
    loaded = spark.read.parquet(f"{tmp_path}/wh/bronze_media_stats")
    assert rows(loaded, "media_id", "play_count") == rows(jobs.bronze_media_stats(spark, root), "media_id", "play_count")
    rejected = spark.read.parquet(f"{tmp_path}/wh/quarantine_load_rejects")
    assert rows(rejected, "source_path") == sorted([(undated["source_path"],), (flat["source_path"],)])


def test_a_loaded_date_without_rows_becomes_empty(spark, tmp_path):
    wh = f"{tmp_path}/wh"
    day = {"date": "2025-10-30", "load_count": 1, "play_count": 1, "hours_watched": 1.0}
    daily = {d: doc("media_daily_stats", "a", d, records=[day]) for d in (D1, D2)}
    both = [stats("a", D1, 1), stats("a", D2, 1)]
    root = land(spark, f"{tmp_path}/in", stats_docs=both, daily_docs=list(daily.values()))
    for d in (D1, D2):
        jobs.full_refresh(spark, root, warehouse=wh, load_date=d)
    rerun = doc("media_daily_stats", "a", D2, at="T09:00:00Z", records=[])
    land(spark, root, stats_docs=both, daily_docs=[daily[D1], daily[D2], rerun])
    counts = {r.table_name: r.rows for r in jobs.full_refresh(spark, root, warehouse=wh, load_date=D2).collect()}
    assert counts["silver_daily_stats"] == counts["fact_media_daily_stats"] == 0 < counts["bronze_daily_stats"]
    assert rows(jobs.daily_stats(spark, root, warehouse=wh), "load_date") == [(D1,)]
    # a table job given the warehouse replaces its dates in the same way
    land(spark, root, daily_docs=[{**daily[D1], "records": []}])
    assert jobs.fact_media_daily_stats(spark, root, warehouse=wh).count() == 0


BODIES = {"media_stats": '{"play_count": %d}', "media_metadata": '{"name": "T"}', "media_daily_stats": "[]",
          "media_engagement_curve": '{"engagement_data": [1]}', "media_aggregated_stats": '{"id": 1}'}


def test_fetched_documents_load_and_one_media_lands_again(spark, tmp_path):
    def fetched(media, plays):
        answers = [(d, media, 200, b % plays if "%d" in b else b) for d, b in BODIES.items()]
        answers = spark.createDataFrame(answers, "dataset string, media_id string, status int, body string")
        write_raw_documents(stamp_documents(answers, D1, datetime(2025, 11, 1, 6)), str(tmp_path))

    fetched("007", 1)
    fetched("b", 2)
    fetched("b", 3)
    jobs.full_refresh(spark, str(tmp_path), warehouse=f"{tmp_path}/wh")
    assert rows(jobs.media_engagement(spark, str(tmp_path), warehouse=f"{tmp_path}/wh"),
                "media_id", "media_title", "play_count") == [("007", "T", 1), ("b", "T", 3)]


def test_many_media_land_in_shared_files(spark, tmp_path):
    answers = spark.range(500).selectExpr("'media_stats' dataset", "string(id) media_id", "200 status", "'{\"play_count\": 1}' body")
    for media in (answers, answers.where("media_id = '7'").withColumn("body", F.lit('{"play_count": 2}'))):
        write_raw_documents(stamp_documents(media, D1, datetime(2025, 11, 1, 6)), str(tmp_path))
    assert len(list(tmp_path.rglob("*.json"))) == 2
    landed = read_fetched(spark, str(tmp_path), "stats_docs").groupBy("play_count").count()
    assert rows(landed, "play_count", "count") == [(1, 499), (2, 1)]


def test_fetch_and_load_skips_dates_with_failures(spark, tmp_path):
    def answer(n, day, dataset, status=200, body=None):
        return {"response_id": n, "dataset": dataset, "media_id": "a", "load_date": str(day), "status": status,
                "body": body or BODIES[dataset].replace("%d", "5"), "fetched_at": datetime(2025, 11, 3, 6, n)}

    first = [answer(n, D1, d) for n, d in enumerate(BODIES)] + [answer(9, D1, "media_stats", 200, '{"play_count": 6}')]
    second = [answer(20 + n, D2, d) for n, d in enumerate(BODIES)] + [answer(30, D2, "media_metadata", 200, '{"na')]
    pages = [listing(d, {"hashed_id": "a"}) | {"response_id": n, "request_id": n} for n, d in enumerate((D1, D2))]
    root, wh = land(spark, f"{tmp_path}/in", media_responses=first + second, listing_pages=pages), f"{tmp_path}/wh"
    for _ in range(2):
        assert rows(jobs.fetch_and_load(spark, root, warehouse=wh), "*") == [
            (D1, 5, 0, True, 1, 1, 1, 0, 1, 6), (D2, 5, 1, False, 0, 0, 0, 0, 0, 0)]
    assert rows(spark.read.parquet(f"{wh}/quarantine_document_answers"), "load_date", "dataset") == [
        (D2, "media_metadata")]
    assert jobs.run_state(spark, root, warehouse=wh).first().last_load_date == D1
    land(spark, root, stats_docs=[stats("a", D1, 1), stats("a", D2, 1)])
    assert rows(jobs.pending_load_dates(spark, root, warehouse=wh), "load_date") == [(D2,)]


def test_stream_survives_a_stop_inside_a_batch(spark, tmp_path, monkeypatch):
    wh, source, progress = Warehouse(spark, f"{tmp_path}/wh"), f"{tmp_path}/in", f"{tmp_path}/progress"

    def arrive(*documents):
        found = [tuple(d.get(f) for f in schemas.STATS_DOCS.fieldNames()) for d in documents]
        spark.createDataFrame(found, schemas.STATS_DOCS).coalesce(1).write.mode("append").parquet(source)

    arrive(stats("a", D1, 1), stats("b", D1, 2))
    engagement.run_engagement_stream(spark, source, wh, progress)
    arrive(stats("a", D1, 5, at="T09:00:00Z"))
    write = Warehouse.write

    def stopped(self, table, df, **options):
        # the date's rows are gone and the new ones have not arrived
        write(self, table, df.limit(0), dates=[D1], **options)
        raise RuntimeError("stopped")

    monkeypatch.setattr(Warehouse, "write", stopped)
    with pytest.raises(Exception):
        engagement.run_engagement_stream(spark, source, wh, progress)
    monkeypatch.setattr(Warehouse, "write", write)
    out = engagement.run_engagement_stream(spark, source, wh, progress)
    assert rows(out, "media_id", "play_count") == [("a", 5), ("b", 2)]
    assert out.where(F.col("load_date") == D1).count() == 2


def test_text_may_follow_numbers_in_a_column(spark, tmp_path):
    from reelstats.plans.evolution import append_evolving
    batches = [spark.createDataFrame([(value, day)], f"v {kind}, load_date date") for value, kind, day in
               [(1, "long", date(2025, 11, 1)), ("n/a", "string", date(2025, 11, 2)), (2.5, "double", date(2025, 11, 3))]]
    assert rows(append_evolving(spark, batches, f"{tmp_path}/t"), "v") == [("1",), ("2.5",), ("n/a",)]


def statistics(spark, folder, *documents, mode="append"):
    found = [tuple(d.get(f) for f in schemas.STATS_DOCS.fieldNames()) for d in documents]
    spark.createDataFrame(found, schemas.STATS_DOCS).coalesce(1).write.mode(mode).parquet(folder)


def test_a_batch_reads_current_landings_and_recent_parts_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(engagement, "MOST_PARTS", 2)
    wh, source, progress = Warehouse(spark, f"{tmp_path}/wh"), f"{tmp_path}/in", f"{tmp_path}/progress"
    write_part, best = engagement._write_part, {}
    for n, (media, plays, hour) in enumerate([("a", 9, 9), ("b", 2, 6), ("a", 3, 7), ("c", 1, 6), ("b", 8, 8), ("a", 4, 5), ("c", 0, 9)]):
        statistics(spark, source, stats(media, D1, plays, at=f"T{hour:02d}:00:00Z"))
        if n == 3:  # a stop while current landings are being stored
            def stopped(df, path, number):
                if path.endswith(engagement.CURRENT):
                    raise RuntimeError("stopped")
                write_part(df, path, number)
            monkeypatch.setattr(engagement, "_write_part", stopped)
            with pytest.raises(Exception):
                engagement.run_engagement_stream(spark, source, wh, progress)
            monkeypatch.setattr(engagement, "_write_part", write_part)
        out = engagement.run_engagement_stream(spark, source, wh, progress)
        best[media] = max(best.get(media, (0, 0)), (hour, plays))
        assert rows(out, "media_id", "play_count") == sorted((m, p) for m, (_, p) in best.items())
    covered = max(engagement._parts(spark, wh.path(f"{engagement.CURRENT}/load_date={D1}")))
    assert covered >= max(engagement._parts(spark, wh.path(f"{engagement.LOG}/load_date={D1}"))) - 1
    # Without the parts that stored landings cover, a batch gives the same table.
    spark.createDataFrame([], "x int").write.mode("overwrite").parquet(wh.path(f"{engagement.LOG}/load_date={D1}/part=0"))
    # A stream with a new checkpoint continues from what is stored.
    statistics(spark, f"{tmp_path}/later", stats("b", D1, 7, at="T07:00:00Z"), stats("d", D1, 1))
    out = engagement.run_engagement_stream(spark, f"{tmp_path}/later", wh, f"{tmp_path}/other")
    assert rows(out, "media_id", "play_count") == [("a", 9), ("b", 8), ("c", 0), ("d", 1)]


def test_compacted_landings_replace_the_landings(spark, tmp_path):
    from reelstats.plans import compaction
    wh = f"{tmp_path}/wh"
    stamped = {**stats("a", D1, 5, at="T08:00:00Z"), "media_id": " A ", "load_date": None}
    root = land(spark, f"{tmp_path}/in", stats_docs=[stats("a", D1, 1), stamped, stamped, stats("b", D2, 2), stats("c", "2025-13-01", 3)],
                daily_docs=[doc("media_daily_stats", "a", D1, records=[])])
    report = jobs.landing_compaction(spark, root, warehouse=wh)
    assert rows(report, "dataset", "load_date", "landings", "documents", "superseded", "earliest_current_at") == [
        ("daily_docs", D1, 1, 1, 0, datetime(2025, 11, 1, 6)), ("stats_docs", D1, 3, 1, 2, datetime(2025, 11, 1, 8)),
        ("stats_docs", D2, 1, 1, 0, datetime(2025, 11, 2, 6))]
    folder = compaction.latest_compaction(Warehouse(spark, wh))
    kept = jobs.landed_tables(spark, folder)["stats_docs"]
    assert rows(kept.where("media_id is not null"), "media_id", "play_count") == [(" A ", 5)] and kept.count() == 2

    def built(source):
        return [rows(job(spark, source), "media_id", "load_date") for job in (jobs.fact_media_engagement, jobs.bronze_daily_stats)]

    assert built(folder) == built(root)
    # Landed again alone, an older document changes nothing and a newer one is current.
    later = [tuple(d.get(f) for f in schemas.STATS_DOCS.fieldNames()) for d in (stats("a", D1, 6, at="T07:00:00Z"), stats("b", D2, 7, at="T07:00:00Z"))]
    compaction.add_landings(spark.createDataFrame(later, schemas.STATS_DOCS), folder, "stats_docs")
    assert rows(jobs.fact_media_engagement(spark, folder), "media_id", "play_count") == [("a", 5), ("b", 7)]
    again = jobs.landing_compaction(spark, folder, warehouse=wh).where("dataset = 'stats_docs'")
    assert rows(again, "load_date", "landings", "documents") == [(D1, 2, 1), (D2, 2, 1)]
    newest = compaction.latest_compaction(Warehouse(spark, wh))
    assert newest != folder and rows(jobs.fact_media_engagement(spark, newest), "media_id", "play_count") == [("a", 5), ("b", 7)]
    assert rows(jobs.streaming_refresh(spark, newest), "media_id", "play_count") == [("a", 5), ("b", 7)]
