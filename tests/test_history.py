"""Visitor tables, attribute versions, library changes, gaps and benchmarks on rows built here.

All visitors, media and times are made up for the tests.
"""

import json
import statistics
from datetime import date, datetime

import numpy as np
import pytest

from reelstats import jobs, schemas
from reelstats.operators import medians
from reelstats.plans import changes, completeness, ingest, metrics, visitors


def day(n):
    return date(2025, 11, n)


def at(n, hour=0):
    return f"2025-11-{n:02d}T{hour:02d}:00:00Z"


def probe_pages(spark, requests):
    """requests: (request_id, media_id, endpoint, load day, records), one page each."""
    return spark.createDataFrame([(i, request, media, endpoint, str(day(n)), 1, 200, json.dumps(records), datetime(2025, 11, n))
                                  for i, (request, media, endpoint, n, records) in enumerate(requests)], schemas.PROBE_PAGES)


def visitor(key, active, loads, plays, browser="Fox"):
    return {"visitor_key": key, "created_at": at(1), "last_active_at": active, "load_count": loads, "play_count": plays,
            "user_agent_details": {"browser": browser, "platform": "mac"}}


def event(key, who, received, percent):
    return {"event_key": key, "visitor_key": who, "received_at": received, "percent_viewed": percent}


@pytest.fixture
def requests():
    return [
        (1, "m1", "visitors", 5, [visitor("a", at(4), 3, 1), visitor("b", None, 9, 9, None), visitor(None, at(4), 1, 1)]),
        # Read again later: the totals grew, and the events come a second time with one more.
        (2, "m1", "visitors", 5, [visitor("a", at(5), 4, 2, "Ape"), visitor("b", "never", 1, 0)]),
        (3, "m1", "events", 5, [event("e1", "a", at(4, 6), 0.2), event("e2", "c", at(4, 7), None)]),
        (4, "m1", "events", 5, [event("e1", "a", at(4, 6), 0.2), event("e3", "a", at(4, 5), 0.9), event("e4", None, at(4), 1.0)]),
        (5, "m2", "events", 6, [event("e9", "a", at(6), 0.5), event(None, "a", "soon", 0.1)]),
    ]


def test_visitor_fact_merges_totals_and_events(spark, requests):
    records = visitors.visitor_records(probe_pages(spark, requests))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in visitors.fact_visitor_engagement(records).collect()}
    assert got == {
        ("m1", day(5), "a"): (4, 2, 2, 0.9, datetime(2025, 11, 4, 6)),
        ("m1", day(5), "b"): (1, 0, 0, None, None),  # neither time is readable: the later request counts
        ("m1", day(5), "c"): (None, None, 1, None, datetime(2025, 11, 4, 7)),
        ("m2", day(6), "a"): (None, None, 1, 0.5, datetime(2025, 11, 6))}
    again = visitors.visitor_records(probe_pages(spark, requests + [(6, *requests[3][1:])]))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in visitors.fact_visitor_engagement(again).collect()} == got


def test_visitor_dimension(spark, requests):
    got = {r.visitor_key: tuple(r)[1:] for r in visitors.dim_visitor(visitors.visitor_records(probe_pages(spark, requests))).collect()}
    assert got == {
        "a": (datetime(2025, 11, 1), datetime(2025, 11, 6), "Ape", "mac", 2),
        "b": (datetime(2025, 11, 1), datetime(2025, 11, 1), "Fox", "mac", 1),
        "c": (datetime(2025, 11, 4, 7), datetime(2025, 11, 4, 7), None, None, 1)}


def test_a_rerun_replaces_each_loaded_date(spark, requests, scratch):
    for number, kept in enumerate([requests, [requests[2], requests[4][:4] + ([],)]]):
        probe_pages(spark, kept).write.parquet(f"{scratch}/{number}/probe_pages.parquet")
        fact = jobs.fact_visitor_engagement(spark, f"{scratch}/{number}", warehouse=f"{scratch}/warehouse")
        found = {(r.load_date, r.visitor_key) for r in fact.collect()}
    assert found == {(day(5), "a"), (day(5), "c")}  # no row of the sixth is left


def test_versions_end_where_an_attribute_changes(spark):
    titles = [(1, "x"), (2, "x"), (5, "x"), (6, "y"), (7, None), (8, None), (9, "x")]  # nothing on the third and fourth
    dim = spark.createDataFrame([("m", day(n), t, 1.5, "ready", "Video") for n, t in titles] + [("n", day(2), None, None, None, None)],
                                "media_id string, load_date date, media_title string, duration double, status string, media_type string")
    got = sorted((r.media_id, r.valid_from, r.valid_to, r.is_current, r.media_title, r.snapshot_count) for r in changes.dim_media_history(dim).collect())
    assert got == [("m", day(1), day(6), False, "x", 3), ("m", day(6), day(7), False, "y", 1), ("m", day(7), day(9), False, None, 2),
                   ("m", day(9), None, True, "x", 1), ("n", day(2), None, True, None, 1)]


def test_library_changes(spark):
    def media(key, name="t", **more):
        return {"hashed_id": key, "name": name, "status": "ready", "archived": False, **more}

    listings = [(1, 200, [media("a"), media("b"), media("c", section="s"), media("c", section="late")]),
                (2, 503, None),  # a failed listing removes nothing
                (3, 200, [media("a", "new"), media("c", folder={"name": "f"}), media("d"), media(None)]),
                (4, 200, [media("a", "new"), media("c", folder={"name": "f"}), media("d")]),
                (5, 200, [])]
    pages = spark.createDataFrame([(n, n, 9, str(day(n)), 1, 100, status, json.dumps(body), datetime(2025, 11, n)) for n, status, body in listings],
                                  schemas.LISTING_PAGES)
    got = {tuple(r) for r in changes.inventory_changes(ingest.land_inventory(pages)).collect()}
    assert got == {(9, day(3), day(1), *change) for change in [
        ("a", "name", "t", "new"), ("b", "listed", "true", "false"), ("d", "listed", "false", "true"),
        ("c", "section", "late", None), ("c", "folder", None, "f")]} | {
        (9, day(5), day(4), key, "listed", "true", "false") for key in "acd"}


def test_gaps_between_a_medias_days(spark):
    def paths(*days):
        return spark.createDataFrame([(f"raw/x/load_date={d}/media_id=m/x.json",) for d in days], "source_path string")

    landed = {t: paths(day(1), day(1), "2025-11-31") for t in completeness.EXPECTED.values()} | {"stats_docs": paths(day(1), day(4))}
    listed = spark.createDataFrame([("m", day(1)), ("n", day(2))], "media_id string, load_date date")
    got = sorted(tuple(r) for r in completeness.missing_documents(landed, listed).collect())
    assert got == [("m", day(2), *[False] * 6), ("m", day(3), *[False] * 6), ("m", day(4), True, *[False] * 5), ("n", day(2), *[False] * 5, True)]


def test_benchmark_counts_each_media_once(spark):
    curves = [("a", day(1), [100] * 9), ("a", day(2), [10, 5]), ("a", day(3), []), ("b", day(1), [4, 4, None, 1]), ("c", day(1), [0, 1]),
              ("d", day(1), [2]), ("e", day(1), None), ("f", day(1), [None, 3])]
    frame = spark.createDataFrame(curves, "media_id string, load_date date, engagement_data array<long>")
    got = {r.percent: (r.media_count, r.mean_retention, r.median_retention) for r in metrics.retention_benchmark(frame).collect()}
    assert set(got) == set(range(100))
    assert got[0] == got[49] == (3, 1, 1)
    assert got[50] == (2, 0.75, 0.75) and got[99] == (3, pytest.approx(1.75 / 3), 0.5)


def test_medians_are_exact_however_coarse_the_sketch(spark, monkeypatch):
    monkeypatch.setattr(medians, "ACCURACY", 20)
    random = np.random.default_rng(1)
    groups = {"even": random.random(1000), "odd": random.random(1001), "ties": random.integers(0, 3, 500), "one": [7.0], "two": [1.0, 2.0]}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("odd", None), ("none", None)]
    got = dict(map(tuple, medians.exact_medians(spark.createDataFrame(rows, "key string, v double").repartition(6), ["key"], "v").collect()))
    assert got == {k: statistics.median(map(float, v)) for k, v in groups.items()}
