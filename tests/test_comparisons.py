"""Restated and contradicting figures, library parts, sites and rewatched passages on rows built here.

All media, visitors and addresses are made up for the tests.
"""

import json
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from reelstats import schemas
from reelstats.plans import changes, forecast, library, metrics, reconciliation, visitors


def day(n):
    return date(2025, 11, n)


def test_restatements_follow_landing_times(spark):
    def landed(at, plays, seen, path="raw/media_stats/load_date=2025-11-05/media_id=m1/media_stats.json"):
        return path, at, plays, seen

    rows = [landed("2025-11-05T09:00:00Z", 12, 30), landed(None, 10, 30), landed("2025-11-05T08:00:00+00:00", 10, 30),
            landed("2025-11-05T10:00:00.5Z", 12, None), landed("2025-11-05T09:00:00Z", 12, 30), landed("2025-11-05T11:00:00Z", 12, None),
            landed("2025-11-05T09:00:00Z", 99, 1, "elsewhere/load_date=2025-11-05/media_id=m1")]
    got = changes.engagement_restatements(spark.createDataFrame(
        rows, "source_path string, ingested_at_utc string, play_count long, visitors long"))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        (1, datetime(2025, 11, 5, 9), 10, 12, 30, 30), (2, datetime(2025, 11, 5, 10, 0, 0, 500000), 12, 12, 30, None)]


def test_only_contradicting_sources_are_reported(spark):
    fact = [("m", day(1), 10), ("m", day(2), 15), ("m", day(20), 20), ("n", day(1), 5), ("n", day(2), None), ("n", day(3), 6)]
    aggregated = [("m", day(1), 10), ("m", day(2), 15), ("n", day(1), None)]
    curves = [("m", day(1), [10, 4]), ("m", day(20), [21]), ("n", day(1), []), ("n", day(3), None)]
    daily = [("m", day(2), [("2025-11-01", 7), ("2025-11-02", 9), ("2025-11-02", 4), ("x", 5), ("2025-11-03", 5)]),
             ("m", day(20), [("2025-11-20", 1)]), ("n", day(3), None)]
    of = "media_id string, load_date date, "
    got = reconciliation.source_reconciliation(
        spark.createDataFrame(fact, of + "play_count long"), spark.createDataFrame(aggregated, of + "plays long"),
        spark.createDataFrame(curves, of + "engagement_data array<long>"),
        spark.createDataFrame([(m, d, r and [(x, None, n, None) for x, n in r]) for m, d, r in daily],
                              of + "records array<struct<date: string, load_count: long, play_count: long, hours_watched: double>>"))
    assert {tuple(r) for r in got.collect()} == {
        ("m", day(2), day(1), 15, 15, None, 5, 4),     # of the repeated day the later element counts
        ("m", day(20), day(2), 20, None, 21, 5, None)}  # the document does not reach back to the previous load


def test_library_parts_add_up(spark):
    listed = [("a", day(1), "f1", "old", "s"), ("a", day(2), "f1", "new", None), ("b", day(1), "f1", "zzz", "s"),
              ("c", day(2), None, None, "s"), ("d", day(2), "f1", "newer", None)]
    fact = [("a", day(1), 100, 1, 1.0, 0.5, None), ("a", day(2), 3, 2, None, 0.5, None), ("b", day(1), 4, None, 2.0, 0.1, 0.4), ("x", day(1), 9, 9, 9.0, 0.9, 0.9)]
    got = library.library_performance(
        spark.createDataFrame(listed, "media_id string, load_date date, folder_hashed_id string, folder_name string, section string"),
        spark.createDataFrame(fact, "media_id string, load_date date, play_count long, visitors long, hours_watched double, play_rate double, engagement double"))
    assert {tuple(r)[:8] + tuple(r)[9:] for r in got.collect()} == {
        ("section", "f1", "newer", None, 2, 3, 2, 0.0, None), ("section", "f1", "newer", "s", 1, 4, 0, 2.0, 0.4),
        ("section", None, None, "s", 1, 0, 0, 0.0, None), ("folder", "f1", "newer", None, 3, 7, 2, 2.0, 0.4),
        ("folder", None, None, None, 1, 0, 0, 0.0, None), ("library", None, None, None, 4, 7, 2, 2.0, 0.4)}


def test_hosts(spark):
    urls = {"https://User:pw@WWW.Example.test:8080/a@b?c": "www.example.test", "//cdn.example.test/x": "cdn.example.test",
            "http://[2001:db8::1]:80/": "[2001:db8::1]", "https:///path": None, "about:blank": None, "": None, None: None,
            "https://a_b.example.test?x": "a_b.example.test"}
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.host for r in frame.select("url", visitors.host_of(frame.url).alias("host")).collect()} == urls


def test_events_count_once_where_last_read(spark):
    def event(key, who, percent, url="https://a.test/"):
        return {"event_key": key, "visitor_key": who, "percent_viewed": percent, "embed_url": url}

    pages = [(1, "m1", "events", [event("e1", "v", 0.1), event("e2", "v", 0.25), event("e3", None, None, None), event(None, "v", 1.0)]),
             (2, "m1", "events", [event("e1", "v", 0.75)]), (3, "m1", "visitors", [event("e7", "v", 1.0)])]
    frame = spark.createDataFrame([(i, request, media, endpoint, "2025-11-05", 1, 200, json.dumps(records), datetime(2025, 11, 5))
                                   for i, (request, media, endpoint, records) in enumerate(pages)], schemas.PROBE_PAGES)
    assert {tuple(r) for r in visitors.viewing_by_site(frame).collect()} == {
        ("m1", "a.test", 2, 1, 0.5, 2, 1, 1), ("m1", None, 1, 0, None, 0, 0, 0)}


@pytest.mark.parametrize("values, expected", [
    ([0, 5, 5, 0, 0, 0], (1, 2, 10, 1.0)),
    ([9, 0, 0, 9, 0, 0], (0, 0, 9, 0.5)),           # equal passages: the earliest, then the shortest
    ([1, 2, 1, 2, 1, 2, 0, 3], (7, 7, 3, 0.25)),
    ([0, 3, 1, 3, 0, None, 0, 0], (1, 3, 7, 1.0)),
    ([10**15, 0, 3 * 10**15], (2, 2, 3 * 10**15, 0.75)),
    ([4, 4, 4], None), ([], None), (None, None)])
def test_most_rewatched_passage(spark, values, expected):
    curves = [("m", day(1), [1, 1], [0, 9]), ("m", day(2), [1] * len(values or [0, 0]), values), ("m", day(3), [], [7])]
    frame = spark.createDataFrame(curves, "media_id string, load_date date, engagement_data array<long>, rewatch_data array<long>")
    assert [tuple(r)[2:] for r in metrics.rewatch_highlights(frame).collect()] == ([expected] if expected else [])


def test_forecast_beats_repeating_last_week(spark):
    week, sizes = [1.0, 1.4, 1.5, 1.3, 1.0, 0.7, 0.8], {f"m{i}": 4 + i * i for i in range(30)}
    random = np.random.default_rng(3)
    plays = {(m, day(1) + timedelta(days=d)): int(random.poisson(size * week[d % 7])) for m, size in sizes.items() for d in range(28)}
    rows = [(m, d, d, n) for (m, d), n in plays.items()] + [("gone", day(2), day(1), 50), ("null", day(20), day(20), None), ("late", day(22), day(21), 9)]
    # A later report of an earlier day is not known yet.
    rows += [("m1", day(28), day(20), 10**9), ("m1", day(21), day(25), 10**9)]
    daily = spark.createDataFrame(rows, "media_id string, load_date date, stat_date date, play_count long")
    got = {(r.media_id, r.stat_date): r.forecast_plays for r in forecast.play_forecast(daily).collect()}
    assert set(got) == {(m, day(n)) for m in [*sizes, "gone", "null"] for n in range(22, 29)}
    assert got["gone", day(22)] == got["null", day(25)] == 0

    def error(guess):
        return sum(abs(plays[m, d] ** 0.5 - guess(m, d) ** 0.5) for m in sizes for d in map(day, range(22, 29)))

    assert error(lambda m, d: got[m, d]) <= 0.9 * error(lambda m, d: plays[m, d - timedelta(days=7)])
    assert forecast.play_forecast(daily.limit(0)).count() == 0
    assert forecast.play_forecast(daily, day(14), 10).where("media_id = 'm5'").count() == 10
