"""Page chains, envelopes, probe summaries and the run log on rows built here."""

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import paging
from reelstats.plans import ingest
from reelstats.sources.api import fetch_requests, keyed_fetch, keyed_fetch_stored

T0 = datetime(2025, 11, 5, 5, 30)


def records(n, start=0):
    # made-up media records of a listing page
    return [{"id": i, "hashed_id": f"h{i:05d}", "name": f"title {i}"} for i in range(start, start + n)]


def listing(spark, chains):
    """chains: request_id -> list of (page, status, body)."""
    rows, rid = [], 1
    for req, pages in chains.items():
        for page, status, body in pages:
            rows.append((rid, req, 9, "2025-11-05", page, 100, status, body, T0))
            rid += 1
    return spark.createDataFrame(rows, schemas.LISTING_PAGES)


def chain_counts(spark, chains):
    out = ingest.listing_page_chains(listing(spark, chains)).collect()
    return {r.request_id: (r.pages_read, r.ok, r.record_count) for r in out}


def test_client_stops_after_first_short_page(spark):
    chains = {
        1: [(1, 200, json.dumps(records(100))), (2, 200, json.dumps(records(56, 100)))],
        2: [(1, 200, json.dumps(records(100))), (2, 200, json.dumps(records(100, 100))), (3, 200, "[]")],
        3: [(1, 200, json.dumps(records(100))), (2, 200, json.dumps(records(40, 100))),
            (3, 200, json.dumps(records(100, 140)))],
    }
    assert chain_counts(spark, chains) == {1: (2, True, 156), 2: (3, True, 200), 3: (2, True, 140)}


def test_failed_and_truncated_end_pages(spark):
    chains = {
        # made-up error bodies, as a rate limiter or a cut connection would leave them
        4: [(1, 200, json.dumps(records(100))), (2, 429, "rate limited")],
        5: [(1, 200, json.dumps(records(100))[:-20])],
        6: [(1, 200, json.dumps(records(30))), (2, 500, "late failure is never read")],
    }
    assert chain_counts(spark, chains) == {4: (2, False, None), 5: (1, False, None), 6: (1, True, 30)}


def test_long_chain_counts_pages_until_its_end(spark):
    size = paging.SPAN
    full = [(page, 200, '[{"id": 1}]') for page in range(1, 2 * size + 6)]
    ended, stale = size + 2, [(3 * size, 200, "[]")]
    chains = {1: full, 2: [p if p[0] != ended else (ended, 200, "[]") for p in full] + stale,
              3: [p if p[0] != ended else (ended, 500, "down") for p in full]}
    pages = listing(spark, chains).withColumn("per_page", F.lit(1))
    out = {r.request_id: (r.pages_read, r.ok, r.record_count) for r in ingest.listing_page_chains(pages).collect()}
    assert out == {1: (2 * size + 5, True, 2 * size + 5), 2: (ended, True, ended - 1), 3: (ended, False, None)}


def test_envelopes_and_duplicate_pages(spark):
    r = records(1)
    chains = {
        7: [(1, 200, json.dumps({"data": [], "items": r}))],
        8: [(1, 200, json.dumps(r))],
        9: [(1, 200, "{}")],
        10: [(1, 200, "7")],
        11: [(1, 200, json.dumps({"medias": records(100)})), (1, 200, json.dumps({"medias": records(3)})),
             (2, 200, json.dumps({"results": records(2, 100)}))],
    }
    assert chain_counts(spark, chains) == {7: (1, True, 1), 8: (1, True, 1), 9: (1, True, 0),
                                           10: (1, True, 0), 11: (2, True, 102)}
    recs = ingest.listing_records(listing(spark, chains)).where("request_id = 7").collect()
    assert [(r.page, r.position, r.media_id, r.source_id) for r in recs] == [(1, 0, "h00000", 0)]


def test_inventory_lands_newest_success_only(spark):
    rows = [
        (1, 1, 9, "2025-11-05", 1, 100, 200, json.dumps(records(2)), datetime(2025, 11, 5, 5)),
        (2, 2, 9, "2025-11-05", 1, 100, 200, json.dumps(records(3, 10)), datetime(2025, 11, 5, 8)),
        (3, 3, 9, "2025-11-05", 1, 100, 503, "down", datetime(2025, 11, 5, 9)),
        (4, 4, 9, "2025-11-06", 1, 100, 500, "down", datetime(2025, 11, 6, 5)),
    ]
    pages = spark.createDataFrame(rows, schemas.LISTING_PAGES)
    out = ingest.inventory_ingest(pages).collect()
    assert [(r.load_date, r.request_id, r.record_count, r.media_ids) for r in out] == [
        (date(2025, 11, 5), 2, 3, ["h00010", "h00011", "h00012"])]
    failed = ingest.listing_failures(pages).collect()
    assert sorted(r.response_id for r in failed) == [3, 4]


def probes(spark, chains, endpoint="visitors"):
    rows, rid = [], 1
    for req, pages in chains.items():
        for page, status, body in pages:
            rows.append((rid, req, "m1", endpoint, "2025-11-05", page, status, body, T0))
            rid += 1
    return spark.createDataFrame(rows, schemas.PROBE_PAGES)


def visitors(n, start=0):
    # made-up visitor records of a probe page
    return [{"visitor_key": f"v{i:04d}", "created_at": "2025-10-01T00:00:00Z"} for i in range(start, start + n)]


def test_probe_summary_keeps_first_500_keys_and_full_count(spark):
    pages = [(p + 1, 200, json.dumps({"visitors": visitors(100, 100 * p)})) for p in range(5)]
    pages.append((6, 200, json.dumps(visitors(1, 500))))
    chains = {1: pages, 2: [(1, 404, '{"error":"Resource not found"}')], 3: [(1, 200, "[]")]}
    out = {r.request_id: r for r in ingest.probe_summary(probes(spark, chains)).collect()}
    assert out[1].status == "success" and out[1].record_count == 501
    assert out[1].first_keys == [f"v{i:04d}" for i in range(500)]
    assert (out[2].status, out[2].record_count, out[2].first_keys, out[2].error) == (
        "failed", None, None, '{"error":"Resource not found"}')
    assert (out[3].record_count, out[3].first_keys) == (0, [])


def test_probe_pages_stored_out_of_order(spark):
    pages = [(3, 200, json.dumps(visitors(10, 200))), (1, 200, json.dumps(visitors(100))),
             (2, 200, json.dumps(visitors(100, 100)))]
    recs = ingest.probe_records(probes(spark, {1: pages})).orderBy("page", "position").collect()
    assert len(recs) == 210 and recs[0].record_key == "v0000" and recs[-1].record_key == "v0209"
    assert recs[0].record_time == datetime(2025, 10, 1)


def checkpoints(spark, rows):
    return spark.createDataFrame(rows, schemas.RUN_CHECKPOINTS)


def test_run_state_and_pending_dates(spark):
    cks = checkpoints(spark, [(1, "1970-01-01T00:00:00Z", None), (3, "unreadable", "2025-13-40"),
                              (2, "2025-11-05T07:00:00Z", "2025-11-05"),
                              (4, "2025-11-05T07:00:00.000000Z", "2025-11-04")])
    st = ingest.run_state(cks).collect()
    assert [(r.last_successful_run_utc, r.last_load_date) for r in st] == [
        (datetime(2025, 11, 5, 7), date(2025, 11, 4))]
    empty = ingest.run_state(checkpoints(spark, [(3, "unreadable", None)])).collect()
    assert [(r.last_successful_run_utc, r.last_load_date) for r in empty] == [(datetime(1970, 1, 1), None)]
    stats = spark.createDataFrame(
        [(f"raw/media_stats/load_date={d}/media_id=m/media_stats.json", None, None, None, 1, 0.1, 0.1, 0.1, 1)
         for d in ["2025-11-04", "2025-11-05", "2025-11-06", "2025-11-07", "2025-11-31"]], schemas.STATS_DOCS)
    pending = sorted(r.load_date for r in ingest.pending_load_dates(stats, cks).collect())
    assert pending == [date(2025, 11, 6), date(2025, 11, 7)]
    assert ingest.latest_load_date(stats).first().load_date == date(2025, 11, 7)


def test_latest_load_date_fails_without_valid_dates(spark):
    import pytest

    stats = spark.createDataFrame(
        [("raw/media_stats/load_date=x/media_id=m/media_stats.json", None, None, None, 1, 0.1, 0.1, 0.1, 1)],
        schemas.STATS_DOCS)
    with pytest.raises(Exception):
        ingest.latest_load_date(stats).collect()


def test_keyed_fetch_calls_every_pair_and_keeps_failures(spark):
    ids = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "media_id string")
    requests = fetch_requests(ids, ["media_stats", "media_metadata"])

    def fetch(dataset, media_id):
        # a made-up service: media b has no metadata
        if media_id == "b" and dataset == "media_metadata":
            raise ConnectionError("no route")
        return 200, json.dumps({"dataset": dataset, "media_id": media_id})

    out = sorted(tuple(r) for r in keyed_fetch(requests, fetch, partitions=3).collect())
    assert [(d, m, s) for d, m, s, _ in out] == [
        ("media_metadata", "a", 200), ("media_metadata", "b", 0), ("media_stats", "a", 200),
        ("media_stats", "b", 200)]
    stored = spark.createDataFrame([("media_stats", "a", 200, "{}")], "dataset string, media_id string, status int, body string")
    answered = sorted((r.dataset, r.media_id, r.status) for r in keyed_fetch_stored(requests, stored).collect())
    assert answered[0] == ("media_metadata", "a", 404) and ("media_stats", "a", 200) in answered


def test_paged_fetch_reads_until_short_page(spark):
    from reelstats.sources.api import paged_fetch

    sizes = {1: [100, 56], 2: [100, 100, 0], 3: [100, 40, 100], 4: [100, "fail"]}

    def fetch_page(request, page, page_size):
        # a made-up listing service answering from the sizes above
        plan = sizes[request["request_id"]]
        if page > len(plan):
            return 200, "[]"
        if plan[page - 1] == "fail":
            return 503, "unavailable"
        return 200, json.dumps(records(plan[page - 1], 100 * page))

    requests = spark.createDataFrame([(k,) for k in sizes], "request_id long")
    pages = paged_fetch(requests, fetch_page, partitions=2)
    got = {}
    for r in pages.collect():
        got.setdefault(r.request_id, []).append((r.page, r.status))
    assert {k: sorted(v) for k, v in got.items()} == {
        1: [(1, 200), (2, 200)], 2: [(1, 200), (2, 200), (3, 200)], 3: [(1, 200), (2, 200)],
        4: [(1, 200), (2, 503)]}
    stored = (pages.withColumn("response_id", F.monotonically_increasing_id())
              .withColumn("project_id", F.lit(9).cast("long")).withColumn("load_date", F.lit("2025-11-05"))
              .withColumn("per_page", F.lit(100)))
    chains = {r.request_id: (r.ok, r.record_count) for r in ingest.listing_page_chains(stored).collect()}
    assert chains == {1: (True, 156), 2: (True, 200), 3: (True, 140), 4: (False, None)}


def test_keyed_fetch_failures_abort_and_documents_land(spark, scratch):
    import pytest

    from reelstats.sources.api import abort_on_failure, stamp_documents, write_raw_documents

    responses = spark.createDataFrame(
        [("media_stats", "a", 200, '{"play_count": 1}'), ("media_daily_stats", "a", 200, '[{"date": "2025-11-05"}]'),
         ("media_stats", "b", 500, "boom")], "dataset string, media_id string, status int, body string")
    with pytest.raises(RuntimeError):
        abort_on_failure(responses)
    good = abort_on_failure(responses.where("status = 200"))
    docs = stamp_documents(good, date(2025, 11, 5), datetime(2025, 11, 5, 6, 0))
    write_raw_documents(docs, scratch)
    back = spark.read.json(f"{scratch}/raw").orderBy("dataset").collect()
    assert [(r.dataset, r.media_id, str(r.load_date), r.ingested_at_utc) for r in back] == [
        ("media_daily_stats", "a", "2025-11-05", "2025-11-05T06:00:00Z"),
        ("media_stats", "a", "2025-11-05", "2025-11-05T06:00:00Z")]
    assert json.loads(back[0].body) == {"records": [{"date": "2025-11-05"}]}


def test_concat_batches_fills_missing_columns(spark):
    from reelstats.operators.sets import concat_batches

    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "n")], "x int, y string")
    assert sorted(tuple(r) for r in concat_batches([a, b]).collect()) == [(1, None), (2, "n")]


def test_visitor_stats_documents_group_endpoints(spark):
    chains = {1: [(1, 200, json.dumps(visitors(3)))], 2: [(1, 404, '{"error":"Resource not found"}')]}
    rows, rid = [], 1
    for req, endpoint in [(1, "visitors"), (2, "engagement")]:
        for page, status, body in chains[req]:
            rows.append((rid, req, "m1", endpoint, "2025-11-05", page, status, body, T0))
            rid += 1
    docs = ingest.visitor_stats_documents(ingest.probe_summary(
        spark.createDataFrame(rows, schemas.PROBE_PAGES))).collect()
    assert len(docs) == 1
    assert [(e.endpoint, e.status, e.record_count) for e in docs[0].endpoints] == [
        ("engagement", "failed", None), ("visitors", "success", 3)]


def test_hot_request_with_thousands_of_pages(spark):
    import random

    n_pages = 1500
    # one hot chain stored out of order, a page stored twice, the final short page never stored
    pages = [(p, 200, json.dumps({"visitors": visitors(100, 100 * (p - 1))})) for p in range(1, n_pages + 1)]
    pages.append((7, 200, json.dumps({"visitors": visitors(100, 600)})))
    random.Random(5).shuffle(pages)
    small = {2: [(1, 200, json.dumps(visitors(3)))]}
    df = probes(spark, {1: pages, **small}).repartition(16)
    out = {r.request_id: r for r in ingest.probe_summary(df).collect()}
    assert out[1].record_count == 100 * n_pages
    assert out[1].first_keys == [f"v{i:04d}" for i in range(500)]
    assert out[2].record_count == 3
    recs = ingest.probe_records(df).where("request_id = 1")
    assert recs.count() == 100 * n_pages
    assert recs.select("record_key").distinct().count() == 100 * n_pages


def test_a_body_must_be_json_to_its_end(spark):
    from pyspark.sql import functions as F
    from reelstats.functions.records import parse_body
    bodies = {"[1]": True, '{"a": 1}': True, "3": True, "429 Too Many Requests": False, "[1] x": False,
              "1, 2": False, "": False, '{"a": 1': False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r[0]: r[1] for r in df.select("body", parse_body(F.col("body")).isNotNull()).collect()}
    assert got == bodies


def test_long_page_chains_are_read_to_their_end(spark):
    from reelstats.sources.api import paged_fetch
    requests = spark.createDataFrame([(1,)], "request_id long")
    pages = paged_fetch(requests, lambda request, page, size: (200, "[1]" if page < 250 else "[]"), page_size=1)
    assert pages.count() == 250
