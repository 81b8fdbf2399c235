"""Layer builders on small rows built here, including odd ones."""

from datetime import date, datetime

from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions.keys import surrogate_key
from reelstats.plans import bronze, gold, silver
from reelstats.plans.run import Run

P = "raw/{ds}/load_date={d}/media_id={m}/{ds}.json"


def stats_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.STATS_DOCS)


def test_key_vectors_match_published_hashes(spark):
    df = spark.createDataFrame(
        [("gskhw4w4lm", date(2026, 5, 10)), ("v08dlrgr7v", date(2026, 5, 10)),
         ("gskhw4w4lm", date(2026, 5, 12)), ("v08dlrgr7v", date(2026, 5, 12))], "m string, d date")
    got = [r[0] for r in df.select(surrogate_key("m", "d")).collect()]
    assert got == [
        "b6973d249300ac93c8f7e2c61595d01e1d43581b44e8be161c103358a5ee4105",
        "c530901543764fa9bdf1430edeac9ab841a02ca03cb877456eaae0600fc8d8db",
        "cb48fd1ca42baad3d70ca044a5b9aece1053818ab98b73aa940a8be6a48756c5",
        "94dc401baca2bfed8ae07b1aca37599632b6c1a28baef59c87a8b7c4e1a4c4da",
    ]


def test_null_key_parts_are_skipped(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    r = df.select(surrogate_key("x", "y", "z").alias("k1"), surrogate_key("x", "z").alias("k2")).first()
    assert r.k1 == r.k2


def test_path_fixes_media_and_date_and_newest_landing_wins(spark):
    ds = "media_stats"
    # made-up landings: the body's id is padded, the path's id has a leading zero
    rows = [
        (P.format(ds=ds, d="2025-11-05", m="0123456789"), " 0123456789 ", "2025-11-05",
         "2025-11-05T06:00:00Z", 10, 0.1, 0.5, 1.0, 100),
        (P.format(ds=ds, d="2025-11-05", m="0123456789"), None, None,
         "2025-11-05T08:30:00.123456Z", 12, 0.2, 0.6, 1.5, 110),
        (P.format(ds=ds, d="2025-11-05", m="0123456789"), None, None,
         "2025-11-05T08:30:00.123456Z", 12, 0.2, 0.6, 1.5, 110),
        # an unreadable landing time ranks below any readable one
        (P.format(ds=ds, d="2025-11-06", m="abc"), "ABC", "2025-11-06", "not a time", 99, 0.1, 0.1, 1.0, 1),
        (P.format(ds=ds, d="2025-11-06", m="abc"), "abc", "2025-11-06", "2025-11-06T06:00:00+00:00", 5, 0.1, 0.1, 1.0, 1),
        # an invalid path date loads nowhere
        (P.format(ds=ds, d="2025-13-40", m="abc"), "abc", None, None, 1, 0.1, 0.1, 1.0, 1),
    ]
    out = bronze.bronze_media_stats(stats_rows(spark, rows), Run()).orderBy("load_date").collect()
    assert [(r.media_id, r.load_date, r.play_count) for r in out] == [
        ("0123456789", date(2025, 11, 5), 12), ("abc", date(2025, 11, 6), 5)]


def test_ties_on_time_go_to_more_plays_then_visitors(spark):
    ds = "media_stats"
    p = P.format(ds=ds, d="2025-11-05", m="m1")
    rows = [(p, "m1", "2025-11-05", "2025-11-05T06:00:00Z", 10, 0.1, 0.5, 1.0, 100),
            (p, "m1", "2025-11-05", "2025-11-05T06:00:00Z", 10, 0.1, 0.5, 1.0, 120),
            (p, "m1", "2025-11-05", "2025-11-05T06:00:00Z", 9, 0.1, 0.5, 1.0, 500)]
    out = bronze.bronze_media_stats(stats_rows(spark, rows), Run()).collect()
    assert [(r.play_count, r.visitors) for r in out] == [(10, 120)]


def test_every_audit_column_holds_the_one_run_time(spark):
    run = Run(datetime(2025, 11, 5, 7, 0, 0))
    p = P.format(ds="media_stats", d="2025-11-05", m="m1")
    df = stats_rows(spark, [(p, "m1", "2025-11-05", "2025-11-05T06:00:00Z", 1, 0.1, 0.5, 1.0, 1)])
    b = bronze.bronze_media_stats(df, run)
    s = silver.silver_media_stats(b, run)
    g = gold.fact_media_engagement(s, run)
    vals = {b.first().ingestion_timestamp, s.first().processed_timestamp, g.first().load_timestamp}
    assert len(vals) == 1


def curve_docs(spark, arrays):
    rows = [(P.format(ds="media_engagement_curve", d="2025-11-05", m=m), m, "2025-11-05",
             "2025-11-05T06:00:00Z", 0.5, e, r) for m, e, r in arrays]
    return spark.createDataFrame(rows, schemas.CURVE_DOCS)


def test_curve_rows_follow_engagement_length(spark):
    docs = curve_docs(spark, [("a", [5, 4, 3], [1]), ("b", [5], [1, 2]), ("c", [], None), ("d", None, [1])])
    run = Run()
    out = silver.silver_engagement_curve(bronze.bronze_engagement_curve(docs, run), run)
    got = sorted((r.media_id, r.second_index, r.engagement_value, r.rewatch_value) for r in out.collect())
    assert got == [("a", 0, 5, 1), ("a", 1, 4, None), ("a", 2, 3, None), ("b", 0, 5, 1)]
    assert not any(str(f.dataType).startswith("ArrayType") for f in out.schema.fields)


def test_curve_alignment_equals_two_explodes_joined(spark):
    docs = curve_docs(spark, [("a", [9, 7, 7, 2], [3, 0]), ("b", [4, 4], [1, 2, 5])])
    run = Run()
    b = bronze.bronze_engagement_curve(docs, run)
    aligned = silver.silver_engagement_curve(b, run).select(
        "media_id", "second_index", "engagement_value", "rewatch_value")
    e = b.select("media_id", F.posexplode("engagement_data").alias("second_index", "engagement_value"))
    r = b.select("media_id", F.posexplode("rewatch_data").alias("second_index", "rewatch_value"))
    joined = e.join(r, ["media_id", "second_index"], "left")
    assert sorted(aligned.collect()) == sorted(joined.select(*aligned.columns).collect())


def daily_docs(spark, docs):
    rows = [(P.format(ds="media_daily_stats", d=d, m=m), m, d, f"{d}T06:00:00Z", recs) for m, d, recs in docs]
    return spark.createDataFrame(rows, schemas.DAILY_DOCS)


def test_daily_days_validated_and_later_element_wins(spark):
    recs = [("2025-11-04", 1, 1, 0.5), ("x", 2, 2, 1.0), ("2025-11-04", 3, 3, None),
            ("2025-02-30", 4, 4, 1.0), ("", 5, 5, 1.0), ("11/05/2025", 6, 6, 1.0), (None, 7, 7, 1.0),
            ("2025-11-05", 8, 8, 0.0)]
    docs = daily_docs(spark, [("m", "2025-11-05", recs), ("m", "2025-11-06", [("2025-11-05", 9, 9, 0.5)]),
                              ("e", "2025-11-05", []), ("n", "2025-11-05", None)])
    run = Run()
    s = silver.silver_daily_stats(bronze.bronze_daily_stats(docs, run), run)
    got = sorted((r.load_date.day, r.stat_date.day, r.load_count, r.hours_watched) for r in s.collect())
    assert got == [(5, 4, 3, None), (5, 5, 8, 0.0), (6, 5, 9, 0.5)]
    latest = silver.silver_daily_stats_latest(s)
    got = sorted((r.stat_date.day, r.load_date.day, r.load_count) for r in latest.collect())
    assert got == [(4, 5, 3), (5, 6, 9)]


def test_daily_key_repeats_across_overlapping_loads(spark):
    docs = daily_docs(spark, [("m", "2025-11-05", [("2025-11-04", 1, 1, 0.5)]),
                              ("m", "2025-11-06", [("2025-11-04", 2, 2, 0.5)])])
    run = Run()
    g = gold.fact_media_daily_stats(silver.silver_daily_stats(bronze.bronze_daily_stats(docs, run), run), run)
    keys = [r.daily_surrogate_key for r in g.collect()]
    assert len(keys) == 2 and len(set(keys)) == 1


def test_dim_key_has_no_date_and_times_parse_strictly(spark):
    rows = [(P.format(ds="media_metadata", d=d, m="m"), "m", d, f"{d}T06:00:00Z", 7, "m", "Intro ", 12.0,
             "2024-01-01T00:00:00+00:00", upd, "ready", "Video")
            for d, upd in [("2025-11-05", "N/A"), ("2025-11-06", None), ("2025-11-07", "2024-02-01T10:00:00+00:00")]]
    run = Run()
    docs = spark.createDataFrame(rows, schemas.METADATA_DOCS)
    dim = gold.dim_media(silver.silver_media_metadata(bronze.bronze_media_metadata(docs, run), run), run)
    out = dim.orderBy("load_date").collect()
    assert len({r.media_surrogate_key for r in out}) == 1
    assert [r.updated_at for r in out] == [None, None, datetime(2024, 2, 1, 10, 0)]
    assert out[0].media_title == "Intro "


def test_bad_paths_are_quarantined_and_never_loaded(spark):
    from reelstats.plans import validation

    good = P.format(ds="media_stats", d="2025-11-05", m="m1")
    bad = ["raw/media_stats/load_date=2025-11-31/media_id=m1/media_stats.json",
           "raw/media_stats/load_date=2025-11-05/media_id=/media_stats.json",
           "landing/media_stats/load_date=2025-11-05/media_id=m1/media_stats.json",
           "raw/media_stats/load_date=2025-11-05/media_stats.json"]
    rows = [(p, "m1", "2025-11-05", "2025-11-05T06:00:00Z", 1, 0.1, 0.1, 0.1, 1) for p in [good] + bad]
    docs = stats_rows(spark, rows)
    rejected = validation.raw_document_validation({"stats_docs": docs}).collect()
    assert sorted(r.value for r in rejected) == sorted(bad)
    assert {(r.dataset, r.reason, r.position) for r in rejected} == {("stats_docs", "bad_path", None)}
    loaded = bronze.bronze_media_stats(docs, Run()).collect()
    assert [(r.media_id, r.load_date) for r in loaded] == [("m1", date(2025, 11, 5))]
