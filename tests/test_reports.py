"""Report figures: known totals, reruns that append, selections and rankings."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.plans import bronze, gold, reports, serving, silver
from reelstats.plans.layers import Warehouse
from reelstats.plans.run import Run

# Two media with the same running totals on two load dates; titles are made up.
MEDIA = {
    "gskhw4w4lm": (16692, 0.1549856078645131, 0.166957, 337.09692167424004, 104571, "Product tour"),
    "v08dlrgr7v": (43813, 0.4350527227775078, 0.500419, 2652.0307809811197, 94646, "Launch recap"),
}


def landed(spark, dates):
    stats, meta = [], []
    for d in dates:
        for m, (plays, rate, eng, hours, vis, title) in MEDIA.items():
            stats.append((f"raw/media_stats/load_date={d}/media_id={m}/media_stats.json", m, d,
                          f"{d}T06:00:00Z", plays, rate, eng, hours, vis))
            meta.append((f"raw/media_metadata/load_date={d}/media_id={m}/media_metadata.json", m, d,
                         f"{d}T06:00:00Z", 1, m, title, 435.456, "2026-01-01T00:00:00+00:00",
                         "2026-01-02T00:00:00+00:00", "ready", "Video"))
    return (spark.createDataFrame(stats, schemas.STATS_DOCS),
            spark.createDataFrame(meta, schemas.METADATA_DOCS))


def engagement_from(spark, stats, meta, run=None):
    run = run or Run()
    fact = gold.fact_media_engagement(silver.silver_media_stats(bronze.bronze_media_stats(stats, run), run), run)
    dim = gold.dim_media(silver.silver_media_metadata(bronze.bronze_media_metadata(meta, run), run), run)
    return serving.media_engagement(fact, dim)


def kpis(df):
    r = reports.kpi_summary(reports.selected_engagement(df)).first()
    return r.total_plays, r.total_visitors, round(r.total_hours, 2), round(r.avg_play_rate, 6), round(r.avg_engagement, 6)


@pytest.mark.parametrize("dates, rows, totals", [
    (["2026-05-10"], 2, (60505, 199217, 2989.13)),
    (["2026-05-10", "2026-05-12"], 4, (121010, 398434, 5978.26)),
])
def test_known_totals(spark, dates, rows, totals):
    q1 = engagement_from(spark, *landed(spark, dates))
    assert q1.count() == rows
    assert kpis(q1) == (*totals, 0.295019, 0.333688)
    latest = reports.kpi_summary_latest(reports.selected_engagement(q1)).first()
    assert (latest.total_plays, latest.total_visitors, round(latest.total_hours, 2)) == (60505, 199217, 2989.13)


def test_appending_reruns_multiplies_rows_and_replacing_does_not(spark, scratch):
    stats, meta = landed(spark, ["2026-05-10"])
    schema_run = Run()
    for mode, rows, plays in [("append", 8, 242020), ("replace", 2, 60505)]:
        wh = Warehouse(spark, f"{scratch}/{mode}")
        for _ in range(2):
            run = Run()
            wh.write("fact", gold.fact_media_engagement(
                silver.silver_media_stats(bronze.bronze_media_stats(stats, run), run), run), mode=mode)
            wh.write("dim", gold.dim_media(
                silver.silver_media_metadata(bronze.bronze_media_metadata(meta, run), run), run), mode=mode)
        fact_schema = gold.fact_media_engagement(silver.silver_media_stats(
            bronze.bronze_media_stats(stats, schema_run), schema_run), schema_run).schema
        dim_schema = gold.dim_media(silver.silver_media_metadata(
            bronze.bronze_media_metadata(meta, schema_run), schema_run), schema_run).schema
        q1 = serving.media_engagement(wh.read("fact", fact_schema), wh.read("dim", dim_schema))
        assert q1.count() == rows
        assert kpis(q1)[0] == plays


def test_empty_selection_gives_zero_sums_and_null_means(spark):
    q1 = engagement_from(spark, *landed(spark, ["2026-05-10"]))
    sel = reports.selected_engagement(q1, reports.Selection(titles=[]))
    r = reports.kpi_summary(sel).first()
    assert (r.total_plays, r.total_visitors, r.total_hours, r.avg_play_rate, r.avg_engagement) == (0, 0, 0.0, None, None)
    sel = reports.selected_engagement(q1, reports.Selection(dates=[date(2030, 1, 1)]))
    assert sel.count() == 0


def test_shared_titles_merge_and_untitled_rows_drop(spark):
    stats, meta = landed(spark, ["2026-05-10"])
    # the second media is renamed to the first one's title; a third has no metadata
    meta = meta.withColumn("name", F.lit("Product tour"))
    extra = spark.createDataFrame([("raw/media_stats/load_date=2026-05-10/media_id=zzzzzzzzzz/media_stats.json",
                                    "zzzzzzzzzz", "2026-05-10", "2026-05-10T06:00:00Z", 5, 0.1, 0.1, 0.1, 9)],
                                  schemas.STATS_DOCS)
    q1 = engagement_from(spark, stats.unionByName(extra), meta)
    assert q1.where("media_title IS NULL").count() == 1
    ranked = reports.plays_by_media(reports.selected_engagement(q1)).collect()
    assert [(r.media_title, r.play_count) for r in ranked] == [("Product tour", 60505)]
    assert [r.media_title for r in reports.title_options(q1).collect()] == ["Product tour"]


def test_top_media_ranks_newest_snapshots(spark):
    q1 = engagement_from(spark, *landed(spark, ["2026-05-10", "2026-05-12"]))
    top = reports.top_media(q1, "visitors", 1).collect()
    assert [(r.rank, r.media_id, r.load_date, r.measure_value) for r in top] == [
        (1, "gskhw4w4lm", date(2026, 5, 12), 104571.0)]
    with pytest.raises(ValueError):
        reports.top_media(q1, "nonsense")
