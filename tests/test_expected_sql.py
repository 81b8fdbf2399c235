"""Every query with expected SQL returns exactly what the SQL states."""

import pytest

from reelstats import jobs
from reelstats.plans.sql import names, expected_sql
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root, duck_over

# Sort keys of queries whose row order is part of the result.
ORDERED = {
    "media_engagement": ["load_date", "media_id"],
    "engagement_curve": ["media_id", "load_date", "second_index"],
    "daily_stats": ["stat_date", "media_id", "load_date"],
    "media_inventory": ["updated_at", "media_id", "load_date"],
    "title_options": ["media_title"],
    "load_date_options": ["load_date"],
    "load_date_trend": ["load_date"],
    "plays_by_media": ["play_count", "media_title"],
    "visitors_by_media": ["visitors", "media_title"],
    "plays_by_media_latest": ["play_count", "media_title"],
    "visitors_by_media_latest": ["visitors", "media_title"],
    "top_media": ["rank"],
    "report_csv_export": ["load_date", "media_id"],
    "daily_plays_trend": ["stat_date"],
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {f: duck_over(f"{data_root()}/{f}") for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", names())
def test_query_matches_expected_sql(spark, ducks, folder, name):
    con = ducks[folder]
    cur = con.execute(expected_sql(name))
    expected_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    df = getattr(jobs, name)(spark, f"{data_root()}/{folder}")
    assert set(expected_cols) <= set(df.columns), (expected_cols, df.columns)
    extra = [c for c in df.columns if c not in expected_cols]
    # Only a run's own timestamps may be left out of the expected SQL.
    assert all(c.endswith("_timestamp") for c in extra), extra
    got = df.select(*expected_cols).collect()
    assert_same_rows(got, expected, f"{name}@{folder}")
    if name in ORDERED:
        keys = ORDERED[name]
        idx = [expected_cols.index(k) for k in keys]
        want = [tuple(r[i] for i in idx) for r in rows_of(expected)]
        have = [tuple(r[i] for i in idx) for r in rows_of(got)]
        assert have == want, f"{name}@{folder}: row order differs"
