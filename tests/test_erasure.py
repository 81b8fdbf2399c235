"""Erasing inactive visitors from responses and tables. All visitors are made up for the tests."""

import json
from datetime import date, datetime, timezone

from reelstats import jobs, schemas
from reelstats.plans import visitors


def visitor(key, active, created="2025-10-01T00:00:00Z"):
    return {"visitor_key": key, "created_at": created, "last_active_at": active, "load_count": 2, "play_count": 1}


def event(key, who, received):
    return {"event_key": key, "visitor_key": who, "received_at": received, "percent_viewed": 0.5}


def test_inactive_visitors_leave_no_trace(spark, scratch):
    old, new = "2025-11-14T23:59:59Z", "2025-11-15T00:00:00Z"
    full_page = [visitor(f"gone{i}" if i % 2 else f"here{i}", old if i % 2 else new) for i in range(100)]
    pages = [
        (1, 10, "m1", "visitors", "2025-11-16", 1, 200, json.dumps({"data": [], "visitors": full_page})),
        (2, 10, "m1", "visitors", "2025-11-16", 2, 200, json.dumps([visitor("second-page", new), visitor("gone1", old)])),
        (3, 10, "m1", "visitors", "2025-11-16", 2, 200, json.dumps([visitor("gone1", old)])),  # stored twice: counts, is never read
        (4, 11, "m1", "events", "2025-11-17", 1, 200, json.dumps([event("e1", "gone3", old), event("e2", "back", new), event("e3", None, old)])),
        (5, 12, "m2", "visitors", "2025-11-02", 1, 200, json.dumps([visitor("back", old), visitor("timeless", "never", "soon"), visitor("gone5", old)])),
        (6, 13, "m2", "visitors", "2025-11-03", 1, 200, '[{"visitor_key": "gone1", "created'),
        (7, 14, "m2", "visitors", "2025-11-03", 1, 429, "Too Many Requests"),
        (8, 15, "m3", "visitors", "2025-11-04", 1, 200, json.dumps([visitor("gone7", old)]))]
    landed = f"{scratch}/landed"
    spark.createDataFrame([(*p, datetime(2025, 11, 18)) for p in pages], schemas.PROBE_PAGES).write.parquet(f"{landed}/probe_pages.parquet")
    before = visitors.visitor_records(spark.read.parquet(f"{landed}/probe_pages.parquet")).cache()

    def kept(rows):
        return sorted(map(str, (r for r in rows.collect() if not r.visitor_key.startswith("gone"))))

    store = f"{scratch}/store"
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.visitor_erasure(spark, landed, warehouse=store).collect()}
    assert got == {("m1", "visitors", date(2025, 11, 16)): (103, 52, 50), ("m1", "events", date(2025, 11, 17)): (3, 1, 1),
                   ("m2", "visitors", date(2025, 11, 2)): (3, 1, 1), ("m3", "visitors", date(2025, 11, 4)): (1, 1, 1)}
    left = {r.response_id: r.body for r in spark.read.parquet(f"{store}/probe_pages").collect()}
    assert left[6] == "" and left[7] == "Too Many Requests" and len(json.loads(left[1])) == 100
    assert json.loads(left[2]) == [visitor("second-page", new), {}]
    tables = {name: spark.read.parquet(f"{store}/{name}") for name in ("probe_pages", "fact_visitor_engagement", "dim_visitor", "visitor_erasures")}
    assert not any("gone" in str(r) for table in tables.values() for r in table.collect())
    fact, dim = visitors.fact_visitor_engagement(before), visitors.dim_visitor(before)
    assert sorted(map(str, tables["fact_visitor_engagement"].select(*fact.columns).collect())) == kept(fact)
    assert sorted(map(str, tables["dim_visitor"].select(*dim.columns).collect())) == kept(dim)

    again = f"{scratch}/again"
    tables["probe_pages"].write.parquet(f"{again}/probe_pages.parquet")
    assert all(r.erased_count == 0 for r in jobs.visitor_erasure(spark, again).collect())
    early = datetime(2025, 1, 1, tzinfo=timezone.utc)
    assert sum(r.erased_count for r in jobs.visitor_erasure(spark, landed, early).collect()) == 0
