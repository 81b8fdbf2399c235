"""Raw JSON landings read into the same columns as the landed tables."""

import json
import os
from datetime import date

from reelstats.plans import bronze
from reelstats.plans.run import Run
from reelstats.sources.landed import read_raw_json


def land(root, d, media, body, pretty=True):
    folder = os.path.join(root, "raw", "media_stats", f"load_date={d}", f"media_id={media}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "media_stats.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps(body, indent=2 if pretty else None))


def test_raw_tree_keys_come_from_paths(spark, scratch):
    # a media id that looks like a number keeps its leading zeros
    land(scratch, "2025-11-05", "007", {"media_id": "x", "load_date": None,
                                         "ingested_at_utc": "2025-11-05T06:00:00Z", "play_count": 0,
                                         "hours_watched": 0})
    land(scratch, "2025-11-06", "007", {"media_id": "007", "ingested_at_utc": "2025-11-06T06:00:00Z",
                                         "play_count": 3, "hours_watched": 0.5})
    docs = read_raw_json(spark, scratch, "stats_docs")
    b = bronze.bronze_media_stats(docs, Run()).orderBy("load_date").collect()
    assert [(r.media_id, r.load_date, r.play_count, r.hours_watched) for r in b] == [
        ("007", date(2025, 11, 5), 0, 0.0), ("007", date(2025, 11, 6), 3, 0.5)]
    one = read_raw_json(spark, scratch, "stats_docs", load_dates=[date(2025, 11, 6)])
    assert [r.source_path for r in one.collect()] == [
        "raw/media_stats/load_date=2025-11-06/media_id=007/media_stats.json"]
