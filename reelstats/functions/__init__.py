"""Column expressions shared by the table builders (all JVM-side built-ins)."""

from reelstats.functions.keys import surrogate_key
from reelstats.functions.paths import (
    good_path,
    path_load_date,
    path_load_date_text,
    path_media_id,
)
from reelstats.functions.times import parse_utc_instant, strict_date
from reelstats.functions.records import parse_body, unwrap_records

__all__ = [
    "surrogate_key",
    "good_path",
    "path_load_date",
    "path_load_date_text",
    "path_media_id",
    "parse_utc_instant",
    "strict_date",
    "parse_body",
    "unwrap_records",
]
