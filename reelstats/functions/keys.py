"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the parts cast to text and joined with '||'.

    NULL parts are skipped, so ('a', NULL, 'b') hashes like ('a', 'b'). Dates
    render as YYYY-MM-DD and integers in decimal.
    """
    cols = [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *cols), 256)
