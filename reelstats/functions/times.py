"""Strict parsing of the date and instant texts found in landed documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant with an explicit offset: 'Z', fractional seconds with
# 'Z', or a numeric offset such as '+00:00'.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# A calendar date written YYYY-MM-DD.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_instant(c: Column | str) -> Column:
    """Text to a timestamp; NULL unless it is an ISO-8601 instant with offset.

    The offset is explicit, so the result does not depend on the session
    time zone.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c))


def strict_date(c: Column | str) -> Column:
    """Text to a date; NULL unless it is a valid calendar date YYYY-MM-DD."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
