"""Keys taken from landed file paths.

A landed document lives at raw/<dataset>/load_date=<D>/media_id=<M>/<file>.
The path, not the body, fixes the document's media and load date: bodies may
carry NULL, upper-cased or padded ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.times import strict_date

GOOD_PATH = r"^raw/[^/]+/load_date=[^/]+/media_id=[^/]+/[^/]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_media_id(c: Column | str = "source_path") -> Column:
    """Text after 'media_id=' up to the next '/', case and zeros kept."""
    return F.regexp_extract(_col(c), r"media_id=([^/]*)", 1)


def path_load_date_text(c: Column | str = "source_path") -> Column:
    """Text after 'load_date=' up to the next '/'."""
    return F.regexp_extract(_col(c), r"load_date=([^/]*)", 1)


def path_load_date(c: Column | str = "source_path") -> Column:
    """The path's load date, NULL when it is not a valid YYYY-MM-DD date."""
    return strict_date(path_load_date_text(c))


def good_path(c: Column | str = "source_path") -> Column:
    """True when the path has the landed layout and a valid load date."""
    c = _col(c)
    return F.coalesce(c.rlike(GOOD_PATH) & path_load_date(c).isNotNull(), F.lit(False))
