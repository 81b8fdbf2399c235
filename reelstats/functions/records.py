"""Records of stored API response bodies.

A body is JSON text: a bare array of records, or an object holding them under
one of several envelope keys. Bodies are parsed once into a VARIANT so the
envelope can be probed without a schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Envelope keys of the media listing, in the order they are tried.
LISTING_KEYS = ("data", "items", "results", "medias")

# Envelope keys of the visitor-level endpoints, in the order they are tried.
PROBE_KEYS = ("data", "items", "visitors", "events")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(body: Column | str) -> Column:
    """JSON text to VARIANT; NULL when the text is not valid JSON.

    Spark's parser stops after the first value, so ``429 Too Many Requests``
    would read as a number. Inside brackets and inside an object the rest of
    the text must fit too.
    """
    text = _col(body)
    whole = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(whole, F.try_parse_json(text))


def unwrap_records(parsed: Column | str, keys: Sequence[str]) -> Column:
    """The records of a parsed body as array<variant>.

    An array body is the records. An object gives its first non-empty array
    among ``keys``. Anything else, such as a number or an object without such
    an array, gives an empty array. A NULL body gives NULL.
    """
    v = _col(parsed)
    as_array = F.try_variant_get(v, "$", "array<variant>")
    enveloped = [F.try_variant_get(v, f"$.{k}", "array<variant>") for k in keys]
    first_non_empty = F.coalesce(*[F.when(F.size(a) > 0, a) for a in enveloped])
    empty = F.array().cast("array<variant>")
    return F.when(v.isNotNull(), F.coalesce(as_array, first_non_empty, empty))


def field(record: Column, name: str, type_: str) -> Column:
    """One field of a VARIANT record cast to ``type_``, NULL when absent."""
    return F.try_variant_get(record, f"$.{name}", type_)
