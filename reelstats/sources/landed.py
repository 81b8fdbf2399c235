"""Readers of landed documents and stored API responses.

Three layouts are supported. A landed table is one Parquet dataset per kind of
document (``<root>/<name>.parquet``) with the file path kept in
``source_path``. The raw JSON layout is the ingest's own
``raw/<dataset>/load_date=<D>/media_id=<M>/<dataset>.json`` tree, where
``source_path`` comes from the file each row was read from. Documents landed by
``sources.api.write_raw_documents`` keep the payload as text under
``raw/dataset=<dataset>/load_date=<D>/``, many media to a file; where a root holds those
instead of Parquet tables, every job reads them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats import schemas
from reelstats.operators.current import keep_first
from reelstats.sources.layers import exists


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed-document table under ``root`` with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if name in schemas.STORED_RESPONSES:
        return spark.read.schema(schemas.STORED_RESPONSES[name]).parquet(path)
    if has_fetched(spark, root) and not exists(spark, path):
        return read_fetched(spark, root, name)
    schema = schemas.LANDED[name][1]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())  # a compacted table has a partition column too


def has_fetched(spark: SparkSession, root: str) -> bool:
    """Whether fetched documents were landed under ``root``."""
    return any(exists(spark, f"{root.rstrip('/')}/raw/dataset={dataset}") for dataset, _ in schemas.LANDED.values())


def read_fetched(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Documents of one kind that were fetched and landed under ``root``.

    Media id and load date are those asked for, whatever the payload says. Of
    a media's documents for one date, the one landed last counts.
    """
    dataset, schema = schemas.LANDED[name]
    head = [f.name for f in schemas.DOC_HEAD]
    payload = T.StructType([f for f in schema.fields if f.name not in head])
    stored = (spark.read.schema("ingested_at_utc string, landed_at_us long, body string, load_date string, media_id string")
              .json(f"{root.rstrip('/')}/raw/dataset={dataset}"))
    path = F.format_string(f"raw/{dataset}/load_date=%s/media_id=%s/{dataset}.json", "load_date", "media_id")
    # Distributed by path, as the layer builders need it, so that they do not shuffle again.
    last = keep_first(stored.withColumn("source_path", path), ["source_path"],
                      [F.col("landed_at_us").desc(), F.col("ingested_at_utc").desc(), F.col("body").desc()])
    return (last.withColumn("document", F.from_json("body", payload))
            .select(*head, "document.*"))


def read_raw_json(spark: SparkSession, raw_parent: str, name: str,
                  multi_line: bool = True, load_dates: Sequence[date] | None = None) -> DataFrame:
    """Landed documents of one kind from the raw JSON tree under ``raw_parent``.

    ``raw_parent`` holds the ``raw/`` folder. Each file is one document when
    ``multi_line`` is set (pretty-printed objects), else one per line. The
    path columns of the tree are not trusted as partition values (a media id
    such as ``007`` would read as a number); ``source_path`` is rebuilt from
    the file name instead. ``load_dates`` limits the read to those dates'
    folders, so other dates are never listed.
    """
    dataset, schema = schemas.LANDED[name]
    body = [f for f in schema.fields if f.name != "source_path"]
    base = raw_parent.rstrip("/")
    df = (spark.read.schema(T.StructType(body))
          .option("multiLine", multi_line)
          .option("recursiveFileLookup", True)
          .json(*([f"{base}/raw/{dataset}/load_date={d.isoformat()}" for d in load_dates]
                  if load_dates else [f"{base}/raw/{dataset}"])))
    # File paths are URL-encoded; the relative path starts at 'raw/'.
    rel = F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), r"(raw/[^/]+/load_date=.*)$", 1))
    return df.select(rel.alias("source_path"), *[F.col(f.name) for f in body])
