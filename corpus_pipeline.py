"""From raw documents to packed training sequences.

Each stage takes what the one before kept: documents of poor quality go, one
document of each near-duplicate group stays, passages that earlier documents
have are cut, secrets are masked, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import near_duplicates, packing, passages, quality, queries, secrets
from reelstats.llm.scratch import stored


def _with_text(rows: DataFrame, text: Column) -> DataFrame:
    """The documents in column ``row`` with another text, and its length in n_chars if they have that."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in rows.schema["row"].dataType.names])


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.kept_rows(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, or any if none has an id.

    Ids may be missing or shared by different documents, so rows are told
    apart by a key of their own. It is stored, because a second reading could
    number the rows differently.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    groups = near_duplicates.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    ids = rows.select("key", "row.doc_id")
    first = (groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")).select("first.key"))
    return rows.join(first, "key", "left_semi").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    found = passages.without_repeats(docs, keep_layout=True)
    return _with_text(found.where("n_removed = 0 or n_removed < n_words"), F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return _with_text(secrets.secrets(docs), secrets.redacted(F.col("row.text"), F.col("spans")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return packing.packed(docs, queries.tokenizer_path(), queries.END_ID, 1024)


STAGES = [
    ("quality rules", drop_poor),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_repeats),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written as Parquet before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{number}")
    return docs
