"""The operators of this package over whole tables, with production parameters.

Each function takes the session and the folder that holds the tables
``documents``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (alignment, bpe, classifier, language, manifest, near_duplicates, packing, passages, quality,
                           secrets, token_files, topk, urls)
from reelstats.sources.layers import run_folder

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
END_ID = 2


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality.quality(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of them, by id, is held out of fitting."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    found = language.identified(_table(spark, folder, "documents"), ~held_out, {"held_out": held_out})
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    base = secrets.only(F.col("spans"), secrets.BASE_RULES)
    return secrets.secrets(_table(spark, folder, "documents").select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"), *[secrets.count_of(F.col("spans"), r.kind).alias(f"n_{r.kind}") for r in secrets.BASE_RULES],
        F.sha2(secrets.spelled(base), 256).alias("base_sha256"), secrets.spelled(F.col("spans")).alias("spans"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which listed rule."""
    return urls.verdicts(_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", topk.whole_numbers(F.col("embedding")).alias("vector"))
    return topk.nearest(vectors, F.col("vec_id") % 20 == 0, 20)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % the same."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, similarity=0.9, miss=1e-12)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and what is left without them."""
    found = passages.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns what each document reads back as."""
    files = token_files.write_tokens(_table(spark, folder, "documents"), tokenizer_path(tokenizers), END_ID, run_folder(spark, "tokens"))
    return token_files.read_tokens(files)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every document's pieces in training sequences of 1024 tokens."""
    return packing.packed(_table(spark, folder, "documents"), tokenizer_path(tokenizers), END_ID, 1024)


def encoding_round_trips(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trips(_table(spark, folder, "documents"), tokenizer_path(tokenizers))


def tokenizer_overlaps(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in every document."""
    return alignment.fitted(_table(spark, folder, "documents"), tokenizer_path(tokenizers), tokenizer_path(tokenizers, PIECES))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one; a quarter of them, by id, is held out of fitting."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", (F.col("quality") == 1).alias("good"))
    found = classifier.scored(_table(spark, folder, "documents"), labels, {"held_out": held_out})
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest's digests for every document, and whether each one, line ends removed from some, still fits it."""
    def leaf(text: Column) -> Column:
        return manifest.digest(*map(manifest.field, [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]))

    docs = _table(spark, folder, "documents")
    altered = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    rows = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(
        altered, leaf(F.replace("text", F.lit("\n"), F.lit("")))).alias("altered_leaf"))
    proven, root = manifest.manifest(rows)
    refolded = manifest.folded(F.coalesce("altered_leaf", "leaf"), F.col("path"))
    return proven.select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"),
                         manifest.proof_digest(F.col("path")).alias("proof_sha256"), refolded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
