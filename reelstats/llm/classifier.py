"""Quality classifier: supervised subword embeddings.

Words and their character n-grams are hashed to buckets, and every bucket has a
learned vector. A document is the average of its vectors, and a softmax over
the average gives the chance that it is a good one. Vectors and output weights
are trained together by stochastic gradient descent.

The output only needs the difference of the two classes, which is linear in the
vectors. So after training each bucket is one number, and scoring a text is an
average of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.scratch import stored
from reelstats.llm.shingles import joined, word_hashes

BUCKETS = 1 << 17
DIMENSIONS = 8
#: Lengths of character n-grams; the space before and after a word counts as a character.
GRAMS = (2, 3, 4)
#: At most about so many labelled texts, and characters of them, are fitted on.
MOST_TEXTS = 5_000
MOST_CHARACTERS = 12_000_000
EPOCHS = 4
RATE = 0.4
#: Words that are hashed at once, which bounds memory for very long texts.
SLICE = 100_000


def features(text: bytes) -> Iterator[np.ndarray]:
    """The buckets of a text's words and character n-grams, repeated ones included.

    Bucket 0 comes first in every text, so that an empty one has a vector too.
    Bucket 1 stands for a pair of equal words, whichever word it is.
    """
    yield np.zeros(1, np.int64)
    words = text.split()
    for at in range(0, len(words), SLICE):
        part = b" ".join([b"", *words[at:at + SLICE], b""])
        letters = np.frombuffer(part.decode("utf-8", "replace").encode("utf-32-le"), "<u4").astype(np.uint64)
        hashes, grams, crosses = word_hashes(part), letters, np.zeros(len(letters), bool)
        found = [hashes, np.full((hashes[1:] == hashes[:-1]).sum(), 1, np.uint64)]
        for n in range(2, max(GRAMS) + 1):
            grams = joined(grams[:-1], letters[n - 1:])
            crosses = crosses[:-1]
            if n > 2:  # a space between the ends means that two words are touched
                crosses = crosses | (letters[n - 2:-1][:len(crosses)] == 32)
            if n in GRAMS:
                found.append(grams[~crosses])
        yield (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class QualityModel:
    """How much each bucket speaks for a good text."""

    margins: np.ndarray

    def score(self, text: bytes) -> float:
        """The chance, from 0 to 1, that a text is a good one."""
        total = count = 0
        for buckets in features(text):
            total += float(self.margins[buckets].sum(dtype=np.float64))
            count += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(total / count, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], good: list[bool]) -> QualityModel:
    """Train on texts given as distinct buckets and their shares of the text.

    Steps shrink for each bucket by the gradients it has seen, so that rare
    n-grams learn as fast as common ones. Without rows every text scores 0.5.
    """
    random = np.random.default_rng(11)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, seen = np.zeros((2, DIMENSIONS), np.float32), np.full(BUCKETS, 1e-8, np.float32)
    output_seen, wanted = np.full((2, 1), 1e-8, np.float32), np.eye(2, dtype=np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(rows)):
            buckets, shares = rows[i]
            average = shares @ vectors.take(buckets, 0)
            odds = np.exp(output @ average - (output @ average).max())
            error = wanted[int(good[i])] - odds / odds.sum()
            back = error @ output
            seen[buckets] += shares * shares * float(back @ back)
            vectors[buckets] += rate * (shares / np.sqrt(seen[buckets]))[:, None] * back
            slope = np.outer(error, average)
            output_seen += (slope * slope).sum(1, keepdims=True)
            output += rate * slope / np.sqrt(output_seen)
    return QualityModel(vectors @ (output[1] - output[0]))


def trained(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of the documents that ``labels`` (doc_id, good) names.

    Rows are chosen by a hash of their id, so the sample is the same on every
    run. Only the chosen ids meet the texts, which stay where they are, and the
    driver gets the buckets of about ``MOST_CHARACTERS`` characters at most.
    """
    known = labels.where("doc_id is not null and good is not null").select("doc_id", "good").distinct()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = MOST_TEXTS / max(1, known.count())
    chosen = known.where(chance < share)  # some thousand rows, whatever the number of labels

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, good in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary()), batch.column("good")):
                found, counts = np.unique(np.concatenate(list(features(text.as_py() or b""))), return_counts=True)
                yield pa.RecordBatch.from_pylist([{
                    "doc_id": key.as_py(), "good": good.as_py(), "size": len(text.as_py() or b""),
                    "buckets": found.astype("<u4").tobytes(), "counts": counts.astype("<u4").tobytes()}])

    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        described, "doc_id long, good boolean, size long, buckets binary, counts binary"), "labelled-features")
    size = sample.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()["size"]
    kept = sample.where(chance < share * MOST_CHARACTERS / max(MOST_CHARACTERS, size))
    rows = sorted((r["doc_id"], r["good"], bytes(r["buckets"]), bytes(r["counts"])) for r in kept.collect())
    counts = [np.frombuffer(r[3], "<u4").astype(np.float32) for r in rows]
    return fit([(np.frombuffer(r[2], "<u4").astype(np.int64), c / c.sum()) for r, c in zip(rows, counts)], [r[1] for r in rows])


def scored(docs: DataFrame, labels: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id, score`` of every document, after fitting on those that ``labels`` (doc_id, good) names.

    ``extra`` adds columns of the input. Null text counts as empty. Every row
    stays, repeated or with a null id; labels of unknown ids are ignored.
    """
    names = ["doc_id", *(extra or {})]
    carried = docs.select("doc_id", *[c.alias(n) for n, c in (extra or {}).items()], "text")
    shared = docs.sparkSession.sparkContext.broadcast(trained(docs, labels))  # a number for each bucket

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(text.as_py() or b"") for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(found, pa.float64())], names=[*names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema if f.name != "text")
    return carried.mapInArrow(judged, f"{schema}, score double")
