"""Repeated passages: remove word runs that an earlier document already has.

A window is a run of words of fixed length. Almost all windows occur once, so
a count-min sketch sorts them out first: every task sketches its documents,
the sketches are merged, and only windows whose estimate says "repeated" are
grouped exactly. Estimates are never too low, so no repeated window is lost.

The sketch counts anchors instead of windows. The anchor of a window is the
smallest hash among its half-length runs: equal windows have equal anchors,
and neighbouring windows mostly share theirs, so a sketch of given size serves
a corpus over ten times as large. A sketch that is too small for the corpus
only sends more windows to the exact pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.scratch import stored
from reelstats.llm.shingles import joined, run_hashes, word_hashes

WINDOW = 50
#: Counters in each row of the sketch. Fixed, so that what is broadcast does not grow: one bit for each.
#: It sorts out nearly all single windows up to a counter for every two words of text.
WIDTH = 1 << 26
ROWS = 2
#: Counters that are merged and sent as one piece.
PIECE = 1 << 20
#: A word with the white space after it.
_SPACED = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_U = np.uint64


def windows_and_anchors(text: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each window of ``n`` words, and the anchor of each."""
    words = word_hashes(text)
    windows = run_hashes(words, n)
    if not len(windows):
        return windows, windows
    half = max(1, n // 2)
    smallest, size, span = run_hashes(words, half), 1, n - half + 1
    while size < span:  # minimum over a sliding span, doubling it
        step = min(size, span - size)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        size += step
    return windows, smallest


def _places(anchors: np.ndarray, row: int) -> np.ndarray:
    mixed = joined(anchors, np.full(len(anchors), row + 1, _U))
    return (mixed % _U(WIDTH)).astype(np.int64) + row * WIDTH


def repeated(sketch: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whether two documents or more may have each anchor."""
    found = np.ones(len(anchors), bool)
    for row in range(ROWS):
        at = _places(anchors, row)
        found &= (sketch[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
    return found


def sketched(docs: DataFrame, n: int) -> np.ndarray:
    """The merged count-min sketch of the documents' anchors, counted once a document.

    Counters stop at 2. Of the merged ones only a bit is kept: whether they got there.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ROWS * WIDTH, np.uint8)
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                anchors = np.unique(windows_and_anchors(text.as_py() or b"", n)[1])
                for row in range(ROWS):
                    places = np.unique(_places(anchors, row))
                    counts[places] = np.minimum(counts[places] + 1, 2)
        pack = zstandard.ZstdCompressor(level=1).compress
        for piece in range(len(counts) // PIECE):
            part = counts[piece * PIECE:(piece + 1) * PIECE]
            if part.any():
                yield pa.RecordBatch.from_pylist([{"piece": piece, "counts": pack(part.tobytes())}])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up neighbouring rows of one piece, holding one piece at a time."""
        unpack, at, total = zstandard.ZstdDecompressor().decompress, None, None
        for batch in batches:
            for piece, packed in zip(batch.column("piece").to_pylist(), batch.column("counts")):
                part = np.frombuffer(unpack(packed.as_py()), np.uint8)
                if piece == at:
                    total = np.minimum(total + part, 2)
                    continue
                if at is not None:
                    yield pa.RecordBatch.from_pylist([{"piece": at, "counts": np.packbits(total > 1).tobytes()}])
                at, total = piece, part
        if at is not None:
            yield pa.RecordBatch.from_pylist([{"piece": at, "counts": np.packbits(total > 1).tobytes()}])

    schema = "piece long, counts binary"
    parts = docs.select("text").mapInArrow(sketch, schema)
    merged = parts.repartition("piece").sortWithinPartitions("piece").mapInArrow(merge, schema)
    whole = np.zeros(ROWS * WIDTH // 8, np.uint8)
    for row in merged.collect():
        whole[row["piece"] * PIECE // 8:(row["piece"] + 1) * PIECE // 8] = np.frombuffer(row["counts"], np.uint8)
    return whole


def later_windows(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, windows``: each document's windows that also start in a document with a smaller id."""
    sketch = docs.sparkSession.sparkContext.broadcast(sketched(docs, n))

    def maybe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch.column("doc_id").to_numpy(), [np.empty(0, _U)]
            for text in batch.column("text").cast(pa.binary()):
                windows, anchors = windows_and_anchors(text.as_py() or b"", n)
                found.append(np.unique(windows[repeated(sketch.value, anchors)]) if len(windows) else windows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(keys, [len(f) for f in found[1:]])), pa.array(np.concatenate(found).view(np.int64))],
                names=["doc_id", "window"])

    rows = stored(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(maybe, "doc_id long, window long"), "windows")
    first = stored(rows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first < last").select("window", "first"), "first-windows")
    return rows.join(first, "window").where("doc_id > first").groupBy("doc_id").agg(F.collect_list("window").alias("windows"))


def without_repeats(docs: DataFrame, n: int = WINDOW, keep_layout: bool = False) -> DataFrame:
    """``row, kept_text, n_words, n_removed`` for every row of ``docs``.

    A word goes if a window over it also starts in a document with a smaller
    doc_id; windows are judged on the input. What stays is joined by single
    spaces, or with ``keep_layout`` by the white space that followed each
    word. Null text has no words. Rows without an id keep all their words and
    take nothing from others; rows that share an id do not count against each
    other.
    """
    rows = docs.select(F.struct("*").alias("row"))
    paired = rows.join(later_windows(docs, n), F.col("row.doc_id") == F.col("doc_id"), "left").drop("doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, gone in zip(pc.struct_field(batch.column("row"), "text").cast(pa.binary()), batch.column("windows")):
                text = text.as_py() or b""
                words = text.split()
                stay = np.ones(len(words), bool)
                if gone.is_valid:
                    hit = np.isin(run_hashes(word_hashes(text), n).view(np.int64), gone.values.to_numpy())
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[:len(hit)] += hit
                    edges[n:n + len(hit)] -= hit
                    stay = np.cumsum(edges[:-1]) == 0
                left = int(stay.sum())
                if not keep_layout:
                    kept.append(b" ".join(compress(words, stay.tolist())))
                else:
                    kept.append(text if left == len(words) else b"".join(compress(_SPACED.findall(text), stay.tolist())))
                sizes.append(len(words))
                removed.append(len(words) - left)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                names=["row", "kept_text", "n_words", "n_removed"])

    schema = T.StructType([paired.schema["row"], T.StructField("kept_text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return paired.mapInArrow(cut, schema)
