"""Pattern packing: fill training sequences with as little padding as possible.

Documents longer than a sequence are cut into whole sequences, and the first
piece keeps what is left over. What must be packed is then a histogram of
lengths, whatever the number of documents. Patterns of two or three lengths
that fill a sequence exactly are enumerated, non-negative least squares fits
how often each is used to the histogram, the counts are rounded within what
the histogram holds, and the rest is packed best-fit.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.encoding import library_encoder
from reelstats.llm.scratch import stored

#: Lengths that may take the smallest place in a pattern of three; bounds the patterns for any capacity.
SMALLEST_OF_THREE = 200
ROUNDS = 300

Plan = list[tuple[tuple[int, ...], int]]


def patterns(present: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three lengths (0: none) that add up to ``capacity``.

    A length over half of it takes a sequence of its own anyway, so only
    patterns around one are used as long as there are any.
    """
    has = np.zeros(capacity + 1, bool)
    has[present] = True
    a = present[(present <= capacity - present) & has[capacity - present]]
    rows = [np.stack([np.zeros_like(a), a, capacity - a], 1)]
    for s in np.sort(present[np.argsort(-counts, kind="stable")][:SMALLEST_OF_THREE]):
        b = present[(present >= s) & (present <= capacity - s - present)]
        b = b[has[capacity - s - b]]
        rows.append(np.stack([np.full_like(b, s), b, capacity - s - b], 1))
    found = np.concatenate(rows)
    large = found.max(1, initial=0) > capacity // 2
    return found[large] if large.any() else found


def fitted(rows: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to ``histogram`` in least squares.

    Multiplicative updates: every step keeps the counts non-negative and
    lowers the squared error. Errors weigh by the square of the length: short
    pieces left over fit anywhere, long ones cost a sequence each.
    """
    weight = (np.arange(len(histogram)) / len(histogram)) ** 2

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(rows[:, k], x, len(histogram)) for k in range(3))
        total[0] = 0
        return total

    target = histogram.astype(float)
    target[0] = 0
    wanted = (weight * target)[rows].sum(1)
    x = np.full(len(rows), max(target.sum() / max(1, len(rows)) / 3, 1e-6))
    for _ in range(ROUNDS):
        x *= wanted / np.maximum((weight * used(x))[rows].sum(1), 1e-12)
    return x


def plan(histogram: dict[int, int], capacity: int) -> Plan:
    """(lengths, repeats) for each kind of sequence, using every piece of ``histogram`` once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    made: Plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    present = np.flatnonzero(left)
    if len(present):
        rows = patterns(present, left[present], capacity)
        counts = fitted(rows, left)
        for k in np.argsort(-counts, kind="stable"):
            if counts[k] < 1:
                break
            lengths = tuple(int(v) for v in rows[k] if v)
            need = Counter(lengths)
            repeats = min(int(counts[k]), *(int(left[v]) // n for v, n in need.items()))
            if repeats > 0:
                made.append((lengths, repeats))
                for v, n in need.items():
                    left[v] -= n * repeats
    return made + best_fit({int(v): int(left[v]) for v in np.flatnonzero(left)}, capacity)


def best_fit(histogram: dict[int, int], capacity: int) -> Plan:
    """Largest first, then always the largest that still fits; equal sequences are made together."""
    left, lengths, made = dict(histogram), sorted(histogram), []
    while lengths:
        room, chosen = capacity, Counter()
        while True:
            at = bisect_right(lengths, room) - 1
            while at >= 0 and chosen[lengths[at]] >= left[lengths[at]]:
                at -= 1
            if at < 0:
                break
            chosen[lengths[at]] += 1
            room -= lengths[at]
        repeats = min(left[v] // n for v, n in chosen.items())
        made.append((tuple(chosen.elements()), repeats))
        for v, n in chosen.items():
            left[v] -= n * repeats
            if not left[v]:
                lengths.remove(v)
    return made


def slots(made: Plan) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: first rank, first sequence and offset of each run of places."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for (lengths, repeats), first in zip(made, [0, *accumulate(n for _, n in made)]):
        offset = 0
        for length in lengths:
            runs.setdefault(length, []).append((repeats, first, offset))
            offset += length
    return {length: (np.array([0, *accumulate(r[0] for r in rs)][:-1]), np.array([r[1] for r in rs]), np.array([r[2] for r in rs]))
            for length, rs in runs.items()}


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, place long"


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's pieces, numbered by length within the task that cut them."""
    end = pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = library_encoder(tokenizer).encode, TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("doc_id"), batch.column("text")):
                ids, start = encode(text.as_py() or "") + end, 0
                n = len(ids) // 4
                stop = (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    length = stop - start
                    rows.append((key.as_py(), piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), part, seen[length]))
                    seen[length] += 1
                    start, stop = stop, stop + capacity
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(zip(*rows))],
                    names=[c.split()[0] for c in _PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def packed(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document goes: sequence_id and offset.

    Null text is an empty document and still has its end id. Only the length
    histogram, at most ``capacity`` numbers, reaches the driver. A piece finds
    its place by its rank among all pieces of its length: the pieces of
    earlier tasks, counted by (task, length), plus its number in its own task.
    """
    cut = stored(pieces(docs, tokenizer, end_id, capacity), "pieces")
    counts = cut.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(counts.select("part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in bases.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = slots(plan(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for v in np.unique(length):
                firsts, sequences, offsets = places[int(v)]
                at = np.flatnonzero(length == v)
                run = np.searchsorted(firsts, rank[at], "right") - 1
                sequence[at], offset[at] = sequences[run] + rank[at] - firsts[run], offsets[run]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = cut.join(bases.select("part", "length", "base"), ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
