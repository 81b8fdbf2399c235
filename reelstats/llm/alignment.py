"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same text.

Both tokenizers cut the same bytes, so a token is known by the byte where it
ends. The shorter list of ends is looked up in the longer one by galloping: steps
that double until a value is passed, then binary search in the last step. Ends
that both lists have cut the text into groups, and the places found, from one end
to the next, are the range of tokens that a token overlaps.

How often two ids are linked in the whole corpus says how well they fit. Texts
are aligned in slices, and every slice counts its own pairs first, so only one
row for each pair and slice is exchanged, not one for each link.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.scratch import stored

#: Characters of text whose pairs are counted together.
SLICE = 2 << 20
#: Distinct pieces of text that a worker remembers, about 200 bytes each.
MOST_KNOWN = 400_000
#: White space before a space: such a run is not cut, as its split depends on what follows.
_RUN = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")
#: Marks the ids of the second vocabulary where both stand in one array.
_SECOND = np.uint32(1 << 31)


class TwoVocabularies:
    """Encodes a text, a space before it, with a byte-level and a sentencepiece vocabulary.

    In neither does a token reach from a word into the space behind it, so texts
    are cut there and a piece met before is not encoded again. Strings of special
    tokens are plain text.
    """

    def __init__(self, byte_level: str, spaced: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        import sentencepiece
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_file(byte_level)
        self._first.no_truncation()
        self._first.no_padding()
        self._first.encode_special_tokens = True
        self._second = sentencepiece.SentencePieceProcessor(model_file=spaced)
        vocabulary = self._first.get_vocab()
        #: Bytes of each token, by id. In the first vocabulary one letter stands for each byte.
        self.first_lengths = np.zeros(1 + max(vocabulary.values()), np.int64)
        self.first_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._spelled = [self._bytes(i) for i in range(self._second.get_piece_size())]
        self.second_lengths = np.array(list(map(len, self._spelled)))
        self._known: dict[str, bytes] = {}

    def _bytes(self, i: int) -> bytes:
        piece = self._second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()

    def _encoded(self, pieces: list[str]) -> list[bytes] | None:
        """Both ids of each piece, given without the space before it; None if the second ones do not spell them.

        The pieces go through the libraries as one text and are told apart by their bytes.
        """
        text = " ".join(pieces)
        first = np.array(self._first.encode(" " + text, add_special_tokens=False).ids, np.uint32)
        # The library puts a space before a text, but gives an empty one no tokens.
        second = np.array(self._second.encode(text) or [self._second.piece_to_id("▁")], np.uint32)
        if b"".join(map(self._spelled.__getitem__, second.tolist())) != b" " + text.encode():
            return None
        ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        cuts = [[0, *(np.searchsorted(np.cumsum(lengths[ids]), ends) + 1).tolist()]
                for lengths, ids in ((self.first_lengths, first), (self.second_lengths, second))]
        first, second = first.tobytes(), (second | _SECOND).tobytes()
        return [first[4 * a:4 * b] + second[4 * c:4 * d] for a, b, c, d in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both vocabularies; None if the second one cannot spell the text."""
        pieces = [p[1:] for p in _CUT.split(" " + text)] if _RUN.search(" " + text) else text.split(" ")
        found = list(map(self._known.get, pieces))
        if None in found:
            new = list(dict.fromkeys(p for p, ids in zip(pieces, found) if ids is None))
            encoded = self._encoded(new)
            if encoded is None:
                return None
            fresh = dict(zip(new, encoded))
            if len(self._known) < MOST_KNOWN:
                self._known.update(fresh)
            found = [fresh[p] if ids is None else ids for p, ids in zip(pieces, found)]
        ids = np.frombuffer(b"".join(found), np.uint32)
        second = ids >= _SECOND
        return ids[~second], ids[second] ^ _SECOND


@lru_cache(maxsize=1)
def vocabularies(byte_level: str, spaced: str) -> TwoVocabularies:
    """The encoder of two files, kept while its Python worker lives."""
    return TwoVocabularies(byte_level, spaced)


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short`` the first place in ``long`` that is not smaller.

    Both are sorted and end alike. All values search at once. Each starts where
    it would be if both lists grew evenly, steps away from there in doubling
    steps until it is passed, and then halves that last step.
    """
    start = np.arange(len(short)) * len(long) // len(short)
    ahead = long[start] < short
    # Wanted: long[low] < value <= long[high], with nothing between them.
    low, high = np.where(ahead, start, -1), np.where(ahead, len(long) - 1, start)
    away, moving, step = np.where(ahead, 1, -1), np.arange(len(short)), 1
    while len(moving):
        at = start[moving] + step * away[moving]
        inside = (at > low[moving]) & (at < high[moving])
        moving, at = moving[inside], at[inside]
        smaller = long[at] < short[moving]
        low[moving[smaller]], high[moving[~smaller]] = at[smaller], at[~smaller]
        moving = moving[smaller == ahead[moving]]  # those that have not passed their value
        step *= 2
    while len(open_ := np.flatnonzero(high - low > 1)):
        middle = (low[open_] + high[open_]) >> 1
        smaller = long[middle] < short[open_]
        low[open_[smaller]], high[open_[~smaller]] = middle[smaller], middle[~smaller]
    return high


def aligned(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens as two lists of places, and which tokens of each side end a group."""
    if len(a_ends) > len(b_ends):
        b, a, b_cuts, a_cuts = aligned(b_ends, a_ends)
        return a, b, a_cuts, b_cuts
    last = gallop(a_ends, b_ends)  # the last token that each one overlaps
    cuts = b_ends[last] == a_ends
    first = np.concatenate([[0], last[:-1] + cuts[:-1]])  # after a common end the next token is a new one
    counts = last - first + 1
    a = np.repeat(np.arange(len(a_ends)), counts)
    b = np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts - first, counts)
    b_cuts = np.zeros(len(b_ends), bool)
    b_cuts[last[cuts]] = True
    return a, b, cuts, b_cuts


@lru_cache(maxsize=1)
def _spellings(n_a: int, n_b: int) -> list[bytes]:
    """Ids in decimal with the mark after them: each id inside and at the end of a group, side by side."""
    return [b"%d%c" % (i, mark) for n, end in ((n_a, b"|"), (n_b, b";")) for i in range(n) for mark in (b",", end)]


def groups_digest(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, sizes: tuple[int, int]) -> str:
    """SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``."""
    a_group, b_group = np.cumsum(a_cuts) - a_cuts, np.cumsum(b_cuts) - b_cuts
    codes = np.empty(len(a) + len(b), np.int64)
    # A token stands after those of its own side and the groups of the other side that come first.
    b_before = np.concatenate([[0], np.flatnonzero(b_cuts) + 1])
    a_before = np.flatnonzero(a_cuts) + 1
    codes[np.arange(len(a)) + b_before[a_group]] = 2 * a + a_cuts
    codes[np.arange(len(b)) + a_before[b_group]] = 2 * (sizes[0] + b.astype(np.int64)) + b_cuts
    return sha256(b"".join(map(_spellings(*sizes).__getitem__, codes.tolist()))[:-1]).hexdigest()


#: What is known of a document before the corpus-wide counts are.
_DOCUMENT = {**dict.fromkeys(["doc_id", "n_a", "n_b", "n_groups", "n_links"], "long"), "groups_sha256": "string"}


def alignments(docs: DataFrame, byte_level: str, spaced: str) -> DataFrame:
    """``documents, links, pairs, counts``: a row for each slice of the texts.

    ``pairs`` are the distinct linked ids of the slice (first id << 32 | second
    id) with how often they are linked; ``links`` has the place of each link in
    it, document after document, in two bytes each if that is enough, else four.
    """
    kind = pa.list_(pa.struct([(n, pa.int64() if t == "long" else pa.string()) for n, t in _DOCUMENT.items()]))

    def packed(found: list[tuple[dict, np.ndarray]]) -> pa.RecordBatch:
        pairs, links, counts = np.unique(np.concatenate([f[1] for f in found]), return_inverse=True, return_counts=True)
        places = links.astype("<u2" if len(pairs) <= 1 << 16 else "<u4")
        return pa.RecordBatch.from_arrays([
            pa.array([[f[0] for f in found]], kind), pa.array([places.tobytes()], pa.binary()),
            pa.array([pairs], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64()))],
            names=["documents", "links", "pairs", "counts"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(byte_level, spaced)
        sizes, found, held = (len(both.first_lengths), len(both.second_lengths)), [], 0
        for batch in batches:
            for key, text in zip(batch.column("doc_id"), batch.column("text")):
                text, pairs = text.as_py(), np.empty(0, np.int64)
                row = dict.fromkeys(_DOCUMENT, 0) | {"doc_id": key.as_py(), "groups_sha256": ""}
                ids = both.encode(text) if text else None
                if ids:
                    a, b = ids
                    at_a, at_b, a_cuts, b_cuts = aligned(np.cumsum(both.first_lengths[a]), np.cumsum(both.second_lengths[b]))
                    pairs = a[at_a].astype(np.int64) << 32 | b[at_b]
                    row |= {"n_a": len(a), "n_b": len(b), "n_groups": int(a_cuts.sum()), "n_links": len(pairs),
                            "groups_sha256": groups_digest(a, b, a_cuts, b_cuts, sizes)}
                found.append((row, pairs))
                held += len(text or "") + 1000
                if held >= SLICE:
                    yield packed(found)
                    found, held = [], 0
        if found:
            yield packed(found)

    fields = ",".join(f"{n}:{t}" for n, t in _DOCUMENT.items())
    return docs.select("doc_id", "text").mapInArrow(
        align, f"documents array<struct<{fields}>>, links binary, pairs array<long>, counts array<long>")


def fitted(docs: DataFrame, byte_level: str, spaced: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document (columns doc_id, text).

    ``n_a, n_b``: its tokens; ``n_groups``: the stretches that both cut alike;
    ``n_links``: overlapping pairs; ``n_best``: those whose second id is linked
    with no other first id more often in the whole corpus; ``count_sum``: the
    corpus-wide counts of its links; ``groups_sha256``. Both encode the text with
    a space before it. A null or empty text, and one that the second vocabulary
    cannot spell, has no tokens: zeros and an empty string. Every row stays.
    """
    slices = stored(alignments(docs, byte_level, spaced).withColumn("slice", F.monotonically_increasing_id()), "alignments")
    counted = slices.select("slice", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair")).select(
        "slice", "place", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("n"))
    totals = stored(counted.groupBy("pair").agg(F.sum("n").alias("total")), "pair-counts")
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = totals.groupBy(second.alias("second")).agg(F.max("total").alias("highest"))
    judged = totals.withColumn("second", second).join(highest, "second").select(
        "pair", F.when(F.col("total") == F.col("highest"), -F.col("total")).otherwise(F.col("total")).alias("total"))
    # One list for each slice, as long as its pairs; the best ones have a minus sign.
    known = counted.select("slice", "place", "pair").join(judged, "pair").groupBy("slice").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "total"))), lambda x: x["total"]).alias("totals"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column("documents")[i].values
                ends = np.cumsum(rows.field("n_links").to_numpy())
                links, totals = batch.column("links")[i].as_py(), batch.column("totals")[i]
                links = np.frombuffer(links, "<u2" if len(links) == 2 * ends[-1] else "<u4")
                totals = totals.values.to_numpy()[links] if totals.is_valid else np.empty(0, np.int64)
                best, count = (np.concatenate([[0], np.cumsum(x)]) for x in (totals < 0, np.abs(totals)))
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [*[rows.field(n) for n in _DOCUMENT], pa.array(best[ends] - best[starts]), pa.array(count[ends] - count[starts])],
                    names=[*_DOCUMENT, "n_best", "count_sum"])

    return slices.join(known, "slice", "left").select("documents", "links", "totals").mapInArrow(
        summed, ", ".join(f"{n} {t}" for n, t in _DOCUMENT.items()) + ", n_best long, count_sum long")
