"""Byte-pair encoding and decoding with a contiguous rank array.

A word starts as single bytes. The parts and the merge rank of each adjacent
pair stand in two short lists; the smallest rank is found by scanning, its
boundary is deleted and the ranks beside it are looked up again. For words of
usual length that beats a heap with links. Words beyond ``LONG_WORD`` bytes,
where repeated scans would take quadratic time, keep their pairs in a heap.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reelstats.llm.pieces import PieceEncoder

#: How byte-level vocabularies split text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LONG_WORD = 200
_NONE = 1 << 60


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class BytePairEncoder(PieceEncoder):
    """Encodes and decodes with the vocabulary and merges of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self._byte_ids = [vocab[letters[b]] for b in range(256)]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        # (left id, right id) in one number -> rank and merged id in one number
        self._merges = {vocab[a] << 32 | vocab[b]: rank << 32 | vocab[a + b] for rank, (a, b) in enumerate(pairs)}
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        bytes_of = {letter: b for b, letter in letters.items()}
        self._texts = [b""] * (1 + max([*vocab.values(), *added.values()]))
        for token, i in vocab.items():
            self._texts[i] = bytes(bytes_of[c] for c in token) if all(c in bytes_of for c in token) else token.encode()
        for token, i in added.items():
            self._texts[i] = token.encode()
        self._added = added
        self._cut = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        super().__init__(list(added))

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        if len(word) > LONG_WORD:
            return self._merge_long(word)
        merges = self._merges
        parts = [self._byte_ids[b] for b in word]
        ranks = [merges.get(a << 32 | b, _NONE) for a, b in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == _NONE:
                break
            i = ranks.index(best)
            parts[i] = best & 0xFFFFFFFF
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = merges.get(parts[i - 1] << 32 | parts[i], _NONE)
            if i < len(ranks):
                ranks[i] = merges.get(parts[i] << 32 | parts[i + 1], _NONE)
        return parts

    def _merge_long(self, word: bytes) -> list[int]:
        merges, parts = self._merges, [self._byte_ids[b] for b in word]
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(merges[key], i, parts[i], parts[i + 1]) for i in range(len(parts) - 1)
                if (key := parts[i] << 32 | parts[i + 1]) in merges]
        heapq.heapify(heap)
        while heap:
            best, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j] = best & 0xFFFFFFFF, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (found := merges.get(parts[a] << 32 | parts[b])) is not None:
                    heapq.heappush(heap, (found, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        found = []
        for piece in pieces:
            ids = [i for word in WORDS.findall(piece) for i in self.merge(word.encode())]
            found.append(pack(f"<{len(ids)}I", *ids))
        return found

    def encode_whole(self, text: str) -> bytes:
        parts = self._cut.split(text) if self._cut else [text]
        return b"".join(pack("<I", self._added[p]) if p in self._added else self.encode_pieces([p])[0] for p in parts)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self._texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a file, kept while its Python worker lives."""
    return BytePairEncoder(path)


def round_trips(docs: DataFrame, path: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text they decode to.

    Null text counts as empty. One row per input row, no shuffle.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text"):
                ids = own.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                ids_digests.append(sha256(ids).hexdigest())
                text_digests.append(sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
