"""Texts to token ids with the tokenizers library."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from struct import pack

import numpy as np

from reelstats.llm.pieces import PieceEncoder

#: How byte-level vocabularies spell a space.
SPACE = "\u0120"


class LibraryEncoder(PieceEncoder):
    """What ``encode(text, add_special_tokens=False).ids`` gives, from a tokenizer file.

    Files that are not plain byte-level BPE have other word limits; their
    texts go through the library whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(self._tokenizer.to_str())
        before = spec.get("pre_tokenizer") or {}
        self._by_piece = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                          and not before.get("add_prefix_space") and not spec.get("normalizer")
                          and spec["model"].get("type") == "BPE")
        vocab = self._tokenizer.get_vocab()
        self._spaced = np.zeros(1 + max(vocab.values(), default=0), bool)  # ids of tokens that start with a space
        self._spaced[[i for token, i in vocab.items() if token.startswith(SPACE)]] = True
        super().__init__([t["content"] for t in spec.get("added_tokens", [])])

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if len(pieces) > 1 and self.splits_at_spaces(text := "".join(pieces)):
            # One call for all: each piece begins at a token with a space.
            ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            starts = np.flatnonzero(self._spaced[ids])
            if len(starts) == len(pieces):
                joined, ends = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
                return [joined[a:b] for a, b in zip(ends, ends[1:])]
        found = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [pack(f"<{len(e.ids)}I", *e.ids) for e in found]

    def encode_whole(self, text: str) -> bytes:
        return self.encode_pieces([text])[0]

    def encode(self, text: str) -> bytes:
        return super().encode(text) if self._by_piece else self.encode_whole(text)


@lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder:
    """The encoder of a file, kept while its Python worker lives."""
    return LibraryEncoder(path)
