"""Byte-level encoding piece by piece, each distinct piece once.

Byte-level vocabularies split a text into words before they merge bytes, and
no word reaches across the place where white space follows something else. So
a text can be cut at spaces, and a piece met before need not be encoded again.
Closing punctuation is a word of its own, so a new piece is often a known one
with a known ending.
"""

from __future__ import annotations

import re
from string import punctuation

#: A space inside or at the end of a white-space run: the run's split depends on what follows.
_RUN = re.compile(r"\s (?:\s|\Z)")
#: Longest closing punctuation kept apart from its piece; bounds the endings that are remembered.
_ENDING = 3
#: Letters before this character (Latin, Greek, Cyrillic) are letters in every Unicode version.
_SETTLED = "\u0530"


class PieceEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit bytes.

    ``most_known`` bounds the remembered pieces (about 250 bytes each). Once
    full the table stays as it is: frequent pieces turn up early.
    """

    def __init__(self, special: list[str], most_known: int = 600_000):
        self._special = special
        self._most = most_known
        self._known: dict[str, bytes] = {}
        self._endings: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece: one piece, or several that each start with their only space."""
        raise NotImplementedError

    def encode_whole(self, text: str) -> bytes:
        raise NotImplementedError

    def splits_at_spaces(self, text: str) -> bool:
        """Whether the ids of ``text`` are those of its pieces, one after the other."""
        return not _RUN.search(text) and not any(s in text for s in self._special)

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if not self.splits_at_spaces(text):
            return self.encode_whole(text)
        first, *rest = text.split(" ")
        found = list(map(self._known.get, rest))
        if None in found:
            fresh = self._encode_new(dict.fromkeys(p for p, ids in zip(rest, found) if ids is None))
            found = [fresh[p] if ids is None else ids for p, ids in zip(rest, found)]
        return (self.encode_pieces([first])[0] if first else b"") + b"".join(found)

    def _encode_new(self, new: dict[str, None]) -> dict[str, bytes]:
        """The ids of pieces that are not remembered, and of what is left of them without their endings."""
        stems = {}
        for piece in new:
            stem = piece.rstrip(punctuation)
            if 0 < len(piece) - len(stem) <= _ENDING and stem and stem[-1] < _SETTLED and stem[-1].isalnum():
                stems[piece] = stem
        fresh = {s: self._known.get(s) for s in (stems.get(p, p) for p in new)}
        unknown = [s for s, ids in fresh.items() if ids is None]
        if unknown:
            fresh.update(zip(unknown, self.encode_pieces([" " + s for s in unknown])))
        for piece, stem in stems.items():
            ending = piece[len(stem):]
            if ending not in self._endings:
                self._endings[ending] = self.encode_pieces([ending])[0]
            fresh[piece] = fresh[stem] + self._endings[ending]
        if len(self._known) < self._most:
            self._known.update(fresh)
        return fresh
