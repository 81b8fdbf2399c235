"""Hashes of words and of runs of words, as arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word between ASCII white space."""
    found = text.split()
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs; the order within a pair counts."""
    mixed = (left * _A) ^ (right + _B)
    mixed = (mixed ^ (mixed >> _HALF)) * _B
    return mixed ^ (mixed >> _HALF)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` neighbours; none if there are fewer.

    Runs of 1, 2, 4, ... are made by joining neighbours, and ``n`` from those.
    """
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    runs, size, made, at = hashes, 1, None, 0
    while True:
        if n & size:
            made = runs[at:at + count] if made is None else joined(made, runs[at:at + count])
            at += size
        if size * 2 > n:
            return made
        runs = joined(runs[:-size], runs[size:])
        size *= 2


def shingle_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` words; a shorter text is one run, an empty one none."""
    hashes = word_hashes(text)
    if 0 < len(hashes) < n:
        return run_hashes(hashes, len(hashes))
    return np.unique(run_hashes(hashes, n))
