"""Word shingles of texts as sorted arrays of 64-bit hashes.

Words are runs of bytes other than ASCII white space, after lower-casing A-Z.
Two shingles of different words get equal hashes with probability 2**-64, so
set sizes and intersections on these arrays are taken as those of the shingles.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MULT = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _SHIFT)) * _MULT
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def fold_columns(columns: list[np.ndarray]) -> np.ndarray:
    """One hash per row from parallel columns; the order of the columns counts."""
    out = np.full(len(columns[0]), np.uint64(len(columns)), np.uint64)
    for c in columns:
        out = mix(out * _ODD + c)
    return out


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word, in order of the text."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    words = word_hashes(text)
    n = len(words)
    if n == 0:
        return words
    span = min(width, n)
    return np.unique(fold_columns([words[i:n - span + 1 + i] for i in range(span)]))


class BinnedMinHash:
    """One-permutation MinHash with optimal densification.

    One hash order over all shingles is cut into ``bins`` equal ranges and the
    smallest value of each range is kept.  An empty range borrows the value of
    another one: every range has its own fixed random order of the others and
    takes the first that holds a value, so that two sets agree in a range with
    probability equal to their similarity even when they have few shingles.
    """

    def __init__(self, bins: int, seed: int = 1):
        self.bins = bins
        rng = np.random.default_rng(seed)
        self._rank = np.argsort(rng.random((bins, bins)), axis=1).astype(np.int32)
        step = (1 << 64) // bins
        self._starts = np.array([i * step for i in range(bins)], np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The kept value of every range; ``shingles`` is sorted and not empty."""
        first = np.searchsorted(shingles, self._starts)
        after = np.append(first[1:], len(shingles))
        filled = np.flatnonzero(after > first)
        values = shingles[np.minimum(first, len(shingles) - 1)]
        if len(filled) < self.bins:
            empty = np.flatnonzero(after <= first)
            source = filled[np.argmin(self._rank[np.ix_(empty, filled)], axis=1)]
            values[empty] = values[source]
        return values
