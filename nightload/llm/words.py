"""Words of whole texts, and hashes of runs of consecutive words.

A word is a longest run of characters other than ASCII white space.  Texts
are handled as UTF-8 bytes; a null text has no words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Base of the polynomial that hashes a run of bytes; odd, so it has an inverse.
BASE = 0x9E3779B97F4A7C15
#: The value that each byte stands for in that polynomial.
VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        p = np.full(1 << log_size, base, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """A text's words, joined by one space each, and where they lie."""

    def __init__(self, text: bytes | None):
        words = (text or b"").split()
        self.joined = b" ".join(words) + b" " if words else b""
        letters = np.frombuffer(self.joined, np.uint8)
        self.stops = np.flatnonzero(letters == 32) + 1
        self.starts = np.concatenate(([0], self.stops[:-1])) if words else self.stops
        self._up, self._down = powers(max(16, len(letters).bit_length()))
        self._sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(VALUES[letters] * self._up[: len(letters)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.stops)

    def runs(self, n: int) -> np.ndarray:
        """A hash of each run of ``n`` words, by its first word; equal runs have equal hashes."""
        if len(self) < n:
            return np.zeros(0, np.uint64)
        starts = self.starts[: len(self) - n + 1]
        return mix((self._sums[self.stops[n - 1 :]] - self._sums[starts]) * self._down[starts])

    def text(self, first: int, stop: int) -> bytes:
        """The words from ``first`` up to ``stop``, joined by one space."""
        return self.joined[self.starts[first] : self.stops[stop - 1] - 1] if first < stop else b""


def shingles(text: bytes | None, n: int) -> np.ndarray:
    """The distinct runs of ``n`` words as sorted hashes; a shorter text is one run."""
    words = Words(text)
    return np.unique(words.runs(min(n, len(words)))) if len(words) else np.zeros(0, np.uint64)
