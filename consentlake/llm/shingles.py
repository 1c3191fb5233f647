"""64-bit hashes of words, word shingles and byte strings, for whole texts at a time."""

from __future__ import annotations

import numpy as np

# Lower-cases A-Z only.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BASE = 0x9E3779B97F4A7C15
BYTE = np.random.default_rng(64).integers(1, 1 << 63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of a number, modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes parts of byte strings by sums of powers, so any part costs the same."""

    def __init__(self):
        self.powers = self.inverses = np.empty(0, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums from which ``parts`` takes the hash of any part of the data."""
        size = len(data) + 1
        if size > len(self.powers):
            self.powers, self.inverses = (powers(base, 2 * size) for base in (BASE, pow(BASE, -1, 1 << 64)))
        out = np.zeros(size, np.uint64)
        np.cumsum(BYTE[data] * self.powers[: size - 1], out=out[1:])
        return out

    def parts(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def words(self, text: str) -> np.ndarray:
        """Hash of each word, A-Z lower-cased; words are what ASCII spaces separate."""
        data = np.frombuffer(text.encode().translate(LOWER), np.uint8)
        gap = np.concatenate([[True], SPACE[data], [True]])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        return self.parts(self.sums(data), edges[::2], edges[1::2])

    def shingles(self, text: str, width: int) -> np.ndarray:
        """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
        words = self.words(text)
        width = min(width, len(words))
        if not width:
            return words
        count = len(words) - width + 1
        runs = np.zeros(count, np.uint64)
        for i in range(width):
            runs = mix(runs + words[i : i + count])
        return np.unique(runs)
