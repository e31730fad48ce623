"""Vectorised hashes of words, windows and runs of tokens inside one block of text."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_powers = {}

#: True for the characters that end a word: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps the bytes of A-Z to those of a-z and leaves all others.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that their order looks random."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


class RunHashes:
    """64-bit hashes of any run of consecutive tokens, from one pass of prefix sums.

    The hash is a polynomial modulo 2**64 over the tokens' values, so equal runs
    have equal hashes wherever they start.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.n = n
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_FACTOR, n + 1)[:n], out=self.sums[1:])
        self.back = _power_table(_INVERSE, n + 1)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of each window of ``length`` tokens, by its start."""
        if self.n < length:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[: self.n - length + 1])


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in an array of bytes."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[text]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RunHashes(BYTE_VALUES[text]).runs(starts, ends)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, by doubling the span."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values
