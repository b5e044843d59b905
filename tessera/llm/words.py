"""Hashes of words and word sequences, computed in tasks with numpy."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class WordValues(dict):
    """Remembers a whole number per word, so that each frequent word is worked out once."""

    def __init__(self, value: Callable[[str], int], remembered: int = 500_000):
        super().__init__()
        self.value, self.remembered = value, remembered

    def __missing__(self, word: str) -> int:
        if len(self) > self.remembered:
            self.clear()
        found = self.value(word)
        if len(word) < 100:
            self[word] = found
        return found

    def of(self, words: Sequence[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def hash_word(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` values in a row; empty if there are fewer."""
    n = len(values) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    hashed = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        hashed = (hashed + values[i:n + i]) * _MULTIPLIER
        hashed ^= hashed >> np.uint64(29)
    return hashed


def long_window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """As :func:`window_hashes` with other hashes, in a time that doesn't grow with ``size``: differences of running sums."""
    n = len(values) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * np.cumprod(np.full(len(values), _MULTIPLIER)), out=sums[1:])
    hashed = (sums[size:] - sums[:-size]) * np.cumprod(np.full(n, _INVERSE))
    hashed = (hashed ^ hashed >> np.uint64(32)) * _MULTIPLIER
    return hashed ^ hashed >> np.uint64(29)


def window_minima(hashes: np.ndarray, size: int) -> np.ndarray:
    """For every ``size`` hashes in a row, the position of the smallest, the first if several are;
    one position for a shorter array."""
    if len(hashes) <= size:
        return np.array([hashes.argmin()] if len(hashes) else [], dtype=np.int64)

    def smaller(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(hashes[b] < hashes[a], b, a)

    best, span = np.arange(len(hashes)), 1
    while 2 * span <= size:
        best, span = smaller(best[:-span], best[span:]), 2 * span
    n = len(hashes) - size + 1
    return smaller(best[:n], best[size - span:size - span + n])
