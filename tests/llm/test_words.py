"""Hashes of word sequences against plain versions."""

import numpy as np
import pytest

from tessera.llm.words import long_window_hashes, window_hashes, window_minima


@pytest.mark.parametrize("size", [1, 2, 7, 10, 26, 40])
def test_minima_are_the_first_smallest_of_every_window(size):
    rng = np.random.default_rng(size)
    for n in (0, 1, 9, 40, 300):
        hashes = rng.integers(0, 12, n).astype(np.uint64)  # few values, so that many are equal
        windows = [hashes] if 0 < n <= size else [hashes[i:i + size] for i in range(n - size + 1)]
        assert window_minima(hashes, size).tolist() == [i + int(np.argmin(w)) for i, w in enumerate(windows)]


@pytest.mark.parametrize("hashed", [window_hashes, long_window_hashes])
def test_windows_have_equal_hashes_if_and_only_if_their_words_are_equal(hashed):
    rng = np.random.default_rng(5)
    words = rng.integers(0, 2**64, 4, dtype=np.uint64)[rng.integers(0, 4, 3000)]
    for size in (1, 3, 5, 25):
        hashes = hashed(words, size).tolist()
        windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        assert len(hashes) == len(windows) and len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))
    assert len(hashed(words[:4], 5)) == 0
