"""Hashes of words and of windows of words, a whole text at a time."""

from __future__ import annotations

import re

import numpy as np
from xxhash import xxh3_64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Distinct words whose hashes are remembered.
REMEMBERED_WORDS = 1_000_000

_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


class WordHashes(dict):
    """Hashes of words by word; new ones are added when asked for."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads them evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def window_hashes(hashes: np.ndarray, size: int, base: int = 0) -> np.ndarray:
    """Hashes of all windows of ``size`` words, from the words' hashes.

    Windows are polynomials modulo 2**64, so that two prefix sums give each
    one. ``base`` (0 or 1) chooses between two independent polynomials.
    """
    if len(hashes) < size:
        return np.empty(0, dtype=np.uint64)
    factor = _BASES[base]
    inverse = np.uint64(pow(int(factor), -1, 2**64))
    values = mixed(hashes + factor)
    powers = np.cumprod(np.full(len(values), factor, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * powers, dtype=np.uint64)])
    back = np.cumprod(np.full(len(values) - size + 1, inverse, dtype=np.uint64))
    return mixed((sums[size:] - sums[:-size]) * back)
