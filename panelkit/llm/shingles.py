"""Hashed word shingles of texts."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
_SHIFTS = np.array([0x9E3779B97F4A7C15 * (2 * k + 1) % 2**64 for k in range(SHINGLE_WORDS)], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all bits (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, kept for the next use; starts anew after ``max_words`` words."""

    def __init__(self, max_words: int = 300_000):
        self.max_words = max_words

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str) -> np.ndarray:
        """The hash of each word of ``text`` in lower case, in order."""
        if len(self) > self.max_words:
            self.clear()
        words = WORD.findall(text.lower())
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash for each run of five words; a shorter text is one shingle, an empty one none."""
    if len(words) < SHINGLE_WORDS:
        words = np.concatenate([words, np.zeros(SHINGLE_WORDS - len(words), np.uint64)]) if len(words) else words
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for k, shift in enumerate(_SHIFTS):
        total += mixed(words[k : k + n] ^ shift)
    return mixed(total)
