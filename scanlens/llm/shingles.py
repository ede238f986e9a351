"""Word shingles of a text as sets of 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text in order; only the letters A-Z are lower-cased."""
    words = WORD.findall((text or "").encode().lower())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A shorter text is one shingle of all its words; without words there is none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return np.unique(mixed)
