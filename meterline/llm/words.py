"""Words, word hashes and shingles of a text, as numpy arrays.

A word is a maximal run of characters other than ``\\x20`` and ``\\x09-\\x0D``.
``bytes.split()`` cuts exactly there, and UTF-8 never uses these bytes inside a
longer character, so texts are cut as bytes.
"""

from __future__ import annotations

import string

import numpy as np
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOWER_ASCII = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of ``text`` as UTF-8; none for a null text. ``lower`` folds A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.translate(_LOWER_ASCII) if lower else data).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, in order; none if there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for i in range(1, size):
        out ^= out >> _SHIFT
        out *= _MIX
        out += hashes[i : i + count]
    out ^= out >> _SHIFT
    out *= _MIX
    return out ^ (out >> _SHIFT)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's lower-cased ``size``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    hashes = word_hashes(words_of(text, lower=True))
    if not len(hashes):
        return hashes
    return np.unique(window_hashes(hashes, min(size, len(hashes))))
