"""Words of texts as numbers, for the operators that count or model words.

A word is a maximal run of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return), which is what
``bytes.split()`` returns.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

# Odd constants for multiplicative hashing of word sequences.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                0xFF51AFD7ED558CCD], dtype=np.uint64)


class WordCodes(dict):
    """Gives each word a dense code when it is first looked up."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        return code

    def encode(self, words: Iterable[bytes], n: int) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, n)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes, the join keys that stand for the words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, so that their high bits can be used."""
    x = (x ^ (x >> np.uint64(31))) * MIX[3]
    return x ^ (x >> np.uint64(29))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Start of each piece, and the end of the last, when pieces lie end to end."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def look_up(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each key in a sorted array, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def slices(batches, rows: int = 2000):
    """The same Arrow batches in parts of at most ``rows``, to bound a task's memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
