"""Hashes of words and of word shingles, computed for a whole text at a time."""

from __future__ import annotations

import numpy as np

SHINGLE = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random number per byte value; A-Z share those of a-z.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _ODD)]), dtype=np.uint64)


_POWERS = _powers(1 << 12)


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """A 64-bit hash of each word, in order. Words are split at ASCII spaces, A-Z count as a-z.

    A word's hash is a polynomial in its bytes, taken position by position over all words at
    once, so the cost is a few array operations however many words there are.
    """
    raw = np.frombuffer(text.encode() if isinstance(text, str) else text or b"", dtype=np.uint8)
    solid = np.concatenate([[False], ~IS_SPACE[raw], [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    longest = int(lengths.max())
    powers = _POWERS if longest < len(_POWERS) else _powers(longest)
    inside = np.flatnonzero(solid[1:-1])
    place = np.arange(len(inside)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    terms = BYTE_CODES[raw[inside]] * powers[place]
    return mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes. A text with fewer words has one shingle,
    its whole sequence of words; one without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, np.uint64(size), dtype=np.uint64)
    for i in range(size):
        total = total * _ODD + words[i:len(words) - size + 1 + i]
    return np.unique(mix(total))
