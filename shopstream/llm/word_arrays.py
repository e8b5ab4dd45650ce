"""Words of one text as numpy arrays, for operators that compute in Python."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: For each byte of UTF-8: itself, lower-cased, if it belongs to a word, else 0.
WORD_BYTES = np.array([b if chr(b).isdigit() or chr(b).islower() and b < 128 or b > 127 else b + 32
                       if 65 <= b <= 90 else 0 for b in range(256)], np.uint8)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of non-zero codes."""
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = codes != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, A-Z lower-cased."""
    codes = WORD_BYTES[np.frombuffer(text, np.uint8)]
    starts, ends = word_bounds(codes)
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = 1 << max(12, len(codes).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, size)[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])


def shingles(text: bytes, length: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``length`` words; a shorter text is one run."""
    words = word_hashes(text)
    length = min(length, len(words))
    if not length:
        return words
    total = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        total = mix(total + words[i:len(words) - length + 1 + i])
    return np.unique(total)
