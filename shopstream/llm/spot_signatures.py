"""Fingerprints texts by the words that follow common ones, and compares them.

A common word marks a spot in running text; the chain of content words behind
it is a signature.  Menus and lists have few such spots, so two copies of an
article in different surroundings keep most of their signatures.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shopstream.llm.word_arrays import mix, word_hashes

#: The commonest words of English, German, French and Spanish.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be this by are at an from",
    "de": "der die und in den von zu das mit sich des für auf im ist nicht dem eine ein als",
    "fr": "de la le et les en des un du une que est pour qui dans par sur au pas avec",
    "es": "de la que el en y los se del las un por con no una su para es al lo",
}
#: Content words in a chain; fewer at the end of a text.
CHAIN = 3
#: A word is a spot as well if none of so many words before it is common.
STRETCH = 8
#: Likeness below which two sets are taken for unlike without a comparison.
LOWEST = 0.01
#: Signatures compared at once.
COMPARED = 1 << 22

_COMMON = np.sort(word_hashes(" ".join(COMMON_WORDS.values()).encode()))


def signatures(text: str | None) -> np.ndarray:
    """The sorted distinct signatures of a text as 32-bit numbers; NULL counts as empty.

    Texts without running prose in a known language are covered too: where no
    common word comes for a while, every word is a spot.  Only a text without
    words has no signature.
    """
    words = word_hashes((text or "").encode())
    if not len(words):
        return np.zeros(0, np.uint32)
    common = np.isin(words, _COMMON)
    until = np.concatenate([[0], np.cumsum(common)])
    at = np.arange(len(words))
    spots = np.flatnonzero(common | (until[at] == until[np.maximum(at - STRETCH, 0)]))
    content = np.concatenate([np.where(common, 0, words)[~common], np.zeros(CHAIN, np.uint64)])
    behind = np.searchsorted(np.flatnonzero(~common), spots, side="right")
    chain = words[spots]
    for i in range(CHAIN):
        chain = mix(chain + content[np.minimum(behind + i, len(content) - 1)])
    return np.unique((chain >> np.uint64(32)).astype(np.uint32))


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of each pair of signature sets, from 0 to 1; two empty sets are alike.

    A pair can be no more alike than the ratio of its sizes, which settles pairs
    below ``LOWEST``.  The others are partitioned by the size of their sets,
    and each partition is compared at once.
    """
    sizes = np.array([[len(a), len(b)] for a, b in zip(left, right)], np.int64).reshape(-1, 2)
    small, large = sizes.min(1), sizes.max(1)
    result = np.where(large == 0, 1.0, 0.0)
    rest = np.flatnonzero((small > 0) & (small >= LOWEST * large))
    width = np.ceil(np.log2(sizes.sum(1).clip(1))).astype(int)
    for size in np.unique(width[rest]).tolist():
        members = rest[width[rest] == size]
        for pairs in np.array_split(members, (len(members) << size) // COMPARED + 1):
            # Unused places hold numbers that are no signatures and differ from each other.
            both = np.arange(1 << 32, (1 << 32) + (1 << size), dtype=np.uint64) + np.zeros((len(pairs), 1), np.uint64)
            for row, pair in enumerate(pairs):
                both[row, :sizes[pair].sum()] = np.concatenate([left[pair], right[pair]])
            both.sort(axis=1)
            shared = np.count_nonzero(both[:, 1:] == both[:, :-1], axis=1)
            result[pairs] = shared / (sizes[pairs].sum(1) - shared)
    return result


def _text(found: np.ndarray) -> str:
    return found.astype(">u4").tobytes().hex()


def _sets(fingerprints: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(bytes.fromhex(f.as_py() or ""), ">u4") for f in fingerprints]


def fingerprint(text: Column) -> Column:
    """The signatures of a text as hex digits, eight for each; equal texts have equal fingerprints."""
    @arrow_udf("string")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([_text(signatures(t.as_py())) for t in texts], pa.string())
    return found(text)


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (see :func:`likeness`)."""
    @arrow_udf("double")
    def compared(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(likeness(_sets(ones), _sets(others)), pa.float64())
    return compared(one, other)
