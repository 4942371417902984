"""Words of whole texts as arrays: where they lie in the bytes, and 64-bit hashes of words and word sequences.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. All functions work on every text of an Arrow array at once, without a Python step per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shopstat.llm.frames import raw_bytes

SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (multiply and fold, twice)."""
    x = x.astype(np.uint64, copy=True)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x ^= x >> np.uint64(31)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(30))


BYTE_CODES = mix(np.arange(1, 257))


@dataclass
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words ``first[t]`` to ``first[t + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(texts: pa.Array, between: np.ndarray = IS_SPACE) -> Words:
    """The words of a large_string array without nulls; ``between`` marks the bytes that separate them."""
    data, offsets = raw_bytes(texts)
    inside = ~between[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]  # a text's edge also ends a word
    edge = offsets[:-1][full]
    begins[edge] = inside[edge]
    edge = offsets[1:][full] - 1
    ends[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def hash_words(words: Words, longest: int | None = None) -> np.ndarray:
    """A 64-bit hash of each word, or of its first ``longest`` bytes."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    if longest is not None:
        lengths = np.minimum(lengths, longest)
    begin = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
    factors = mix(np.arange(1_000, 1_000 + int(lengths.max()))) | np.uint64(1)
    return mix(np.add.reduceat(BYTE_CODES[words.data[np.repeat(words.starts, lengths) + place]] * factors[place], begin))


def hash_runs(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words that lie in one text, and the index of each run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += hashes[k : k + n] * np.uint64(2 * k * 0x9E3779B97F4A7C15 + 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF | 1)
    last = np.repeat(first[1:], np.diff(first))[:n] - length  # the last run of the text a word belongs to
    at = np.flatnonzero(np.arange(n) <= last)
    return mix(total[at]), at
