"""Word shingles as 64-bit hashes, computed for many texts at once.

Words are what stands between ASCII white space, with A-Z in lower case. A
shingle is five words in a row; a text of one to four words is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

WORDS = 5
#: Characters of text worked on at once; a longer single text is worked on alone.
CHUNK_CHARS = 1_000_000

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.arange(1, 257, dtype="u8")
_VALUE[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype="u8")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * _PLACE[0]
    x = (x ^ (x >> np.uint64(27))) * _PLACE[1]
    return x ^ (x >> np.uint64(31))


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 2 ** 64)):
        factors = np.full(size, base, dtype="u8")
        factors[0] = 1
        tables.append(np.multiply.accumulate(factors))
    return tables[0], tables[1]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and where it starts."""
    codes = np.frombuffer(data, dtype="u1")
    blank = np.concatenate(([True], _BLANK[codes], [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    factors, inverses = powers(1 << max(20, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype="u8")
    np.cumsum(_VALUE[codes] * factors[:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts]), starts


def _distinct_shingles(texts: list[bytes]) -> Iterator[np.ndarray]:
    words, starts = word_hashes(b" ".join(texts))
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    bounds = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    n = max(0, len(words) - WORDS + 1)
    runs = np.zeros(n, dtype="u8")
    for place in range(WORDS):
        runs += words[place:place + n] * _PLACE[place]
    runs = mixed(runs)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= WORDS:
            yield np.unique(runs[first:last - WORDS + 1])
        elif last > first:
            yield mixed((words[first:last] * _PLACE[:last - first]).sum(keepdims=True) + np.uint64(last - first))
        else:
            yield np.zeros(0, dtype="u8")


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles; empty without words."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_CHARS:
            yield from _distinct_shingles(chunk)
            chunk, size = [], 0
        chunk.append(text.encode())
        size += len(text)
    if chunk:
        yield from _distinct_shingles(chunk)
