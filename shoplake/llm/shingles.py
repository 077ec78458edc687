"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shoplake.llm.quality import slices

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers in which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for the few hundred of a text, sorting is much cheaper than np.unique's hash table."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), dtype=bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct 64-bit hashes of its shingles of ``words`` words) of each text.

    Words are runs of bytes other than ASCII white space, in ASCII lower case.
    A text with fewer words is one shingle; null and blank texts have none.
    """
    for first, part in slices(texts):
        offsets = np.frombuffer(part.buffers()[1], dtype="i8", count=len(part) + 1, offset=part.offset * 8)
        data = _LOWER[np.frombuffer(part.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]]
        offsets = offsets - offsets[0]
        inside = ~_SPACE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        if len(starts):
            at = np.flatnonzero(inside)
            counted = np.searchsorted(at, starts)
            place = at - np.repeat(starts, np.diff(np.append(counted, len(at))))
            factor = scrambled(np.arange(1, place.max() + 2, dtype=np.uint64)) | np.uint64(1)
            hashed = scrambled(np.add.reduceat(_BYTE[data[at]] * factor[place], counted))
        else:
            hashed = np.empty(0, np.uint64)
        bounds = np.searchsorted(starts, offsets)
        salts = scrambled(np.arange(1, words + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        n = max(0, len(hashed) - words + 1)
        joined = scrambled(sum((hashed[i:i + n] * salts[i] for i in range(words)), np.zeros(n, np.uint64)))
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if b - a >= words:
                yield first + row, _distinct(joined[a:b - words + 1])
            elif b > a:
                yield first + row, scrambled(np.array([int(sum(int(h) * int(s) for h, s in zip(hashed[a:b], salts)) + b - a)
                                                       & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64))
            else:
                yield first + row, joined[:0]
