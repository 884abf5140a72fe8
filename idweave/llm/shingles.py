"""Hashed word shingles of Arrow text batches, computed on the text's bytes with numpy.

A word's hash is a polynomial over its bytes, taken from prefix sums modulo
2**64, so no Python object is made per word.  Texts are handled in slices of
bounded size; one longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[ord("A"): ord("Z") + 1] += 32
_powers = {base: np.ones(1, dtype=np.uint64) for base in (_BASE, _INVERSE)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(_BYTES.astype(np.uint64) + np.uint64(1))
_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, last
        first = last


def byte_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of ``texts``: the first text's index, the bytes of all its texts, and where
    each begins in them (one more entry than texts).  A null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    for first, last in _slices(offsets):
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]


def word_bounds(part: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a slice start and stop.  No word spans two texts."""
    inside = ~_SPACE[part]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = edges[(edges > 0) & (edges < len(part))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_words(part: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(part) + 1, dtype=np.uint64)
    np.cumsum(_CODES[part] * _power(_BASE, len(part)), out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _power(_INVERSE, len(part) + 1)[starts])


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like :func:`byte_slices`, with the hashes of all words and where each text's words begin."""
    for first, part, edges in byte_slices(texts):
        starts, stops = word_bounds(part, edges)
        yield first, hash_words(part, starts, stops), np.searchsorted(starts, edges)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's index and its sorted distinct shingle hashes.

    A text of fewer words than a shingle has one, its whole sequence; a text
    without words has none.
    """
    for first, hashes, edges in word_hashes(texts):
        n = len(hashes) - SHINGLE_WORDS + 1
        rolled = mix(sum(hashes[j: j + n] * _PLACES[j] for j in range(SHINGLE_WORDS))) if n > 0 else hashes[:0]
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if b - a >= SHINGLE_WORDS:
                yield first + i, np.unique(rolled[a: b - SHINGLE_WORDS + 1])
            elif b > a:
                short = (hashes[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield first + i, mix(np.array([short], dtype=np.uint64))
            else:
                yield first + i, hashes[:0]
