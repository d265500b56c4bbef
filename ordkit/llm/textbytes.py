"""Words and character pieces of whole text columns as NumPy hashes, without a Python object per word.

Texts are handled as UTF-8 bytes, a few megabytes at a time (a longer text is one slice).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows as (first row, bytes, offsets of each row and the end); null is an empty text."""
    column = texts.fill_null("").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _FACTOR, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words(data: np.ndarray, offsets: np.ndarray, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space separated words, and each text's first word (and the end).

    The first column hashes the word; another follows for its first ``p`` bytes, for each ``p`` in
    ``prefixes`` (0 where the word is not longer than that).
    """
    inside = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1 : len(data)]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros((0, 1 + len(prefixes)), np.uint64), first
    letters = data[inside]
    at = np.cumsum(inside)[starts] - 1  # where each word starts among the letters
    lengths = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    terms = (letters + np.uint64(1)) * _powers(int(lengths.max()))[place]
    hashes = np.zeros((len(starts), 1 + len(prefixes)), np.uint64)
    hashes[:, 0] = mix(np.add.reduceat(terms, at))
    for k, p in enumerate(prefixes, 1):
        start = np.where(place < p, terms, np.uint64(0))
        hashes[:, k] = np.where(lengths > p, mix(np.add.reduceat(start, at) + np.uint64(p)), np.uint64(0))
    return hashes, first


def pieces(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the ``n`` bytes from each position on, and each text's range of whole pieces."""
    count = max(0, len(data) - n + 1)
    out = np.zeros(count, np.uint64)
    for k, factor in enumerate(_powers(n)):
        out += (data[k : k + count] + np.uint64(1)) * factor
    last = np.clip(offsets[1:] - n + 1, offsets[:-1], None)
    return mix(out), np.minimum(offsets[:-1], count), np.minimum(last, count)
