"""Vectorised word and shingle hashes over Arrow text columns.

Words are maximal runs of bytes other than the ASCII white space 0x20 and
0x09-0x0D, with A-Z lower-cased.  Every word and shingle is named by a 64-bit
hash.  A whole slice of documents is hashed at once from prefix sums over its
bytes, so the cost per byte is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer document makes a slice of its own.  The
#: arrays over a slice hold eight bytes per byte of text and should fit a core's cache.
SLICE_BYTES = 1 << 17

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
#: Bytes between words: ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space and ASCII punctuation, for texts whose punctuation varies.
PUNCTUATION = SPACE.copy()
PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(count: int, seed: int = 0) -> np.ndarray:
    """``count`` odd pseudo-random 64-bit numbers, the same on every machine."""
    steps = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 20)
    return mix(steps * np.uint64(_BASE)) | np.uint64(1)


_BYTE = constants(256, 1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = constants(64, 2)


class Powers:
    """Powers of the hash base and of its inverse, kept for one worker process."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:size], cls.down[:size]


class Words(NamedTuple):
    """The words of a slice of documents, in text order."""

    hashes: np.ndarray
    #: Word range of document i: ``bounds[i]:bounds[i + 1]``.
    bounds: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about ``size`` bytes.

    Yields first row, end row, the bytes, and the byte offset of each row; null
    rows are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, last, body[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def words_of(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> Words:
    """Hash every word of the documents that lie at ``offsets`` in ``data``."""
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    space = between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, space[:-1]
    starts = np.flatnonzero(~space & (before | cut[:-1]))
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = True, space[1:]
    ends = np.flatnonzero(~space & (after | cut[1:])) + 1
    up, down = Powers.of(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up, out=total[1:])
    return Words(mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, offsets))


def shingles_of(words: Words, width: int = 5) -> Words:
    """Hash every run of ``width`` words; a shorter document is one shingle.

    A document without words has none.  Repeated shingles stay.
    """
    hashes, bounds = words
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    out = np.zeros(len(hashes), np.uint64)
    for j in range(min(width, len(hashes))):
        same = owner[j:] == owner[:len(owner) - j]
        out[:len(out) - j] += np.where(same, hashes[j:] * _PLACE[j], np.uint64(0))
    place = np.arange(len(hashes)) - bounds[:-1][owner]
    valid = place <= np.maximum(counts - width, 0)[owner]
    kept = np.minimum(counts, np.maximum(counts - width + 1, 1))
    return Words(mix(out[valid]), np.concatenate(([0], np.cumsum(kept))))


def ordered(items: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashes sorted within each document, and where each distinct one of a document starts."""
    hashes, bounds = items.hashes.copy(), items.bounds.tolist()
    for first, last in zip(bounds, bounds[1:], strict=False):
        hashes[first:last].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[items.bounds[:-1][np.diff(items.bounds) > 0]] = True
    return hashes, np.flatnonzero(new)


def distinct(items: Words) -> Words:
    """The sorted distinct hashes of each document."""
    hashes, starts = ordered(items)
    return Words(hashes[starts], np.searchsorted(starts, items.bounds))


def smallest(items: Words, factors: np.ndarray) -> np.ndarray:
    """Minwise hashes: for each document and factor, the smallest product.

    Documents without items get the largest value throughout.
    """
    out = np.full((len(items.bounds) - 1, len(factors)), _MASK, np.uint64)
    filled = np.flatnonzero(np.diff(items.bounds))
    if len(filled):
        firsts = items.bounds[filled]
        for k, factor in enumerate(factors):
            out[filled, k] = np.minimum.reduceat(items.hashes * factor, firsts)
    return out
