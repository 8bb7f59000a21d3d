"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and the ASCII controls 9 to 13, with
A-Z lower-cased. Texts are read as the bytes Arrow holds, without making a
Python object per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_P = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_P))
_LETTER[65:91] = _LETTER[97:123]


class Words(NamedTuple):
    hashes: np.ndarray  # one per word
    text: np.ndarray    # index of the text that holds it
    start: np.ndarray   # first byte, counted over all texts
    end: np.ndarray


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 4_000_000:  # one very long text leaves nothing behind
            _powers[base] = known
    return known[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and each text's first and last border (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, borders, data = column.buffers()
    borders = np.frombuffer(borders, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[borders[0]:borders[-1]], borders - borders[0]


def prefix_hashes(data: np.ndarray, letters: np.ndarray = _LETTER) -> np.ndarray:
    """Running polynomial sums; the difference of two of them hashes what lies between."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * powers(_P, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span, wherever it stands."""
    inverse = powers(pow(_P, -1, 1 << 64), len(sums))
    return mix((sums[end] - sums[start]) * inverse[start])


def words(column: pa.Array) -> Words:
    data, borders = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[borders] = True
    inside = ~space[1:-1]
    start = np.flatnonzero(inside & (space[:-2] | border[:-1]))
    end = np.flatnonzero(inside & (space[2:] | border[1:])) + 1
    text = np.searchsorted(borders, start, side="right") - 1
    return Words(span_hashes(prefix_hashes(data), start, end), text, start, end)


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the index of its first word.

    A text with fewer words has one shingle: all of them.
    """
    n = len(found.hashes)
    if not n:
        return found.hashes, np.zeros(0, np.int64)
    total, length = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for j, factor in enumerate(powers(_WORD_STEP, size)):
        same = found.text[j:] == found.text[:n - j]
        total[:n - j] += np.where(same, found.hashes[j:] * factor, np.uint64(0))
        length[:n - j] += same
    first = np.ones(n, bool)
    first[1:] = found.text[1:] != found.text[:-1]
    at = np.flatnonzero((length == size) | first)
    return mix(total[at] + length[at]), at


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text its distinct shingles in ascending order."""
    found = words(column)
    hashes, at = shingles(found, size)
    borders = np.searchsorted(found.text[at], np.arange(len(column) + 1))
    return [np.unique(hashes[a:b]) for a, b in zip(borders, borders[1:])]
