"""Vectorised word splitting and hashing over Arrow string columns.

Words are maximal runs of characters other than space and tab to carriage
return.  All separators are single ASCII bytes, so UTF-8 text can be split on
its bytes, and one NumPy pass hashes every word of a batch of documents: a
polynomial over the bytes of the whole buffer, of which each word takes the
difference of two prefix sums, made relative to the word's start.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Value of each byte in the polynomial: fixed pseudorandom 64-bit numbers.
_BYTE_VALUE = np.random.Generator(np.random.PCG64(20240501)).integers(
    1, 2**63, size=256, dtype=np.uint64
)

#: The same values with A-Z read as a-z.
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    if len(_powers[0]) < size:
        size = 1 << (size - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


class Words(NamedTuple):
    """Words of a slice of documents; ``first[i]:first[i + 1]`` are those of document i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]] if len(offsets) else raw, offsets - offsets[0]


def slices(column: pa.Array, most_bytes: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` of text each, so that arrays per byte stay small."""
    _, offsets = text_bytes(column)
    begin, rows = 0, len(column)
    while begin < rows:
        end = int(np.searchsorted(offsets, offsets[begin] + most_bytes, side="right")) - 1
        end = min(rows, max(end, begin + 1))
        yield begin, end
        begin = end


def words(column: pa.Array, lower: bool = False) -> Words:
    """Split and hash the words of every document of ``column``, A-Z as a-z if ``lower``."""
    data, offsets = text_bytes(column)
    size = len(data)
    apart = np.ones(size + 1, bool)
    apart[:size] = _IS_SPACE[data]
    begins = ~apart[:size]
    begins[1:] &= apart[: size - 1]
    # A word also begins and ends where its document does.
    edges = offsets[(offsets > 0) & (offsets < size)]
    begins[edges] = ~apart[edges]
    starts = np.flatnonzero(begins)
    stops = apart[1:] & ~apart[:size]
    stops[edges - 1] = ~apart[edges - 1]
    ends = np.flatnonzero(stops) + 1
    power, inverse = _power_tables(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * power[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Order-sensitive hash of every ``width`` consecutive words, across document borders too."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total *= np.uint64(_BASE)
        total += hashes[i : i + count]
    return mix(total)


def inside(first: np.ndarray, width: int) -> np.ndarray:
    """Mask of the windows of ``window_hashes`` that lie within one document."""
    count = max(0, int(first[-1]) - width + 1)
    mask = np.ones(count, bool)
    for i in range(1, width):
        at = first[1:-1] - i
        mask[at[(at >= 0) & (at < count)]] = False
    return mask
