"""Vectorised word handling over the UTF-8 bytes of Arrow text columns.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. Separators are
single ASCII bytes, so splitting bytes and splitting characters agree. Texts are
handled in slices of about ``SLICE_BYTES`` so that temporary arrays stay small
whatever the Arrow batch holds; a longer text is one slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True

_values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_values[SEPARATOR] = 0
BYTE_VALUES = _values
FOLDED_BYTE_VALUES = _values.copy()
FOLDED_BYTE_VALUES[65:91] = _values[97:123]

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch; ``bounds`` cut ``data`` into texts."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte spans of all words; words ``rows[i]`` to ``rows[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of an Arrow string column as byte slices; a null text is empty."""
    texts = column.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(n, max(last, first + 1))
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(part: Slice) -> Words:
    inside = np.zeros(len(part.data) + 2, bool)
    inside[1:-1] = ~SEPARATOR[part.data]
    first = np.zeros(len(part.data) + 1, bool)
    first[part.bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return Words(starts, ends, np.searchsorted(starts, part.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler, so that every bit depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def span_hasher(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives a 64-bit hash of the bytes of each span, from one running sum over ``data``."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:-1], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    return span_hasher(data, values)(starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes (it may cross texts)."""
    n = max(0, len(words) - size + 1)
    place, _ = powers(size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words[i:i + n] * place[i + 1]
    return mix(total)
