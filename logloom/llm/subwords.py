"""Hashed character n-grams of words, from the bytes of Arrow text slices.

A word is a run of ASCII letters and non-ASCII bytes, with A-Z taken as a-z. Its
n-grams include the borders, so prefixes, suffixes and short whole words are
features of their own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from logloom.llm.textbytes import Slice, span_hashes

BUCKET_BITS = 18
SIZES = (3, 4, 5, 6)

_FOLDED = np.zeros(256, np.uint8)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


class Grams(NamedTuple):
    """Buckets of all n-grams and, of each word, where its n-grams begin and a bucket for all of it."""

    buckets: np.ndarray
    words: np.ndarray
    rows: np.ndarray
    wholes: np.ndarray


def find_grams(part: Slice, sizes: tuple[int, ...] = SIZES) -> Grams:
    """N-grams are listed word by word; ``words[i]`` to ``words[i + 1]`` are those of word ``i``,
    and ``rows[j]`` to ``rows[j + 1]`` are the words of text ``j``."""
    n = len(part.bounds) - 1
    spaced = np.zeros(len(part.data) + n + 1 + max(sizes), np.uint8)
    own = np.repeat(np.arange(1, n + 1), np.diff(part.bounds))
    spaced[np.arange(len(part.data)) + own] = _FOLDED[part.data]
    letter = spaced != 0
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    rows = np.searchsorted(starts, part.bounds + np.arange(n + 1))
    length = ends - starts
    # A word with its two borders has length + 3 - size n-grams of each size, and one of a word that is shorter.
    counts = np.stack([np.maximum(1, length + 3 - size) for size in sizes])
    first = np.concatenate([[0], np.cumsum(counts.sum(axis=0))])
    buckets = np.empty(first[-1], np.int32)
    wide = spaced.astype(np.uint64)
    offset = first[:-1].copy()
    packed, filled = np.zeros(len(wide), np.uint64), 0
    for size, count in zip(sizes, counts):
        for i in range(filled, size):
            packed[:len(wide) - i] |= wide[i:] << np.uint64(8 * i)
        filled = size
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        grams = packed[np.repeat(starts - 1, count) + step]
        short = np.repeat(length + 2 < size, count)
        if short.any():
            keep = np.repeat(length + 2, count)[short].astype(np.uint64) * np.uint64(8)
            grams[short] &= (np.uint64(1) << keep) - np.uint64(1)
        hashed = (grams + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        hashed = (hashed ^ hashed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        buckets[np.repeat(offset, count) + step] = hashed >> np.uint64(64 - BUCKET_BITS)
        offset += count
    wholes = span_hashes(spaced, starts, ends) >> np.uint64(64 - BUCKET_BITS)
    return Grams(buckets, first, rows, wholes.astype(np.int32))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (n, ...) between neighbouring ``bounds``; empty segments give 0."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values[:bounds[-1]], bounds[full], axis=0)
    return out
