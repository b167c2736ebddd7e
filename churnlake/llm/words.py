"""Words, lines and word windows of a batch of texts, as numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Everything works on the UTF-8 bytes that Arrow
hands over, many texts at once, so no Python object is made for a word. Hashes
have 64 bits and depend on nothing but the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(20240229)
_LETTER = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[IS_SPACE] = 0
_LOWER_LETTER = _LETTER.copy()
_LOWER_LETTER[65:91] = _LETTER[97:123]
_ANY_LETTER = _LETTER.copy()
_ANY_LETTER[[9, 11, 12, 13, 32]] = _random.integers(1, 2**63, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 - 2)
_SPAN = 1 << 16


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER = _powers(_BASE, _SPAN)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _segment_hash(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One hash per segment of ``values``; segment i runs from start[i] to start[i + 1]."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    values = values[start[0]:]
    start = start - start[0]
    offset = np.arange(len(values)) - np.repeat(start, np.diff(start, append=len(values)))
    weighted = values * _POWER[offset & (_SPAN - 1)]
    if len(offset) >= _SPAN and (high := offset.max() // _SPAN):
        weighted *= _powers(np.multiply(_POWER[-1:], _BASE)[0], high + 1)[offset // _SPAN]
    return mix(np.add.reduceat(weighted, start))


class Texts:
    """The texts of one Arrow string array (null: empty)."""

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("") if texts.null_count else texts
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        at = np.zeros(1, dtype=np.int64)
        if len(texts):
            at = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        self.data = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data and at[-1] > at[0] \
            else np.zeros(0, dtype=np.uint8)
        self.at = at - at[0]
        self.n = len(texts)

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        space = IS_SPACE[self.data]
        filled = self.at[:-1] < self.at[1:]
        after_gap = np.ones(len(space), dtype=bool)
        after_gap[1:] = space[:-1]
        after_gap[self.at[:-1][filled]] = True
        before_gap = np.ones(len(space), dtype=bool)
        before_gap[:-1] = space[1:]
        before_gap[self.at[1:][filled] - 1] = True
        return np.flatnonzero(after_gap & ~space), np.flatnonzero(before_gap & ~space) + 1

    @property
    def start(self) -> np.ndarray:
        """Byte at which each word starts."""
        return self._edges[0]

    @property
    def end(self) -> np.ndarray:
        """Byte after each word."""
        return self._edges[1]

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each text's first word, then the number of words."""
        return np.searchsorted(self.start, self.at)

    @cached_property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(self.n), np.diff(self.first))

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash of each word; with ``lower``, A-Z count as a-z."""
        return _segment_hash((_LOWER_LETTER if lower else _LETTER)[self.data], self.start)

    def windows(self, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of k words within one text: index of its first word, and its hash."""
        n = len(hashes) - k + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        total = np.zeros(n, dtype=np.uint64)
        for j in range(k):
            total += hashes[j:j + n] * _POWER[j + 1]
        at = np.flatnonzero(self.text_of[:n] == self.text_of[k - 1:])
        return at, mix(total[at])

    @cached_property
    def line_start(self) -> np.ndarray:
        """Byte at which each line starts; texts split at line feeds, and an empty text has no line."""
        breaks = np.flatnonzero(self.data == 10) + 1
        return np.union1d(self.at[:-1][self.at[:-1] < self.at[1:]], breaks[~np.isin(breaks, self.at)])

    def raw_lines(self) -> np.ndarray:
        """A hash of each line's exact content, without its line feed."""
        return _segment_hash(_ANY_LETTER[self.data], self.line_start)

    def sequences(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A hash of each run of words; run i goes from first[i] to first[i + 1], and none is empty."""
        return _segment_hash(hashes, first)


def sum_by(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds; an empty range gives 0."""
    total = np.zeros(len(values) + 1, dtype=values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total, start = 0, 0
        for i, size in enumerate(lengths.tolist()):
            if total and total + size > limit:
                yield batch.slice(start, i - start)
                total, start = 0, i
            total += size
        if start < len(lengths):
            yield batch.slice(start)
