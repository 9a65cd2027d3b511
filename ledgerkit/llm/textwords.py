"""Words of a text column as NumPy arrays, a few megabytes of text at a time.

A word is a run of characters other than space and the ASCII control characters tab to carriage
return. Words and runs of words are compared by 64-bit hashes. The hash of a run of words depends
on the words alone, not on the document or the position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that near values get unrelated results."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown when a text needs more."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __reduce__(self):
        return _Powers, (self.base,)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", self.base), ("down", pow(self.base, -1, 1 << 64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(0x5851F42D4C957F2D)
_WORD_POWERS = _Powers(0x2545F4914F6CDD1D)


def _running(values: np.ndarray, powers: _Powers) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers.upto(len(values))[0], out=out[1:], dtype=np.uint64)
    return out


@dataclass
class Words:
    """The words of some consecutive texts. `first` is the row of the first text."""

    first: int
    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    offsets: np.ndarray  # words before each text, and the number of all words
    lower: bool

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def text_of(self) -> np.ndarray:
        """Number of the text, within these, that holds each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        table = _BYTE_VALUE[_LOWER] if self.lower else _BYTE_VALUE
        sums = _running(table[self.data], _BYTE_POWERS)
        down = _BYTE_POWERS.upto(len(self.data) + 1)[1]
        return mixed((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of the first word, and hash, of every `length` consecutive words of one text."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        sums = _running(self.hashes, _WORD_POWERS)
        left = np.repeat(self.offsets[1:], np.diff(self.offsets))[:n]
        first = np.flatnonzero(np.arange(length, n + length) <= left)
        down = _WORD_POWERS.upto(n + 1)[1]
        return first, mixed((sums[first + length] - sums[first]) * down[first])

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def words_of(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Split texts into words, in blocks of whole texts of about `block_bytes`. Null counts as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes, "right")) - 1)
        yield _split(first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first], lower)
        first = last


def _split(first: int, data: np.ndarray, bounds: np.ndarray, lower: bool) -> Words:
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(first, data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds), lower)


class Tally:
    """Counts of 64-bit keys, added up block by block."""

    def __init__(self, merge_at: int = 1_000_000):
        self.keys, self.counts, self.held, self.merge_at = [], [], 0, merge_at

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.held += len(keys)
        if self.held > self.merge_at:
            keys, counts = self.total()
            self.keys, self.counts, self.held = [keys], [counts], len(keys)
            self.merge_at = max(self.merge_at, 2 * len(keys))

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.keys:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return keys[new], np.add.reduceat(counts[order], new)
