"""Words of many texts at once, as NumPy arrays over an Arrow string column.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D).  Words
and word sequences are identified by 64-bit Rabin-Karp hashes: polynomials over
the integers modulo 2**64, read off prefix sums, then mixed.  Hashes depend on
the bytes alone, so they agree between machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, 1 << 20)
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, x, np.uint64)]))
                for x in (self.base, self.inverse)
            )
        return self.up[: n + 1], self.down[: n + 1]


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


class Words(NamedTuple):
    """Words of a column: byte positions in ``data``, hashes, and for text ``i``
    its words ``first[i]:first[i + 1]`` and bytes ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 positions between them; a
    null counts as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes, or of one longer text."""
    _, at = raw_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(at, at[low] + size, "right")) - 1)
        yield low, min(high, len(texts))
        low = high


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes ``data[start:end]`` for each pair of positions."""
    up, down = _byte_powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def words_of(texts: pa.Array) -> Words:
    data, offsets = raw_bytes(texts)
    solid = ~_SPACE[data]
    full = offsets[:-1] < offsets[1:]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    at = offsets[:-1][full]
    begins[at] = solid[at]
    at = offsets[1:][full] - 1
    ends[at] = solid[at]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), span_hashes(data, start, end))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``n`` consecutive words of one text."""
    count = len(words.hash)
    if count < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = _word_powers.upto(count)
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum(words.hash * up[:-1], out=sums[1:])
    last = np.repeat(words.first[1:], np.diff(words.first))[: count - n + 1]
    at = np.flatnonzero(np.arange(n, count + 1) <= last)
    return at, mix((sums[at + n] - sums[at]) * down[at])


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each run of ``n`` words; a text of fewer words, but one
    at least, has a single shingle of all its words."""
    at, hashes = ngrams(words, n)
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    if len(short) == 0:
        return words.text[at], hashes
    up, down = _word_powers.upto(len(words.hash))
    sums = np.zeros(len(words.hash) + 1, np.uint64)
    np.cumsum(words.hash * up[:-1], out=sums[1:])
    low, high = words.first[short], words.first[short + 1]
    whole = mix((sums[high] - sums[low]) * down[low] + sizes[short].astype(np.uint64))
    text = np.concatenate([words.text[at], short])
    order = np.argsort(text, kind="stable")
    return text[order], np.concatenate([hashes, whole])[order]
