"""Words of a document: as Spark expressions, and as numpy arrays over whole Arrow text columns.

A word is a run of characters other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return). A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Texts are taken in slices of about this many bytes, which bounds the arrays that a task holds.
SLICE_BYTES = 1 << 19

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def words(text: Column) -> Column:
    """The words of ``text`` as an array, empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def word_count(text: Column) -> Column:
    """The number of words of ``text`` as a long."""
    return F.size(words(text)).cast("long")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def run_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``codes[start:end]``; equal runs have equal hashes anywhere."""
    up, down = _scales(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], dtype=np.uint64, out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start])


class WordArrays:
    """Byte positions of the words of several texts.

    ``data`` holds the texts' UTF-8 bytes; word ``i`` is ``data[start[i]:end[i]]``, and document
    ``d`` has the words ``first[d]`` up to ``first[d + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        solid = ~_IS_SPACE[data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        filled = offsets[:-1] < offsets[1:]
        begins[offsets[:-1][filled]] = solid[offsets[:-1][filled]]
        ends[offsets[1:][filled] - 1] = solid[offsets[1:][filled] - 1]
        self.data, self.offsets = data, offsets
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self) -> np.ndarray:
        return run_hashes(_BYTE_CODES[self.data], self.start, self.end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``size`` words that lies within one document."""
    last = np.repeat(first[1:], np.diff(first)) - size
    start = np.flatnonzero(np.arange(len(hashes)) <= last)
    return start, run_hashes(hashes, start, start + size)


def sliced(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[tuple[int, WordArrays]]:
    """The words of ``texts`` in slices: the number of the slice's first text, and its words.

    ``lower`` turns A-Z into a-z first.
    """
    done = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.fill_null("").cast(pa.large_string())
        if not len(chunk):
            continue
        _, places, content = chunk.buffers()
        places = np.frombuffer(places, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(places, places[at] + SLICE_BYTES, "right")) - 1)
            part = data[places[at]:places[to]]
            if lower:
                part = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint8)
            yield done + at, WordArrays(part, places[at:to + 1] - places[at])
            at = to
        done += len(chunk)
