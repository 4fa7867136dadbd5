"""Packing tokenized documents into as few training sequences of a fixed length as possible.

Where a piece goes depends only on its length, so the packing is planned on the number of pieces of
each length: a table with one row per possible length, whatever the size of the corpus. Pieces of
over a third of a sequence fit at most twice, so they are matched greedily, the longest with the
longest that still fits; shorter ones then go where they leave the smallest gap. The plan is a list
of rules "pieces number a to b of length n go to sequences from s on", which every task applies to
its own rows.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.ranks import numbered
from feedloom.session import checkpoint_dir, small_text_batches

# How this byte-level BPE vocabulary splits a text before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# A worker keeps the ids of up to so many words; a dict of over 174,762 would take twice the room for its table.
REMEMBERED = 174_000
_SPACES = re.compile(r"\s\s")


class _Words(dict):
    """Packed token ids by word, each with the space before it; looked up once, encoded when new."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode, self.marks = encode, lru_cache(1000)(self.packed)

    def packed(self, text: str) -> bytes:
        return array("I", self.encode(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        # Stops and commas after a letter are a token of their own. The word without them isn't kept unless a text has it.
        stem = word.rstrip(".,")
        known = self.get(stem) if stem != word and stem[-1:].isalpha() else None
        ids = self[word] = known + self.marks(word[len(stem):]) if known else self.packed(" " + word)
        return ids


class Encoder:
    """Token ids of texts as little-endian 32-bit integers."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks,
                                           special_tokens={END_OF_TEXT: len(ranks)})
        self._words = _Words(self._encoding.encode_ordinary)

    def encode(self, text: str) -> bytes:
        """The ids of ``text``. A single space always starts a token, so words encode one by one."""
        if _SPACES.search(text) or END_OF_TEXT in text:
            return np.array(self._encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        first, *rest = text.split(" ")
        ids = self._words.packed(first) + b"".join(map(self._words.__getitem__, rest))
        if len(self._words) > REMEMBERED:
            self._words.clear()
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Each document's tokens and a closing 0, cut into pieces only where longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``. Of a cut document all pieces but the first are
    full. A null text is an empty one: a single closing 0. ``vocabulary`` is a tiktoken rank file
    that all executors can read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + bytes(4)
                n = len(ids) // 4
                ends = range((n - 1) % capacity + 1, n + 1, capacity)
                for piece, end in enumerate(ends):
                    start = 0 if not piece else end - capacity
                    out.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], schema=arrow)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    arrow = pa.schema(list(zip(["doc_id", "piece", "start", "length", "ids_crc32"], kinds)))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class _Gaps:
    """Open sequences by the room they have left; runs of sequences with equal room are one entry."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self._sizes: list[int] = []
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def open(self, n: int) -> int:
        self.opened += n
        return self.opened - n

    def put(self, room: int, first: int, n: int) -> None:
        if n and room:
            if room not in self._runs:
                insort(self._sizes, room)
                self._runs[room] = []
            self._runs[room].append((first, n))

    def take(self, length: int) -> tuple[int, int, int] | None:
        """The run with the least room that ``length`` fits into: (room, first sequence, sequences)."""
        at = bisect_left(self._sizes, length)
        if at == len(self._sizes):
            return None
        room = self._sizes[at]
        first, n = self._runs[room].pop()
        if not self._runs[room]:
            del self._runs[room], self._sizes[at]
        return room, first, n


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rules for packing ``counts[length]`` pieces: (length, from number, sequence, offset, pieces in each)."""
    left = {length: n for length, n in counts.items() if n}
    rules, gaps, used = [], _Gaps(capacity), dict.fromkeys(left, 0)

    def place(length: int, n: int, sequence: int, offset: int, each: int = 1) -> None:
        rules.append((length, used[length], sequence, offset, each))
        used[length] += n
        left[length] -= n

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        a = large[-1]
        at = bisect_left(large, capacity - a + 1) - 1
        if at < 0:
            n = left[a]
            first = gaps.open(n)
            place(a, n, first, 0)
            gaps.put(capacity - a, first, n)
        else:
            b = large[at]
            if a == b and left[a] > 1:
                n = left[a] // 2
                first = gaps.open(n)
                place(a, 2 * n, first, 0, 2)
                gaps.put(capacity - 2 * a, first, n)
            elif a == b:
                if at:
                    b = large[at - 1]
                    first = gaps.open(1)
                    place(a, 1, first, 0)
                    place(b, 1, first, a)
                    gaps.put(capacity - a - b, first, 1)
                else:
                    first = gaps.open(1)
                    place(a, 1, first, 0)
                    gaps.put(capacity - a, first, 1)
            else:
                n = min(left[a], left[b])
                first = gaps.open(n)
                place(a, n, first, 0)
                place(b, n, first, a)
                gaps.put(capacity - a - b, first, n)
        large = [length for length in large if left[length]]
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            found = gaps.take(length)
            if not found:
                n = -(-left[length] // (capacity // length))
                found = capacity, gaps.open(n), n
            room, first, n = found
            each = min(room // length, left[length])
            full = min(n, left[length] // each)
            place(length, full * each, first, capacity - room, each)
            gaps.put(room - each * length, first, full)
            gaps.put(room, first + full, n - full)
    return sorted(rules)


def pack(cut: DataFrame, capacity: int = 2048) -> DataFrame:
    """``cut`` (rows with ``length``, 1 to ``capacity``) with ``sequence_id`` and ``offset`` added.

    Sequences are filled from offset 0 without gaps. The rows are checkpointed first, as they are
    counted and then placed. An empty table stays empty.
    """
    checkpoint_dir(cut.sparkSession)
    with small_text_batches(cut.sparkSession):
        cut = cut.drop("sequence_id", "offset").checkpoint()
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    rules = np.array(plan(counts, capacity) or [(0, 0, 0, 0, 1)], np.int64)
    starts = (rules[:, 0] << 48) + rules[:, 1]

    @F.pandas_udf(T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        rule = rules[np.searchsorted(starts, (length.to_numpy() << 48) + number.to_numpy(), "right") - 1]
        past = number.to_numpy() - rule[:, 1]
        return pd.DataFrame({"sequence_id": rule[:, 2] + past // rule[:, 4],
                             "offset": rule[:, 3] + past % rule[:, 4] * rule[:, 0]})

    rows = numbered(cut, ["length"], [], "__number", sum(counts.values()))
    return rows.withColumn("__placed", placed("length", "__number")).select(*cut.columns, "__placed.*")
