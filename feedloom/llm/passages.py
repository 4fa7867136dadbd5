"""Removing passages that occur more than once in a corpus, exactly and to the word.

A passage counts as repeated when at least ``length`` consecutive words also start anywhere else, in
another document or the same one. Comparing every window of the corpus would shuffle one hash per
word. Instead, shorter windows are hashed only at anchor positions whose number modulo ``PERIOD`` lies
in a difference cover: for any two places in two texts, some shift below ``PERIOD`` puts both on a
cover position, so two equal passages always share an anchor. Only windows around shared anchors
are then hashed in full length and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedloom.llm.blocks import (BLOCK, MESSAGE, MESSAGE_ARROW, from_blocks, in_blocks, messages, shared_keys,
                                 unpacked)
from feedloom.llm.words import WordArrays, sliced, windows

# Every difference modulo 21 is the difference of two of these five residues.
PERIOD = 21
COVER = np.array([0, 1, 4, 14, 16])


def _anchors(arrays: WordArrays, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the anchor windows: those at cover positions of their document."""
    start, keys = windows(hashes, arrays.first, length - PERIOD + 1)
    place = start - np.repeat(arrays.first[:-1], arrays.counts())[start]
    on_cover = np.isin(np.arange(PERIOD), COVER)[place % PERIOD]
    return start[on_cover], keys[on_cover]


def _found_twice(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[1:][keys[1:] == keys[:-1]]


def _block(table: pa.Table) -> int:
    return table[BLOCK][0].as_py()


def _send_anchors(table: pa.Table, length: int, n_blocks: int) -> Iterator[dict]:
    keys = [np.unique(_anchors(arrays, arrays.hashes(), length)[1]) for _, arrays in sliced(table["text"])]
    return messages(_block(table), n_blocks, np.unique(np.concatenate(keys)))


def _send_windows(table: pa.Table, shared: np.ndarray, length: int, n_blocks: int) -> Iterator[dict]:
    """The full windows that hold an anchor found elsewhere."""
    parts = [(arrays.first, hashes := arrays.hashes(), *_anchors(arrays, hashes, length))
             for _, arrays in sliced(table["text"])]
    known = np.union1d(shared, _found_twice(np.concatenate([anchors for *_, anchors in parts])))
    found = []
    for first, hashes, place, anchors in parts:
        start, keys = windows(hashes, first, length)
        hit = np.zeros(len(hashes) + 1, np.int64)
        hit[place[np.isin(anchors, known)] + 1] = 1
        hits = np.cumsum(hit)
        near = hits[np.minimum(start + PERIOD, len(hashes))] > hits[start]
        found.append(np.unique(keys[near]))
    return messages(_block(table), n_blocks, np.unique(np.concatenate(found)))


def _cut(table: pa.Table, shared: np.ndarray, length: int) -> pa.Table:
    """Each document without the words that a repeated window covers."""
    parts = [(arrays, *windows(arrays.hashes(), arrays.first, length)) for _, arrays in sliced(table["text"])]
    known = np.union1d(shared, _found_twice(np.concatenate([keys for *_, keys in parts])))
    texts, n_words, n_removed = [], [], []
    for arrays, start, keys in parts:
        begin = start[np.isin(keys, known)]
        step = np.zeros(len(arrays.start) + 1, np.int64)
        step[begin] += 1
        np.subtract.at(step, begin + length, 1)
        covered = np.cumsum(step[:-1]) > 0
        lost = np.add.reduceat(np.append(covered, False), arrays.first[:-1], dtype=np.int64) * (arrays.counts() > 0)
        content = arrays.data.tobytes()
        for d, gone in enumerate(lost.tolist()):
            at, to = int(arrays.offsets[d]), int(arrays.offsets[d + 1])
            if not gone:
                texts.append(content[at:to].decode())
                continue
            a, b = arrays.first[d], arrays.first[d + 1]
            edge = np.flatnonzero(np.diff(covered[a:b], prepend=True, append=True))
            # Kept runs lie between edges; each keeps the white space after it.
            starts = np.append(arrays.start[a:b], to)
            texts.append(b"".join(content[starts[i]:starts[j]] for i, j in zip(edge[::2], edge[1::2])).decode())
        n_words += arrays.counts().tolist()
        n_removed += lost.tolist()
    text = pa.array([None if was is None else now for was, now in zip(table["text"].to_pylist(), texts)], pa.string())
    columns = {name: text if name == "text" else table[name] for name in table.column_names if name != BLOCK}
    return pa.table({**columns, "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """``docs`` with repeated passages of ``length`` or more words cut out of ``text``.

    All other columns stay; ``n_words`` (words before) and ``n_removed`` are added, replacing columns
    of those names. White space after a kept word is kept. A null text stays null with no words, and
    texts of fewer than ``length`` words stay whole. All copies of a passage go, the first included,
    also when whole rows repeat. Windows are judged on the texts as given, not on what is left.
    """
    if length < PERIOD + 2:
        raise ValueError(f"length must be at least {PERIOD + 2} words")
    docs = docs.drop("n_words", "n_removed", BLOCK)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    blocks, n = in_blocks(docs)

    def joined(function):
        """``function(documents of a block, the block's shared keys)``."""
        def apply(left: pa.Table, right: pa.Table):
            return function(left, np.concatenate([np.zeros(0, np.uint64), *unpacked(right["keys"])]))
        return apply

    by_block = blocks.groupBy(BLOCK)
    anchors = shared_keys(from_blocks(blocks, lambda table: _send_anchors(table, length, n)))
    repeated = shared_keys(by_block.cogroup(anchors.groupBy("block")).applyInArrow(
        joined(lambda table, keys: pa.Table.from_pylist(list(_send_windows(table, keys, length, n)), MESSAGE_ARROW)), MESSAGE))
    return by_block.cogroup(repeated.groupBy("block")).applyInArrow(
        joined(lambda table, keys: _cut(table, keys, length)), schema)
