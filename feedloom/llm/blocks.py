"""Comparing hashes across a corpus, one message per pair of document block and hash range.

Documents are dealt into blocks of a few megabytes. A block sends each of its distinct hashes once,
packed by hash range, so a hash that fills a third of the corpus reaches its range at most once per
block, and the answer goes back to the blocks that asked. Nothing is gathered by hash value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "__block"
BLOCK_BYTES = 8 << 20
MESSAGE = "bucket int, block int, keys binary, counts binary"


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a block number that depends on the row's content only, and the number of blocks."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + total // block_bytes
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")), n


def messages(block: int, n_buckets: int, keys: np.ndarray, counts: np.ndarray | None = None) -> Iterator[dict]:
    """Sorted distinct ``keys`` (and a 32-bit count of each) packed by hash range."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for at, to in zip([0, *cuts], [*cuts, len(keys)]):
        if to > at:
            yield {"bucket": int(bucket[at]), "block": block, "keys": keys[at:to].tobytes(),
                   "counts": None if counts is None else counts[at:to].astype(np.uint32).tobytes()}


MESSAGE_ARROW = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def from_blocks(blocks: DataFrame, send: Callable[[pa.Table], Iterator[dict]]) -> DataFrame:
    """The messages that ``send`` makes of each block's documents."""
    return blocks.groupBy(BLOCK).applyInArrow(
        lambda table: pa.Table.from_pylist(list(send(table)), MESSAGE_ARROW), MESSAGE)


def unpacked(column: pa.ChunkedArray, dtype: type = np.uint64) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype) for x in column.to_pylist()]


def _shared(table: pa.Table) -> pa.Table:
    asked = unpacked(table["keys"])
    every = np.sort(np.concatenate(asked))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    rows = []
    for bucket, block, keys in zip(table["bucket"].to_pylist(), table["block"].to_pylist(), asked):
        found = keys[np.isin(keys, shared, assume_unique=True)]
        if len(found):
            rows.append({"bucket": bucket, "block": block, "keys": found.tobytes(), "counts": None})
    return pa.Table.from_pylist(rows, MESSAGE_ARROW)


def shared_keys(sent: DataFrame) -> DataFrame:
    """For each block, those of its keys that another block has too."""
    return sent.groupBy("bucket").applyInArrow(_shared, MESSAGE)
