"""SimHash fingerprints and the groups of near-duplicate documents they form.

Two fingerprints that differ in at most three bits differ in at most one bit of their upper or of
their lower half. Each half is therefore indexed 32 times, each time with another bit left out:
near fingerprints then share a key, and an equality grouping finds them. Every link found is checked
on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.components import connected_components
from feedloom.session import checkpoint_dir

SEED = 42
# Up to this many fingerprints under one key are compared with each other; beyond it, looking up
# every fingerprint within the distance is less work.
COMPARED = 20_000
# Index rows that one task links at a time.
ROWS_PER_BUCKET = 400_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of ``text`` over the hashes of its word shingles, as a signed integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    ends = ends[shingle - 1:] or ends[-1:]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b - 1], SEED) for a, b in zip(accumulate((len(w) + 1 for w in words), initial=0), ends)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with a long column ``fingerprint``; texts without words, and null texts, have 0.

    A-Z count as a-z. Texts of fewer than ``shingle`` words have one shingle, the whole text.
    """
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return docs.withColumn("fingerprint", of("text"))


def _near_pairs(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of the distinct ``prints`` that differ in at most ``distance`` bits."""
    n = len(prints)
    if n <= COMPARED:
        for step in range(1, n):
            near = np.flatnonzero(np.bitwise_count(prints[step:] ^ prints[:-step]) <= distance)
            yield near, near + step
        return
    order = np.argsort(prints)
    known = prints[order]
    differ = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [1 << b for b in range(64) if differ >> b & 1]
    for flips in range(1, distance + 1):
        for chosen in combinations(bits, flips):
            wanted = known ^ np.uint64(sum(chosen))
            at = np.minimum(np.searchsorted(known, wanted), n - 1)
            near = np.flatnonzero((known[at] == wanted) & (known < wanted))
            yield order[near], order[at[near]]


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that each of ``n`` positions is linked to, directly or over others."""
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low < high
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root != (up := root[root])).any():
                root = up
    return root


def _links(table: pa.Table, distance: int) -> pa.Table:
    """One link from each fingerprint to the first of those that it is connected to under a key."""
    key, prints, node = (table[name].to_numpy() for name in ("key", "fingerprint", "node"))
    order = np.lexsort((node, key))
    key, prints, node = key[order], prints[order].view(np.uint64), node[order]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]])
    size = np.diff(cuts)
    found = []
    # Pairs under small keys are compared all at once; a larger key is taken by itself.
    small = np.repeat(size <= 8, size)
    for step in range(1, 8):
        a = np.flatnonzero((key[step:] == key[:-step]) & small[step:])
        near = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= distance]
        found.append((node[near], node[near + step]))
    for at in np.flatnonzero(size > 8):
        run = slice(cuts[at], cuts[at + 1])
        root = _forest(size[at], _near_pairs(prints[run], distance))
        member = np.flatnonzero(root != np.arange(len(root)))
        found.append((node[run][root[member]], node[run][member]))
    pairs = np.unique(np.stack([np.concatenate(side) for side in zip(*found)]), axis=1)
    return pa.table({"a": pairs[0], "b": pairs[1]})


def near_duplicate_groups(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``prints`` (with ``doc_id`` and ``fingerprint``) with ``component_id`` added.

    Documents are linked when their fingerprints differ in at most ``distance`` bits (3 or fewer);
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself included.
    Equal fingerprints enter the search once, however many documents have them. Documents without
    a ``doc_id`` get the component of their fingerprint's other documents, else null.
    """
    if not 0 <= distance <= 3:
        raise ValueError("two halves with one bit left out find up to 3 differing bits")
    checkpoint_dir(prints.sparkSession)
    prints = prints.drop("component_id")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    n_buckets = 1 + 64 * distinct.count() // ROWS_PER_BUCKET
    halves = [(F.col("fingerprint").bitwiseAND(0xFFFFFFFF), 0), (F.shiftrightunsigned("fingerprint", 32), 32)]
    # The key: the half without one bit, and above it the number of that bit among all 64.
    keys = [half.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << bit))).bitwiseOR(F.lit((above + bit) << 32).cast("long"))
            for half, above in halves for bit in range(32)]
    index = (distinct.where("node IS NOT NULL").select("fingerprint", "node", F.explode(F.array(*keys)).alias("key"))
             .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(n_buckets))))
    links = index.groupBy("bucket").applyInArrow(lambda table: _links(table, distance), "a long, b long").distinct()
    groups = connected_components(links).withColumnRenamed("node", "member")
    named = (distinct.join(groups, distinct["node"] == groups["member"], "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest id stays.

    Rows without a ``doc_id`` stay, and of rows that share an id, all or none do.
    """
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint").checkpoint()
    extra = near_duplicate_groups(prints, distance).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti")
