"""The prefix trie of a table of conversations: which beginnings they share, and what sharing saves.

Conversations are cut into blocks of four turns. Those with equal blocks so far are grouped by the digests
of their next block first. Only where conversations that agreed up to a block go on differently is the
block taken apart and grouped turn by turn; elsewhere its turns have the same conversations and need one
row. Sums over subtrees follow from sums over each node's conversations, so no step walks the trie level
by level, and the work grows with the number of turns however deep or lopsided the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.plans.loader import ranked
from feedloom.session import checkpoint_dir

BLOCK_TURNS = 4
# A long conversation is split into parts of so many blocks, whose digests are combined in separate tasks.
PART_BLOCKS = 10_000
NOTHING_SHA256 = hashlib.sha256().hexdigest()


def _digest(*parts: str | Column) -> list[Column]:
    """128 bits over ``parts`` as two longs: the hash of the parts in this order and in reverse."""
    return [F.xxhash64(F.lit(0), *parts), F.xxhash64(F.lit(1), *reversed(parts))]


def _both(name: str) -> list[str]:
    return [name + "1", name + "2"]


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per four turns: their digests and sizes, and a digest and the size of all turns before them."""
    text = [F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")]
    one, two = _digest(*text)
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", one.alias("turn1"), two.alias("turn2"), F.octet_length(text[1]).cast("long").alias("size"))
    order = [F.col("turn").asc_nulls_first(), F.col("turn1").asc(), F.col("turn2").asc()]
    placed = ranked(turns, order, "place", by=["conv_id"]).withColumn("block", F.floor((F.col("place") - 1) / BLOCK_TURNS))
    held = F.array_sort(F.collect_list(F.struct("place", "turn1", "turn2", "size")))
    blocks = placed.groupBy("conv_id", "block").agg(held.alias("held"))
    content = F.transform("held", lambda turn: F.struct(turn["turn1"], turn["turn2"]))
    one, two = _digest("block", content)
    blocks = blocks.select(
        "conv_id", "block", F.floor(F.col("block") / PART_BLOCKS).alias("part"), content.alias("content"),
        F.transform("held", lambda turn: turn["size"]).alias("sizes"), one.alias("own1"), two.alias("own2"),
        F.aggregate("held", F.lit(0).cast("long"), lambda total, turn: total + turn["size"]).alias("bytes"))

    def so_far(window) -> list[Column]:
        before = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.bit_xor("own1").over(before), F.lit(0)).alias("before1"),
                F.coalesce(F.bit_xor("own2").over(before), F.lit(0)).alias("before2"),
                F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before")]

    parts = blocks.groupBy("conv_id", "part").agg(*[F.bit_xor(c).alias(c) for c in _both("own")], F.sum("bytes").alias("bytes"))
    earlier = parts.select("conv_id", "part", F.struct(*so_far(Window.partitionBy("conv_id").orderBy("part"))).alias("earlier"))
    in_part = blocks.select("*", *so_far(Window.partitionBy("conv_id", "part").orderBy("block")))
    joined = in_part.join(earlier.where("part > 0"), ["conv_id", "part"], "left")
    return joined.select(
        "conv_id", "block", "content", "sizes", "own1", "own2", "bytes",
        *[F.col(c).bitwiseXOR(F.coalesce("earlier." + c, F.lit(0))).alias(c) for c in _both("before")],
        (F.col("bytes_before") + F.coalesce("earlier.bytes_before", F.lit(0))).alias("bytes_before"))


def _id_list_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each group's conversation ids, in ascending order and joined by commas.

    ``members`` has ``end1, end2, conv_id``. Ids are sorted over all tasks and joined to texts there; only these texts,
    one for thousands of ids, are then hashed one after the other, which this digest does not allow to split.
    """
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[name].to_pylist() for name in ("end1", "end2", "conv_id")))
            found = [(*end, own[0][2], ",".join(str(row[2]) for row in own))
                     for end, own in ((end, list(own)) for end, own in groupby(rows, lambda row: row[:2]))]
            yield pa.RecordBatch.from_pylist([dict(zip(("end1", "end2", "first", "ids"), row)) for row in found], text_schema)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for one, two, ids in zip(*(batch[name].to_pylist() for name in ("end1", "end2", "ids"))):
                if end == (one, two):
                    digest.update(b"," + ids.encode())
                    continue
                if end:
                    done.append((*end, digest.hexdigest()))
                end, digest = (one, two), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(hash_schema.names, row)) for row in done], hash_schema)
        if end:
            yield pa.RecordBatch.from_pylist([dict(zip(hash_schema.names, (*end, digest.hexdigest())))], hash_schema)

    ends = [("end1", pa.int64()), ("end2", pa.int64())]
    text_schema = pa.schema([*ends, ("first", pa.int64()), ("ids", pa.string())])
    hash_schema = pa.schema([*ends, ("ends_sha256", pa.string())])
    listed = members.orderBy("end1", "end2", "conv_id").mapInArrow(texts, "end1 long, end2 long, first long, ids string")
    return (listed.repartition("end1", "end2").sortWithinPartitions("end1", "end2", "first")
            .mapInArrow(hashed, "end1 long, end2 long, ends_sha256 string"))


def _steps(paths: DataFrame) -> DataFrame:
    """Each path's runs of nodes: a whole block where all that came so far go on alike, else single turns.

    A run has the digests of the turns up to its end and up to its beginning, its first depth, the size of each
    of its turns and of all turns before it.
    """
    at = [*_both("before"), "block"]
    forks = (paths.groupBy(*at).agg(*[(F.min(c) != F.max(c)).alias(c) for c in _both("own")])
             .where("own1 OR own2").select(*at, F.lit(True).alias("fork")))

    def upto(n: Column) -> list[Column]:
        """Digest of everything up to turn ``n`` of the block; up to 0 it is what came before the block."""
        own = _digest("block", F.slice("content", F.lit(1), n))
        return [F.when(n == 0, F.col(b)).otherwise(F.col(b).bitwiseXOR(o)) for b, o in zip(_both("before"), own)]

    def run(first: Column, last: Column) -> Column:
        names = [*_both("end"), *_both("from"), "depth", "sizes", "bytes_before"]
        earlier = F.aggregate(F.slice("sizes", F.lit(1), first - 1), F.lit(0).cast("long"), lambda total, size: total + size)
        values = [*upto(last), *upto(first - 1), F.col("block") * BLOCK_TURNS + first,
                  F.slice("sizes", first, last - first + 1), F.col("bytes_before") + earlier]
        return F.struct(*[value.alias(name) for name, value in zip(names, values)])

    length = F.size("content")
    runs = F.when(F.col("fork"), F.transform(F.sequence(F.lit(1), length), lambda n: run(n, n))).otherwise(F.array(run(F.lit(1), length)))
    return (paths.join(forks, at, "left")
            .select("conv_id", "n_alike", "total_bytes", F.explode(runs).alias("run")).select("conv_id", "n_alike", "total_bytes", "run.*"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first; turns that share a number follow each other by a hash of role and text, so
    reruns agree. A null role or text counts as empty, repeated rows as further turns, and turns without a
    ``conv_id`` are left out. ``conversations`` may list ids (``conv_id``) of conversations that have no turns.

    A node is a distinct sequence of the first ``depth`` turns; its members are the conversations that start with it.
    The root has depth 0. Returns ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, the parent's
    ``conv_id`` (null for the root); ``n_convs`` members; ``n_children``; ``n_leaves``, the childless nodes of the
    subtree, which the node belongs to; ``saved_tokens``, the UTF-8 bytes of texts in the subtree that storing every node once
    saves; and ``ends_sha256``, the SHA-256 of the ids of members without further turns, ascending and joined by
    commas. Without any conversation the result is empty.
    """
    checkpoint_dir(turns.sparkSession)
    blocks = _blocks(turns).checkpoint()
    whole = blocks.groupBy("conv_id").agg(*[F.bit_xor("own" + i).alias("end" + i) for i in "12"], F.sum("bytes").alias("total_bytes"))
    if conversations is not None:
        turnless = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(whole, "conv_id", "left_anti")
        whole = whole.unionByName(turnless.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in (*_both("end"), "total_bytes")]))
    whole = whole.checkpoint()
    # Conversations that are alike from beginning to end go through the trie once.
    alike = whole.groupBy(*_both("end"), "total_bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_alike"))
    paths = blocks.join(alike.select("conv_id", "n_alike", "total_bytes"), "conv_id")
    root = alike.select("conv_id", "n_alike", "total_bytes", *[F.lit(0).cast("long").alias(c) for c in _both("end")],
                        *[F.lit(None).cast("long").alias(c) for c in _both("from")], F.lit(0).cast("long").alias("depth"),
                        F.array(F.lit(0).cast("long")).alias("sizes"), F.lit(0).cast("long").alias("bytes_before"))
    steps = _steps(paths).unionByName(root).checkpoint()

    node = [*_both("end"), *_both("from"), "depth", "sizes", "bytes_before"]
    nodes = steps.groupBy(*node).agg(F.min("conv_id").alias("conv_id"), F.sum("n_alike").alias("n_convs"),
                                     F.sum(F.col("n_alike") * F.col("total_bytes")).alias("member_bytes"))
    children = (nodes.where("depth > 0").groupBy(*[F.col("from" + i).alias("end" + i) for i in "12"]).agg(F.count("*").alias("n_after")))
    nodes = nodes.join(children, _both("end"), "left").fillna(0, "n_after").checkpoint()
    # Each node is credited to its smallest member, which thereby owns the lower end of its path.
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    owned = nodes.groupBy("conv_id").agg(F.sum(sizes).alias("owned_bytes"), F.count_if(F.col("n_after") == 0).alias("leaves"),
                                         F.min("bytes_before").alias("not_owned_bytes"))
    below = (steps.select("conv_id", *_both("end")).join(owned, "conv_id").groupBy(*_both("end"))
             .agg(F.sum("owned_bytes").alias("owned_bytes"), F.sum("leaves").alias("n_leaves")))
    above = nodes.select(*[F.col("end" + i).alias("from" + i) for i in "12"], F.col("conv_id").alias("above"))
    ends = _id_list_digests(whole.select(*_both("end"), "conv_id"))
    full = (nodes.join(below, _both("end")).join(owned.select("conv_id", "not_owned_bytes"), "conv_id")
            .join(above, _both("from"), "left").join(ends, _both("end"), "left"))

    # Within a run all turns have the same members, so only its first and last node are special.
    rows = full.select("*", F.posexplode("sizes").alias("i", "size"))
    last = F.col("i") == F.size("sizes") - 1
    before = F.col("bytes_before") + F.aggregate(F.slice("sizes", F.lit(1), F.col("i")), F.lit(0).cast("long"), lambda total, size: total + size)
    told = F.col("member_bytes") - F.col("n_convs") * before
    kept = F.col("owned_bytes") + F.col("not_owned_bytes") - before
    return rows.select(
        "conv_id", (F.col("depth") + F.col("i")).alias("depth"),
        F.when(F.col("i") > 0, F.col("conv_id")).otherwise(F.col("above")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("n_after")).otherwise(F.lit(1)).cast("long").alias("n_children"), "n_leaves",
        (told - kept).alias("saved_tokens"),
        F.when(last, F.coalesce("ends_sha256", F.lit(NOTHING_SHA256))).otherwise(F.lit(NOTHING_SHA256)).alias("ends_sha256"))
