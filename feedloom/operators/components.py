"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import checkpoint_dir


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node next to it."""
    least = F.least("low", "at")
    near = links.groupBy("high").agg(F.min("low").alias("low")).select(F.col("high").alias("at"), least.alias("root"))
    moved = links.join(near, links["high"] == near["at"])
    if larger_only:
        return moved.where(F.col("low") > F.col("at")).select(F.col("low").alias("high"), F.col("root").alias("low"))
    ends = F.explode(F.array("at", "low")).alias("high")
    return moved.select(ends, F.col("root").alias("low")).where("high <> low")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two star operations (Kiveris et al., "Connected Components in MapReduce and Beyond"),
    which takes a logarithmic number of rounds, keeps at most as many links as it was given and never
    gathers a node's neighbours in one place. Each round is checkpointed in the shared folder. Links
    with a null end are left out; a link from a node to itself names a component of one.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    lone = links.where("a = b").select(F.col("a").alias("node"))
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        large = _to_smallest(both, larger_only=True).distinct()
        stars = _to_smallest(large, larger_only=False).distinct().checkpoint()
    found = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = stars.select(F.col("low").alias("node")).union(lone).distinct().join(found.select("node"), "node", "left_anti")
    return found.unionByName(roots.select("node", F.col("node").alias("component")))
