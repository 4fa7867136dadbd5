"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.ranks import numbered
from feedloom.plans.loader import ranked
from feedloom.session import checkpoint_dir

# Random starts of the systematic sample that are tried for each source.
STARTS = 64


def source_targets(sources: DataFrame, weight: Column, most_copies: int = 3) -> DataFrame:
    """``sources`` (with ``source_size``) with ``target``: each source's share of all words.

    Targets follow ``weight`` and add up to the words there are. None exceeds ``most_copies`` times its
    source's size; what is cut off goes to the other sources by weight, again and again until none is
    above. Each time only sums over all sources are needed, so no task has to see every source.
    """
    sources = (sources.withColumn("__weight", weight.cast("double")).withColumn("__limit", most_copies * F.col("source_size"))
               .withColumn("__level", F.col("__limit") / F.col("__weight")))
    level, full = -1.0, -1
    while True:
        above = F.col("__level") > level
        sums = sources.agg(F.sum("source_size").alias("words"), F.sum(F.when(~above, F.col("__limit"))).alias("cut"), F.count_if(~above).alias("full"),
                           F.sum(F.when(above, F.col("__weight"))).alias("open"), F.max("__level").alias("highest")).first()
        if sums["full"] == full:
            break
        full = sums["full"]
        if sums["open"] is None:
            level = sums["highest"] or 0.0
            break
        level = (sums["words"] - (sums["cut"] or 0)) / sums["open"]
    target = F.least(F.col("__limit").cast("double"), F.lit(float(level)) * F.col("__weight"))
    return sources.withColumn("target", target).drop("__weight", "__limit", "__level")


def mix(docs: DataFrame, size: Column, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3,
        seed: int = 7) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each.

    Sources, sorted by code point and null last, weigh ``weights`` in turn. Every document of a source
    expects the same number of copies, target over size; summed up over the source's documents from
    the shortest to the longest from one random start, each whole number crossed gives one copy. A
    document gets its expected number rounded down or up. Neighbours are alike in size, so the words
    taken come close to the target; of several random starts, the one that comes closest is used. Documents without words, and those of a source without
    any, are not taken. Columns of the names above are replaced.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    docs = (docs.drop("size", "source_size", "target", "copies", "source_key")
            .withColumn("size", F.coalesce(size, F.lit(0)).cast("long")).withColumn("source_key", key))
    checkpoint_dir(docs.sparkSession)
    levels = docs.groupBy("source_key", "size").agg(F.count("*").alias("__n")).checkpoint()
    sizes = levels.groupBy("source_key").agg(F.sum(F.col("size") * F.col("__n")).alias("source_size"))
    sizes = ranked(sizes, [F.col("source_key") == "", F.col("source_key")], "__rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("__rank") - 1) % len(weights) + 1).cast("int"))
    expected = F.least(F.try_divide("target", "source_size"), F.lit(float(most_copies)))
    targets = (source_targets(sizes.withColumn("__turn", weight), F.col("__turn"), most_copies)
               .withColumn("__expected", F.coalesce(expected, F.lit(0.0))))
    starts = _nearest_start(levels, targets, seed)
    placed = numbered(docs, ["source_key"], ["size"], "__place", levels.agg(F.sum("__n")).first()[0] or 0)
    copies = F.least(_crossed(F.col("__place"), F.lit(1)), F.ceil("__expected"))
    return (placed.join(starts, "source_key")
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0).cast("long"))
            .drop("source_key", "__place", "__expected", "__start"))


def _crossed(place: Column, n: Column) -> Column:
    """Whole numbers crossed by the running sum of expected copies over ``n`` documents from ``place`` on."""
    return (F.floor((place + n) * F.col("__expected") + F.col("__start"))
            - F.floor(place * F.col("__expected") + F.col("__start")))


def _nearest_start(levels: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with the start, of ``STARTS`` random ones, whose words come nearest to the target.

    One row per source and size is enough to tell, as documents of equal size stand together.
    """
    before = F.coalesce(F.sum("__n").over(Window.partitionBy("source_key").orderBy("size")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = F.explode(F.transform(F.sequence(F.lit(1), F.lit(STARTS)), lambda i: (
        F.pmod(F.xxhash64("source_key", F.lit(seed), i), F.lit(1 << 20)) / (1 << 20))))
    words = F.sum(F.col("size") * _crossed(F.col("__before"), F.col("__n")))
    return (levels.withColumn("__before", before).join(targets, "source_key").withColumn("__start", start)
            .groupBy("source_key", "source_size", "target", "__expected", "__start").agg(words.alias("__words"))
            .groupBy("source_key", "source_size", "target", "__expected")
            .agg(F.min_by("__start", F.struct(F.abs(F.col("__words") - F.col("target")), "__start")).alias("__start")))


def take_copies(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix`` as often as it takes them, without the columns it added."""
    return (mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).where("copies > 0")
            .drop("__copy", "size", "source_size", "target", "copies"))
