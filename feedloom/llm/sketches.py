"""Document fingerprints that estimate how much of one text another contains.

A fingerprint holds every shingle hash below a fixed share of the hash range. Fingerprints of very
unequal texts therefore stay comparable, and those of parts merge into that of the whole by union.
A few of the smallest hashes are always kept, so that short texts have fingerprints, too.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.words import words

SHINGLE = 5
SHARE = 1 / 8
SMALLEST = 16
LIMIT = int(-(1 << 63) + SHARE * (1 << 64))
# Documents that one task puts in order at a time.
ROWS_PER_BUCKET = 4_000


def with_sketch(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as sorted array ``name`` of longs.

    Texts of fewer than five words are one shingle; those without words, and nulls, have no hashes.
    """
    given = [column for column in docs.columns if column != name]
    docs = docs.withColumn("__words", words(F.col(text)))
    starts = F.sequence(F.lit(1), F.greatest(F.size("__words") - (SHINGLE - 1), F.lit(1)))
    hashes = F.when(F.size("__words") > 0, F.transform(starts, lambda i: F.xxhash64(F.slice("__words", i, SHINGLE))))
    docs = docs.withColumn("__hashes", F.coalesce(hashes, F.array().cast("array<bigint>"))).drop("__words")
    docs = docs.withColumn("__below", F.array_distinct(F.filter("__hashes", lambda h: h < LIMIT)))
    few = F.slice(F.sort_array(F.array_distinct("__hashes")), 1, SMALLEST)
    return docs.withColumn(name, F.when(F.size("__below") >= SMALLEST, F.sort_array("__below")).otherwise(few)).select(*given, name)


def _reach(sketch: Column) -> Column:
    """Up to which hash a fingerprint is complete."""
    return F.when(F.size(sketch) < SMALLEST, F.lit((1 << 63) - 1)).otherwise(F.greatest(F.lit(LIMIT), F.element_at(sketch, -1)))


def likeness(a: str, b: str) -> Column:
    """The share of the smaller text's shingles that the larger has, 0 to 1, from two fingerprint columns.

    Two texts without words are alike (1), one with and one without are not (0). Against a long text, only the
    hashes below the fixed share count. A text of fewer than about 16 shingles may have none there; the result
    is then 0 even if the long text contains it.
    """
    reach = F.least(_reach(F.col(a)), _reach(F.col(b)))
    mine, other = (F.filter(x, lambda h: h <= reach) for x in (a, b))
    part = F.try_divide(F.size(F.array_intersect(a, b)), F.least(F.size(mine), F.size(other)))
    same = F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
    return F.coalesce(same, F.least(part, F.lit(1.0)), F.lit(0.0))


def printed(sketch: str) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(sketch, F.hex), ",")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>``: values of the document with the next smaller ``doc_id``.

    The first document follows the last. Rows without an id come last; rows that share one are sorted by
    text. Ids are cut into ranges at some of their values, each range is sorted by itself, and the first
    rows of a range are also sent to the range before, whose last row they follow.
    """
    ids = docs.agg(F.count("*"), F.max("doc_id")).first()
    n_ranges = math.ceil(ids[0] / ROWS_PER_BUCKET)
    shares = [i / n_ranges for i in range(1, n_ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 4 * n_ranges))).first()[0] if shares else []
    splits = sorted({-float(cut) for cut in cuts or []})
    place = F.coalesce(-F.col("doc_id").cast("double"), F.lit(math.inf))
    ranges = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol="__place", outputCol="__range")
    docs = docs.withColumn("__place", place)
    docs = (ranges.transform(docs) if splits else docs.withColumn("__range", F.lit(0.0)))

    def at(number: Column, after: int, copy: bool) -> Column:
        return F.struct(number.cast("double").alias("range"), F.lit(after).alias("after"), F.lit(copy).alias("copy"))

    # Without any id the first row is any of the smallest text, so every row may be the first.
    first = F.lit(True) if ids[1] is None else F.col("doc_id") == ids[1]
    places = F.array_compact(F.array(
        at(F.col("__range"), 0, False),
        F.when(F.col("__place").isin(splits), at(F.col("__range") - 1, 0, True)) if splits else F.lit(None),
        F.when(first, at(F.lit(len(splits)), 1, True))))
    order = Window.partitionBy("__at.range").orderBy("__at.after", F.desc_nulls_last("doc_id"), "text", "__at.copy")
    following = {f"next_{name}": F.lead(name).over(order) for name in columns}
    return (docs.withColumn("__at", F.explode(places)).withColumns(following).where("NOT __at.copy")
            .drop("__at", "__place", "__range"))
