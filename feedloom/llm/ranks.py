"""Numbering the rows of each group in an order, however large one group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts to number them.
ROWS_PER_PART = 100_000


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str, count: int,
             rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``rows`` with a long column ``name``: the row's place (from 0) in its group, sorted by ``order``.

    Rows that ``order`` leaves tied follow each other by a hash of all their values, so reruns agree
    up to the exchange of equal rows. Groups, and rows tied in ``order``, are split into parts of
    about ``rows_per_part`` rows out of ``count``; sizes of parts are summed up first and a part only
    numbers its own rows. The columns of ``group`` and ``order`` must hold no nulls.
    """
    tie, part, before, level = "__tie", "__part", "__before", [*group, *order]
    rows = (rows.withColumn(tie, F.xxhash64(*rows.columns))
            .withColumn(part, F.pmod(tie, F.lit(1 + count // rows_per_part))))
    parts = rows.groupBy(*level, part).agg(F.count("*").alias("__n"))
    levels = parts.groupBy(*level).agg(F.sum("__n").alias("__n"))
    earlier = F.coalesce(F.sum("__n").over(Window.partitionBy(*group).orderBy(*(order or ["__n"]))
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_level = F.coalesce(F.sum("__n").over(Window.partitionBy(*level).orderBy(part)
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (parts.withColumn("__in", in_level).drop("__n")
              .join(levels.withColumn("__earlier", earlier).drop("__n"), level)
              .select(*level, part, (F.col("__in") + F.col("__earlier")).alias(before)))
    place = F.row_number().over(Window.partitionBy(*level, part).orderBy(tie))
    return (rows.join(starts, [*level, part]).withColumn(name, F.col(before) + place - 1)
            .drop(tie, part, before))
