"""Keyed table maintenance: typing staged feed rows, snapshots, insert-only and upsert merges.

A table is changed by an ordered sequence of files. A FULL file replaces it; any other file is a
delta merged by key, either inserting unknown keys only (``ignore``) or also overwriting the
columns it lists on matched rows (``update``, where a null overwrites too and an omitted column
keeps its value). Deltas never delete.

Instead of applying files one by one, all delta rows of a key are first reduced to one row that holds
their outcome. These changes are written once, so their size is known: a small set is broadcast and
the table stays where it is, a large one is joined by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom import session as fl_session
from feedloom.functions import types as T

SEQ, UPDATE = "_seq", "_update"


def has(col: str) -> str:
    """Name of the flag telling whether a delta row lists column ``col``."""
    return "_has_" + col


def typed_rows(staged: DataFrame, schema: StructType, extra: list[str | Column] = ()) -> DataFrame:
    """Staged feed records typed into ``schema`` by column name.

    ``staged`` has ``columns`` (the file's header) and ``vals`` (null-tokenised texts). A column
    the file does not list is null and its ``_has_<col>`` flag is false.
    """
    cols = []
    for field in schema.fields:
        pos = F.array_position(F.col("columns"), field.name)
        text = F.get(F.col("vals"), (pos - 1).cast("int"))
        cols.append(T.typed_value(text, field.dataType.simpleString()).alias(field.name))
        cols.append((pos > 0).alias(has(field.name)))
    return staged.select(*extra, *cols)


def apply_deltas(base: DataFrame, deltas: DataFrame, keys: list[str], columns: list[str],
                 mode: str | None = None) -> DataFrame:
    """Merge ordered deltas into ``base`` by ``keys``; the result keeps ``base``'s row multiplicity.

    ``deltas`` holds ``columns``, ``_has_<col>`` flags, ``_seq`` (apply order, > 0) and
    ``_update`` (true: upsert, false: insert only), unless ``mode`` ('update' or 'ignore') forces
    one behaviour for all. Each base row takes, per column, the value of the last updating delta
    row listing it, else keeps its own. A key absent from ``base`` adds one row: its first delta
    row (omitted columns null), then overwritten by later updating rows.
    """
    values = [c for c in columns if c not in keys]
    if mode is not None:
        deltas = deltas.withColumn(UPDATE, F.lit(mode == "update"))
    changes = fl_session.stash(changes_by_key(deltas, keys, columns), "changes")
    changed_keys = ["_key_" + k for k in keys]
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col("_key_" + k))

    kept = base.select(*columns)
    if mode != "ignore":
        updates = changes.select(*changed_keys, *["_set_" + c for c in values], *["_last_" + c for c in values])
        kept = kept.join(updates, same_key, "left").select(
            *[F.when(F.col("_set_" + c), F.col("_last_" + c)).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
              for c in columns])
    known = base.select(*keys).join(changes.select(*changed_keys), same_key, "left_semi").distinct()
    added = changes.join(known, same_key, "left_anti").select(
        *[F.when(F.col("_set_" + c), F.col("_last_" + c)).otherwise(F.col("_first_" + c)).alias(c) if c in values
          else F.col("_key_" + c).alias(c) for c in columns])
    return kept.unionByName(added)


def changes_by_key(deltas: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key: each column's first value, and its last one from an updating row that lists it."""
    found, values = [], [c for c in columns if c not in keys]
    for c in values:
        sets = F.col(UPDATE) & F.col(has(c))
        found += [F.min_by(c, SEQ).alias("_first_" + c),
                  F.max_by(F.col(c), F.when(sets, F.col(SEQ))).alias("_last_" + c),
                  F.max(sets).alias("_set_" + c)]
    by_key = deltas.groupBy(*[F.col(k).alias("_key_" + k) for k in keys])
    return by_key.agg(*found) if found else by_key.agg(F.count("*").alias("_rows"))


def key_presence(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For keyed rows with ``_seq`` and ``_segment``: whether each row's key was already present.

    Within a segment (rows since the last snapshot, the snapshot included), a key is present for
    a row when a row with a smaller ``_seq`` carries it. Returns the rows with ``matched``.
    """
    # Sorting compares hashes first, which is much faster than comparing texts.
    w = Window.partitionBy("_hash", "_segment", *keys)
    return rows.withColumn("_hash", F.xxhash64("_segment", *keys)).withColumn("matched", F.col(SEQ) > F.min(SEQ).over(w)).drop("_hash")
