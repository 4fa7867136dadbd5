"""Single-table maintenance from the inbox: snapshot replace, delta merges and snapshot diffs.

These apply one table's loadable files in isolation (a loadable file has valid UTF-8 and header,
no cast or key violation and at least one staged record), which is how a data team reruns or
audits one table without replaying the whole inbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from feedloom.functions import types as T
from feedloom.operators import merge as M
from feedloom.plans.loader import LoadRun


def loadable(run: LoadRun, table: str) -> DataFrame:
    """Loadable files of ``table`` with apply order, FULL flag and merge mode."""
    return (run.outcomes.where((F.col("table_name") == table) & F.col("pre_reason").isNull())
            .select("path", F.col("seq").alias(M.SEQ), "is_full", (F.col("on_match") == "update").alias(M.UPDATE),
                    "columns", "db_types"))


def newest_snapshot(run: LoadRun, table: str) -> DataFrame | None:
    """Typed staged rows of the newest loadable FULL file of ``table``, or None."""
    last = (loadable(run, table).where("is_full")
            .orderBy(F.col(M.SEQ).desc()).limit(1)
            .select("path", "columns", F.transform("db_types", T.spark_type_name).alias("types")).collect())
    if not last:
        return None
    head = last[0]
    schema = StructType([StructField(c, _parse_datatype_string(t), True) for c, t in zip(head["columns"],
                                                                                        head["types"])])
    staged = run.inbox.staged.where(F.col("path") == head["path"])
    return M.typed_rows(staged, schema).select(*schema.fieldNames())


def full_replace(run: LoadRun, table: str) -> DataFrame:
    """The table as the newest loadable FULL file would replace it; unchanged without one."""
    snap = newest_snapshot(run, table)
    return snap if snap is not None else run.tables[table]


def merge_deltas(run: LoadRun, table: str, mode: str) -> DataFrame:
    """The given table with its loadable delta files applied in order, all in ``mode``
    ('ignore': insert unknown keys only; 'update': also overwrite matched rows)."""
    base = run.tables[table]
    files = loadable(run, table).where(~F.col("is_full")).select("path", M.SEQ, M.UPDATE)
    rows = M.typed_rows(run.inbox.staged.join(files, "path"), base.schema, extra=[M.SEQ, M.UPDATE])
    return M.apply_deltas(base, rows, run.keys[table], base.columns, mode=mode)


def snapshot_diff(run: LoadRun, table: str) -> DataFrame:
    """Per key present on one side only or differing: 'added', 'removed' or 'changed' and the
    differing columns in table order (nulls equal nulls)."""
    keys = run.keys[table]
    current = run.tables[table]
    snap = newest_snapshot(run, table)
    spark = current.sparkSession
    key_schema = ", ".join(f"{k} {current.schema[k].dataType.simpleString()}" for k in keys)
    if snap is None:
        return spark.createDataFrame([], f"{key_schema}, change string, changed_columns array<string>")
    values = [c for c in current.columns if c not in keys]
    old = current.select(*keys, F.struct(*values).alias("o"), F.lit(True).alias("in_old"))
    new = snap.select(*[F.col(k).cast(current.schema[k].dataType) for k in keys],
                      F.struct(*[(F.col(c) if c in snap.columns else F.lit(None)).cast(current.schema[c].dataType)
                                 .alias(c) for c in values]).alias("n"),
                      F.lit(True).alias("in_new"))
    both = old.join(new, keys, "full")
    diffs = F.array_compact(F.array(*[F.when(~F.col("o." + c).eqNullSafe(F.col("n." + c)), F.lit(c))
                                      for c in values]))
    change = (F.when(F.col("in_old").isNull(), F.lit("added"))
              .when(F.col("in_new").isNull(), F.lit("removed"))
              .when(F.size(diffs) > 0, F.lit("changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*keys, "change",
                    F.when(F.col("change") == "changed", diffs)
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns")))
