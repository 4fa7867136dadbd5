"""The loader run: validate every feed file, decide its outcome, and rebuild each target table.

Files apply one at a time in order of modification_time, then path; a failure never stops later
files. A file fails with the first reason that applies: ``invalid_utf8``; its alphabetically
first header defect; ``cast_violation``; ``key_violation``; ``no_records``; and for deltas
``missing_table`` (no such table yet) or ``unknown_column`` (a column the table lacks).
Otherwise it finishes: a FULL file replaces the table's rows and schema; a delta is merged by key
with its inbox's ``on_match`` (``update`` or ``ignore``).

The plan is declarative. Whether a file is loadable depends only on the file itself, except for
the two delta checks, which depend on the table's schema at that point; that is the columns of
the last finished FULL file before it (or of the given table), found with a window over each
table's file sequence. The final table then depends only on the last finished snapshot and the
finished deltas after it, merged in one key-partitioned pass (see ``operators.merge``). The
driver only sees per-file header metadata of finished snapshots, to learn a table's schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from feedloom import session as fl_session
from feedloom import tables as fl_tables
from feedloom.functions import types as T
from feedloom.operators import keys as K
from feedloom.operators import merge as M
from feedloom.sources.inbox import FeedInbox

LEDGER_COLUMNS = ["path", "length", "modification_time", "table_name", "export_mode", "status", "reason",
                  "staged", "inserted", "matched", "processed_at"]


def ranked(df: DataFrame, order: list[Column], name: str, by: list[str] | None = None) -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row in ``order`` (within ``by`` groups).

    A window without a partition would move every row into one task. Instead rows are
    range-sorted across tasks and written once to the checkpoint folder with their sort
    partition and position in it; each partition's row count (one row per sort partition, so at
    most the shuffle partition count, and safe to broadcast) gives its starting offset. Within
    ``by`` groups, a row's rank is its global position minus its group's first position.
    """
    by = by or []
    sorted_rows = fl_session.stash(
        df.orderBy(*[F.col(c) for c in by], *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)),
        f"rank-{name}")
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    pos = sorted_rows.join(F.broadcast(offsets), "_part").withColumn("_global", F.col("_offset") + F.col("_pos") + 1)
    if by:
        first = pos.groupBy(*by).agg(F.min("_global").alias("_first"))
        pos = pos.join(first, by).withColumn("_global", F.col("_global") - F.col("_first") + 1)
    return pos.withColumn(name, F.col("_global").cast("bigint")).drop("_part", "_pos", "_offset", "_global", "_first")


def file_sequence(inventory: DataFrame) -> DataFrame:
    """``seq``: rank of each listed file by modification_time then path (one metadata row per file)."""
    order = [F.col("modification_time").asc(), F.col("path").asc()]
    return ranked(inventory.select("path", "table_name", "modification_time"), order, "seq")


def apply_order(inventory: DataFrame) -> DataFrame:
    """``seq`` over all listed files and ``table_seq`` within the file's table, in the same order."""
    return ranked(file_sequence(inventory), [F.col("seq").asc()], "table_seq", by=["table_name"])


APPLY_ORDER_SQL = """
WITH inv AS (
  SELECT path, regexp_extract(path, '[^/]*$', 0) AS table_name, modification_time FROM feed_files
  WHERE NOT starts_with(regexp_extract(path, '[^/]*$', 0), '.')
    AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '_'))
SELECT path, table_name,
       row_number() OVER (ORDER BY modification_time, path) AS seq,
       row_number() OVER (PARTITION BY table_name ORDER BY modification_time, path) AS table_seq
FROM inv
"""


def _schema_literal(tables: dict[str, DataFrame]) -> Column:
    """Map from table name to its column names, for the given tables."""
    pairs = []
    for name, df in sorted(tables.items()):
        pairs += [F.lit(name), F.array(*[F.lit(c) for c in df.columns])]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,array<string>>")


@dataclass
class LoadRun:
    """One loader run over ``inbox`` starting from ``tables`` (name to DataFrame).

    ``keys`` gives the primary key of each given table; tables a FULL file creates take the key
    its header declares.
    """

    inbox: FeedInbox
    tables: dict[str, DataFrame]
    keys: dict[str, list[str]] = field(default_factory=lambda: dict(fl_tables.CATALOG_KEYS))
    # Reproduce the original loader's partial failures: a FULL file that fails on its keys or
    # for having no records has already replaced its table when it fails.
    legacy: bool = False

    def __post_init__(self):
        # Every check, merge and count below reads the staged records; frame and split them once.
        self.inbox.materialize_staged()

    # ------------------------------------------------------------------------------------------
    # Per-file checks
    # ------------------------------------------------------------------------------------------
    @cached_property
    def key_checks(self) -> DataFrame:
        """Per file with staged records: their number, and whether a key is null or repeated."""
        by_key = self.inbox.staged.groupBy("path", "key_canon").agg(F.count("*").alias("n"), F.max("no_key").alias("no_key"))
        return fl_session.stash(by_key.groupBy("path").agg(
            F.sum("n").alias("staged"), F.max(F.col("no_key") | (F.col("n") > 1)).alias("key_bad")), "key_checks")

    @cached_property
    def cast_failures(self) -> DataFrame:
        """Files with at least one value that does not fit its type (a short list, written once)."""
        return fl_session.stash(self.inbox.typed_cast().select("path").distinct(), "cast_failures")

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per listed file: order, header facts, status, reason and segment."""
        ib = self.inbox
        order = file_sequence(ib.inventory())
        hdr = ib.checked_headers.select("path", "export_mode", "errors", "columns", "db_types", "primary_keys",
                                        "on_match")
        files = (ib.inventory()
                 .join(order.select("path", "seq"), "path")
                 .join(ib.utf8_check(), "path", "left")
                 .join(hdr, "path", "left")
                 .join(self.cast_failures.withColumn("cast_bad", F.lit(True)), "path", "left")
                 .join(self.key_checks, "path", "left"))
        pre = (F.when(~F.col("valid_utf8"), F.lit("invalid_utf8"))
               .when(F.col("errors").isNull(), F.lit("no_inbox"))
               .when(F.size("errors") > 0, F.get(F.col("errors"), 0))
               .when(F.col("cast_bad"), F.lit("cast_violation"))
               .when(F.col("key_bad"), F.lit("key_violation"))
               .when(F.coalesce(F.col("staged"), F.lit(0)) == 0, F.lit("no_records")))
        files = (files.withColumn("pre_reason", pre)
                 .withColumn("is_full", F.coalesce(F.col("export_mode") == "FULL", F.lit(False)))
                 .withColumn("full_ok", F.col("is_full") & (
                     F.col("pre_reason").isNull()
                     | (F.lit(self.legacy) & F.col("pre_reason").isin("key_violation", "no_records")))))
        by_table = Window.partitionBy("table_name").orderBy("seq")
        before = by_table.rowsBetween(Window.unboundedPreceding, -1)
        upto = by_table.rowsBetween(Window.unboundedPreceding, 0)
        prev_cols = F.last(F.when(F.col("full_ok"), F.col("columns")), ignorenulls=True).over(before)
        given = _schema_literal(self.tables)
        table_cols = F.coalesce(prev_cols, F.element_at(given, F.col("table_name")))
        exists = table_cols.isNotNull()
        unknown = F.exists("columns", lambda c: ~F.array_contains(table_cols, c))
        reason = F.coalesce(
            F.col("pre_reason"),
            F.when(~F.col("is_full") & ~exists, F.lit("missing_table")),
            F.when(~F.col("is_full") & unknown, F.lit("unknown_column")))
        segment = F.coalesce(F.last(F.when(F.col("full_ok"), F.col("seq")), ignorenulls=True).over(upto), F.lit(0))
        # One small row per file, used by every table and ledger step: computed once.
        return fl_session.stash(
            files.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "finished").otherwise("failed"))
            .withColumn("segment", segment.cast("bigint"))
            .withColumn("staged", F.coalesce(F.col("staged"), F.lit(0)).cast("bigint")), "outcomes")

    @cached_property
    def finished(self) -> DataFrame:
        """Finished files with what merging needs: seq, segment, FULL flag and merge mode."""
        return (self.outcomes.where((F.col("status") == "finished") | F.col("full_ok"))
                .select("path", "table_name", "seq", "segment", "is_full",
                        (F.col("on_match") == "update").alias(M.UPDATE)))

    # ------------------------------------------------------------------------------------------
    # Tables
    # ------------------------------------------------------------------------------------------
    @cached_property
    def snapshots(self) -> dict[str, dict]:
        """Header of the last finished FULL file per table (small metadata, read on the driver)."""
        last = (self.outcomes.where("full_ok")
                .groupBy("table_name")
                .agg(F.max_by(F.struct("seq", "columns", "db_types", "primary_keys"), "seq").alias("h")))
        rows = last.select("table_name", F.col("h.seq").alias("seq"), F.col("h.columns").alias("columns"),
                           F.transform("h.db_types", T.spark_type_name).alias("types"), F.col("h.db_types").alias("declared"),
                           F.col("h.primary_keys").alias("keys")).collect()
        return {r["table_name"]: r.asDict() for r in rows}

    def table_names(self) -> list[str]:
        return sorted(set(self.tables) | set(self.snapshots))

    def schema_of(self, name: str) -> StructType:
        snap = self.snapshots.get(name)
        if snap is None:
            return self.tables[name].schema
        return StructType([StructField(c, _parse_datatype_string(t), True)
                           for c, t in zip(snap["columns"], snap["types"])])

    def keys_of(self, name: str) -> list[str]:
        snap = self.snapshots.get(name)
        return list(snap["keys"]) if snap else list(self.keys[name])

    def _file_rows(self, name: str, files: DataFrame) -> DataFrame:
        schema = self.schema_of(name)
        staged = self.inbox.staged_for(name).join(files, "path")
        return M.typed_rows(staged, schema, extra=["path", M.SEQ, M.UPDATE, "segment", "is_full"])

    def base_and_deltas(self, name: str) -> tuple[DataFrame, DataFrame]:
        """What table ``name`` is made of: its last snapshot or the given table, and the typed rows of later deltas."""
        schema = self.schema_of(name)
        files = self.finished.where(F.col("table_name") == name).withColumnRenamed("seq", M.SEQ)
        snap = self.snapshots.get(name)
        if snap is None:
            base = self.tables[name]
            deltas = files.where(~F.col("is_full"))
        else:
            base = self._file_rows(name, files.where(F.col(M.SEQ) == snap["seq"]))
            deltas = files.where(F.col(M.SEQ) > snap["seq"])
        return base.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), self._file_rows(name, deltas)

    def table_after(self, name: str) -> DataFrame:
        """Table ``name`` after the run: last snapshot (or the given table) plus later deltas."""
        base, deltas = self.base_and_deltas(name)
        return M.apply_deltas(base, deltas, self.keys_of(name), base.columns)

    # ------------------------------------------------------------------------------------------
    # Ledger
    # ------------------------------------------------------------------------------------------
    def _match_counts(self) -> DataFrame:
        """Per finished file: staged rows whose key was absent (inserted) or present (matched).

        Keys are compared as texts of their typed values, named by key column, so a table's key may
        change its name, type or column order from one snapshot to the next.
        """
        named = F.array_sort(F.zip_with("primary_keys", "key_canon", lambda name, value: F.struct(name.alias("name"), value.alias("value"))))
        rows = (self.inbox.staged.join(self.finished.drop("table_name").withColumnRenamed("seq", M.SEQ), "path")
                .select("path", "table_name", M.SEQ, F.col("segment").alias("_segment"), named.alias("key")))
        for name, table in sorted(self.tables.items()):
            given = F.array(*[F.struct(F.lit(key).alias("name"), K.column_text(table, key).alias("value"))
                              for key in sorted(self.keys[name])])
            rows = rows.unionByName(table.select(
                F.lit(None).cast("string").alias("path"), F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias(M.SEQ),
                F.lit(0).cast("bigint").alias("_segment"), given.alias("key")).distinct())
        flagged = M.key_presence(rows, ["table_name", "key"]).where(F.col("path").isNotNull())
        return flagged.groupBy("path").agg(F.count_if(~F.col("matched")).alias("inserted"), F.count_if("matched").alias("matched"))

    def ledger(self) -> DataFrame:
        """One ledger row per listed file, in apply order."""
        counts = self._match_counts()
        o = self.outcomes.join(counts, "path", "left")
        finished = F.col("status") == "finished"
        return (o.select(
            "path", "length", "modification_time", "table_name", "export_mode", "status", "reason",
            "staged",
            F.when(finished & F.col("is_full"), F.col("staged"))
             .when(finished, F.coalesce("inserted", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("inserted"),
            F.when(finished & ~F.col("is_full"), F.coalesce("matched", F.lit(0)))
             .otherwise(F.lit(0)).cast("bigint").alias("matched"),
            F.current_timestamp().alias("processed_at"), "seq")
            .orderBy("seq").drop("seq"))


def restart_listing(files: DataFrame, history: DataFrame) -> DataFrame:
    """Listed files not yet recorded in the ledger by path, length and modification_time."""
    seen = history.select("path", "length", "modification_time").distinct()
    return files.join(seen, ["path", "length", "modification_time"], "left_anti")


def as_of_listing(files: DataFrame, as_of) -> DataFrame:
    """Files stamped at or before ``as_of``, 'YYYY-MM-DD HH:MM:SS' in UTC whatever the session's time zone."""
    return files.where(F.col("modification_time") <= T.utc_timestamp(F.lit(as_of)))
