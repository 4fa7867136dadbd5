"""The feed inbox as DataFrames: listing, reading rules, UTF-8 check, headers and framed records.

An inbox holds self-describing delimited files. Each file's first four records are a header:
column names, primary key, declared types and export mode. Input is a DataFrame with the columns
of Spark's ``binaryFile`` source (``path``, ``modification_time``, ``length``, ``content``): either a
stored listing table or ``list_directory`` over a real folder. Reading rules (delimiters, comment
character, null tokens, inline comments, merge mode) come per inbox prefix from a settings table.

Everything is a lazy DataFrame. Only header metadata is ever small enough to look at on the
driver; records are framed and split on the executors, one file per task (a file is one row).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import session as fl_session
from feedloom.functions import types as T
from feedloom.functions.text import BLANK_TEXT, split_pattern_col
from feedloom.operators import keys as K

FILE_COLUMNS = ["path", "modification_time", "length", "content"]
DIALECT_COLUMNS = ["inbox", "field_delimiter", "record_delimiter", "comment_char", "null_tokens",
                   "inline_comments", "on_match"]

LABELS = {2: "primaryKey", 3: "dbTypes", 4: "exportMode"}


def list_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under ``folder`` with Spark's binary file source, as an inbox listing."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))


def _strip_leading_lf(piece):
    return F.when(piece.startswith("\n"), F.substr(piece, F.lit(2))).otherwise(piece)


def _normalise_newlines(text):
    return F.regexp_replace(text, "\r\n?", "\n")


def computed_once(df: DataFrame, name: str, value) -> DataFrame:
    """``df`` with the column ``name``, computed once a row however often later steps use it.

    The optimizer would otherwise copy the expression into a lambda function and repeat it for each element there. It doesn't
    look into generators.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def framed_text(piece):
    """A record's text: the piece between two record delimiters with plain line feeds and without a leading one."""
    return _strip_leading_lf(_normalise_newlines(piece))


INVENTORY_SQL = """
SELECT path, regexp_extract(path, '[^/]*$', 0) AS table_name, length, modification_time
FROM feed_files
WHERE NOT starts_with(regexp_extract(path, '[^/]*$', 0), '.')
  AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '_')
"""

DIALECT_RESOLUTION_SQL = """
WITH inv AS (
  SELECT path FROM feed_files
  WHERE NOT starts_with(regexp_extract(path, '[^/]*$', 0), '.')
    AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '_'))
SELECT i.path, s.inbox, s.field_delimiter, s.record_delimiter, s.comment_char, s.null_tokens,
       s.inline_comments, s.on_match
FROM inv i JOIN inbox_settings s ON starts_with(i.path, s.inbox)
QUALIFY row_number() OVER (PARTITION BY i.path ORDER BY length(s.inbox) DESC) = 1
"""


def _balanced(files: DataFrame) -> DataFrame:
    """Spread the listing over the cluster when it arrives in fewer splits than there are cores.

    A file is one row, so a listing stored in a single Parquet row group would otherwise frame
    every file in one task. Hash partitioning by path is deterministic, so a lost task recomputes
    the same rows. Listings already split wider are left alone (no extra shuffle of content).
    """
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= cores:
        return files
    return files.repartition(cores, "path")


class FeedInbox:
    """Derived views of one inbox listing under its reading rules.

    ``files``: the listing (``binaryFile`` columns). ``settings``: one row per inbox prefix with
    ``DIALECT_COLUMNS``. Properties are cached per instance as DataFrame objects (plans, not data).
    """

    def __init__(self, files: DataFrame, settings: DataFrame, infer_values: bool = False):
        self.files = _balanced(files)
        self.settings = settings
        self.infer_values = infer_values

    # ----------------------------------------------------------------------------------------
    # Listing
    # ----------------------------------------------------------------------------------------
    @cached_property
    def listed(self) -> DataFrame:
        """Files whose name does not start with '.' or '_', with ``table_name`` (content kept)."""
        name = F.regexp_extract("path", r"[^/]*$", 0)
        return (self.files.withColumn("table_name", name)
                .where(~F.col("table_name").startswith(".") & ~F.col("table_name").startswith("_")))

    def inventory(self) -> DataFrame:
        """The feed files waiting in the inbox: path, target table name, size and time."""
        return self.listed.select("path", "table_name", "length", "modification_time")

    def dialects(self) -> DataFrame:
        """Each listed file with the reading rules of its longest matching inbox prefix.

        Prefixes of each path are generated and equi-joined with the settings, so the match needs
        neither a cross join nor a broadcast; AQE still broadcasts the settings when small.
        """
        prefixes = self.listed.select(
            "path", F.explode(F.expr("transform(sequence(1, length(path)), i -> substring(path, 1, i))"))
            .alias("inbox"))
        matched = prefixes.join(self.settings.select(*DIALECT_COLUMNS), "inbox")
        best = matched.groupBy("path").agg(
            F.max_by(F.struct(*DIALECT_COLUMNS), F.length("inbox")).alias("rules"))
        return best.select("path", *[F.col("rules." + c).alias(c) for c in DIALECT_COLUMNS])

    def utf8_check(self) -> DataFrame:
        """Whether each listed file's bytes are well-formed UTF-8."""
        return self.listed.select("path", F.is_valid_utf8(F.col("content").cast("string")).alias("valid_utf8"))

    @cached_property
    def readable(self) -> DataFrame:
        """Listed, valid UTF-8 files that have an inbox, with their rules (content kept)."""
        return (self.listed.where(F.is_valid_utf8(F.col("content").cast("string")))
                .join(self.dialects(), "path"))

    # ----------------------------------------------------------------------------------------
    # Headers
    # ----------------------------------------------------------------------------------------
    @cached_property
    def header_lines(self) -> DataFrame:
        """Up to four header lines per readable file (``lines``), framed like records."""
        delim = split_pattern_col(F.col("record_delimiter"))
        # The fifth piece is the whole rest of the file and isn't looked at.
        pieces = F.transform(F.split(F.col("content").cast("string"), delim, 5),
                             lambda piece, i: F.when(i < 4, _strip_leading_lf(_normalise_newlines(piece))).otherwise(""))
        split = computed_once(self.readable, "pieces", pieces)
        p = F.col("pieces")
        # A final empty piece is not a line; with at most four pieces the last one is final.
        lines = F.when((F.size(p) <= 4) & (F.element_at(p, -1) == ""),
                       F.slice(p, 1, F.size(p) - 1)).otherwise(F.slice(p, 1, 4))
        return split.select("path", "table_name", "modification_time", "length",
                            *DIALECT_COLUMNS[1:], lines.alias("lines"))

    @staticmethod
    def _labelled_value(line):
        parts = F.split(line, ":", -1)
        return F.when(F.size(parts) == 2, F.element_at(parts, 2))

    @cached_property
    def parsed_headers(self) -> DataFrame:
        """Header lines parsed into columns, keys, types and mode (one row per readable file)."""
        fdelim = split_pattern_col(F.col("field_delimiter"))
        first = F.get(F.col("lines"), 0)
        values = {i: self._labelled_value(F.get(F.col("lines"), i - 1)) for i in (2, 3, 4)}
        return self.header_lines.select(
            "*",
            F.when(first.isNotNull(), F.split(F.btrim(first, F.col("comment_char")), fdelim, -1)).alias("columns"),
            F.when(values[2].isNotNull(), F.split(values[2], fdelim, -1)).alias("primary_keys"),
            F.when(values[3].isNotNull(), F.split(values[3], fdelim, -1)).alias("db_types"),
            F.upper(values[4]).alias("export_mode"))

    def headers(self) -> DataFrame:
        """Column names, key columns, declared types and export mode of each readable file."""
        return self.parsed_headers.select("path", "table_name", "columns", "primary_keys", "db_types",
                                          "export_mode")

    @cached_property
    def checked_headers(self) -> DataFrame:
        """Parsed headers with ``errors`` (sorted defect codes) and ``valid``."""
        lines = F.col("lines")
        cc = F.col("comment_char")
        cols, keys, types = F.col("columns"), F.col("primary_keys"), F.col("db_types")

        def bad_label(i: int):
            line = F.get(lines, i - 1)
            parts = F.split(line, ":", -1)
            return line.isNotNull() & ((F.size(parts) != 2) | ~F.lower(F.element_at(parts, 1))
                                       .contains(LABELS[i].lower()))

        codes = [
            F.when(F.size(lines) < 4, F.lit("short_header")),
            F.when(F.exists(lines, lambda ln: ~ln.startswith(cc)), F.lit("missing_comment_prefix")),
            F.when(bad_label(2) | bad_label(3) | bad_label(4), F.lit("bad_label")),
            F.when(cols.isNotNull() & types.isNotNull() & (F.size(cols) != F.size(types)),
                   F.lit("type_count_mismatch")),
            F.when(types.isNotNull() & F.exists(types, lambda t: ~T.is_known_type(t)), F.lit("unknown_type")),
            F.when(keys.isNull() | F.exists(keys, lambda k: k == "")
                   | F.exists(keys, lambda k: ~F.coalesce(F.array_contains(cols, k), F.lit(False))),
                   F.lit("bad_primary_key")),
            F.when(cols.isNotNull() & (F.size(F.array_distinct(cols)) != F.size(cols)), F.lit("duplicate_column")),
        ]
        errors = F.array_sort(F.array_compact(F.array(*codes)))
        return self.parsed_headers.withColumn("errors", errors).withColumn("valid", F.size(errors) == 0)

    def header_validation(self) -> DataFrame:
        """Every defect of each readable file's header; a file with any defect is not loaded."""
        return self.checked_headers.select("path", "errors", "valid")

    @cached_property
    def valid_headers(self) -> DataFrame:
        """Files whose header has no defect, with ``parsed_types`` (one struct per column)."""
        return (self.checked_headers.where("valid")
                .withColumn("parsed_types", F.transform("db_types", T.parsed_type)))

    def column_catalog(self) -> DataFrame:
        """One row per column of every valid header with its declared and engine type."""
        exploded = self.valid_headers.select(
            "path", "primary_keys",
            F.posexplode(F.arrays_zip(F.col("columns").alias("column_name"),
                                      F.col("db_types").alias("declared_type"))).alias("pos", "col"))
        declared = F.col("col.declared_type")
        return exploded.select(
            "path",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("col.column_name").alias("column_name"),
            declared.alias("declared_type"),
            T.base_type(declared).alias("base_type"),
            T.type_length(declared).alias("length"),
            T.decimal_precision(declared).alias("precision"),
            T.decimal_scale(declared).alias("scale"),
            T.spark_type_name(declared).alias("spark_type"),
            F.array_contains("primary_keys", F.col("col.column_name")).alias("is_key"))

    # ----------------------------------------------------------------------------------------
    # Records
    # ----------------------------------------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        """Every data record of each valid-header file: ``path``, ``record_no``, ``text``.

        Content is decoded, newlines normalised, split at the literal record delimiter and
        exploded with positions; one leading LF is dropped from each piece and a final empty
        piece is not a record. ``record_no`` is the piece's 1-based position in the file. The
        per-file header facts are kept apart (``valid_headers``) so records stay narrow.
        """
        files = self.listed.select("path", "content").join(
            self.valid_headers.select("path", "record_delimiter"), "path")
        delim = split_pattern_col(F.col("record_delimiter"))
        # Dropping a trailing delimiter (and the LF after it) before the split is the same as
        # dropping a final empty piece, and needs no piece count next to the generator.
        text = F.regexp_replace(_normalise_newlines(F.col("content").cast("string")),
                                F.concat(F.lit("(?:"), delim, F.lit(")\n?\\z")), F.lit(""))
        exploded = files.select("path", F.posexplode(F.split(text, delim, -1)).alias("_pos", "_piece"))
        return (exploded.where(F.col("_pos") >= 4)
                .select("path", (F.col("_pos") + 1).cast("bigint").alias("record_no"),
                        _strip_leading_lf(F.col("_piece")).alias("text")))

    def materialize(self) -> "FeedInbox":
        """Write the framed records and header facts once, as Parquet in the checkpoint folder.

        Jobs that read the inbox many times (the loader) then scan the compact records instead
        of decoding and splitting every file again; lineage is cut, so a lost executor re-reads
        checkpoint files rather than re-framing content. Call before using derived views.
        """
        self.__dict__["checked_headers"] = fl_session.stash(self.checked_headers, "headers")
        self.__dict__.pop("valid_headers", None)
        by_table = self.records.withColumn("record_table", F.substring_index("path", "/", -1))
        self.__dict__["records"] = fl_session.stash(by_table, "records", by="record_table")
        # Views used before now would frame the files again.
        for view in ("framed", "uncommented", "kept", "_as_written", "staged", "cells"):
            self.__dict__.pop(view, None)
        if self.infer_values:
            self.__dict__["value_kinds"] = fl_session.stash(self.value_kinds, "value_kinds")
        return self

    def materialize_staged(self) -> "FeedInbox":
        """Write the staged records once, too, each with its typed key.

        ``staged`` then has ``key_canon`` and ``no_key`` (a part of the key is null), so that a job which checks, merges and counts the
        records splits them once and not in every step.
        """
        self.materialize()
        rows = K.with_keys(self.staged).select("path", "record_no", "record_table", "framed_text", "vals", "key_canon",
                                               F.exists("key_vals", lambda v: v.isNull()).alias("no_key"))
        self.__dict__["staged"] = fl_session.stash(rows, "staged", by="record_table").join(self._file_facts, "path")
        self.__dict__.pop("cells", None)
        return self

    def staged_for(self, table: str) -> DataFrame:
        """``staged`` for the files of one table; after ``materialize`` no other table's records are read."""
        # A folder can't be named by an empty text, which is read back as null.
        return self.staged.where(F.coalesce("record_table", F.lit("")) == table)

    @property
    def _file_facts(self) -> DataFrame:
        """What a record needs to know of its file: header facts and reading rules."""
        return self.valid_headers.select(
            "path", "table_name", "modification_time", "columns", "primary_keys", "db_types", "parsed_types",
            "export_mode", *DIALECT_COLUMNS[1:])

    @cached_property
    def framed(self) -> DataFrame:
        """Framed records with their file's header facts and reading rules attached."""
        return self.records.join(self._file_facts, "path")

    @staticmethod
    def _fields(text):
        return F.split(text, split_pattern_col(F.col("field_delimiter")), -1)

    def scan(self) -> DataFrame:
        """Data records of every valid-header file split into fields (blank and comment ones kept)."""
        return self.framed.select("path", "record_no", "text", self._fields(F.col("text")).alias("fields"))

    @cached_property
    def uncommented(self) -> DataFrame:
        """Framed records without comment and blank records; inline comments cut where asked."""
        cc = F.col("comment_char")
        cut = F.when(F.col("inline_comments"), F.expr("substring_index(text, comment_char, 1)")).otherwise(F.col("text"))
        written = (self.framed.where(~F.col("text").startswith(cc))
                   .withColumn("framed_text", F.col("text"))
                   .withColumn("text", cut)
                   .where(~F.col("text").rlike(BLANK_TEXT)))
        return computed_once(written, "fields", self._fields(F.col("text")))

    def skip_comments(self) -> DataFrame:
        """Records that are neither comments nor blank, with text and fields after any inline cut."""
        return self.uncommented.select("path", "record_no", "text", "fields")

    @cached_property
    def kept(self) -> DataFrame:
        """Uncommented records with no more fields than the header has columns."""
        return (self.uncommented
                .withColumn("field_count", F.size("fields").cast("int"))
                .withColumn("column_count", F.size("columns").cast("int"))
                .where(F.col("field_count") <= F.col("column_count")))

    def drop_long_rows(self) -> DataFrame:
        """Records kept by the field-count rule, with their field and column counts."""
        return self.kept.select("path", "record_no", "fields", "field_count", "column_count")

    @cached_property
    def staged(self) -> DataFrame:
        """Kept records with ``vals``: one text per header column, padded with null, null tokens
        turned into null. This is the record form the loader types and merges."""
        return self._inferred(self._as_written) if self.infer_values else self._as_written

    @cached_property
    def _as_written(self) -> DataFrame:
        # Fields that a short record lacks are null.
        padded = F.zip_with("columns", "fields", lambda _column, field: field)
        nulled = F.transform(padded, lambda v: F.when(~F.array_contains(F.col("null_tokens"), v), v))
        return computed_once(self.kept.withColumn("raw_vals", padded), "vals", nulled)

    @cached_property
    def value_kinds(self) -> DataFrame:
        """Per file, what the values of each of its columns look like."""
        cells = self._as_written.select("path", F.posexplode("vals").alias("i", "v"))
        return (cells.groupBy("path", "i")
                .agg(F.min(F.col("v").rlike(T.INTEGER_TEXT)).alias("all_int"),
                     F.min(F.col("v").rlike(T.FLOAT_TEXT)).alias("all_float"),
                     F.max(F.col("v").isNull()).alias("has_null"))
                .groupBy("path")
                .agg(F.array_sort(F.collect_list(F.struct("i", "all_int", "all_float", "has_null"))).alias("kinds")))

    def _inferred(self, staged: DataFrame) -> DataFrame:
        """Re-write values the way a type-inferring CSV reader would see them, per file column.

        A column whose non-null values are all integers is read as integers (``007`` becomes
        ``7``); with a null among them it is read as floating point, so integers beyond 2^53
        are rounded. A column of decimal or exponent numbers is read as doubles. The kind of
        each (file, column) is one small aggregate joined back by path.
        """
        def reread(v, i):
            k = F.get(F.col("kinds"), i)
            as_int = v.try_cast("decimal(38,0)")
            return (F.when(v.isNull(), v)
                    .when(F.coalesce(k["all_int"], F.lit(False)) & ~k["has_null"], F.coalesce(as_int.cast("string"), v))
                    .when(F.coalesce(k["all_int"], F.lit(False)),
                          F.coalesce(v.try_cast("double").try_cast("decimal(38,0)").cast("string"), v))
                    .when(F.coalesce(k["all_float"], F.lit(False)), v.try_cast("double").cast("string"))
                    .otherwise(v))

        return (staged.join(self.value_kinds, "path", "left")
                .withColumn("vals", F.transform("vals", reread)).drop("kinds"))

    def _long(self, values: str) -> DataFrame:
        z = F.arrays_zip(F.col("columns").alias("column_name"), F.col(values).alias("value"))
        return self.staged.select("path", "record_no", F.posexplode(z).alias("pos", "cell")).select(
            "path", "record_no", (F.col("pos") + 1).cast("int").alias("position"),
            F.col("cell.column_name").alias("column_name"), F.col("cell.value").alias("value"))

    def pad_short_rows(self) -> DataFrame:
        """One row per kept record and header column; missing trailing fields are null."""
        return self._long("raw_vals")

    def null_values(self) -> DataFrame:
        """Like ``pad_short_rows`` with texts equal to an inbox null token turned into null."""
        return self._long("vals")

    @cached_property
    def cells(self) -> DataFrame:
        """One row per staged value: path, record_no, position (1-based), column_name, value, declared_type."""
        z = F.arrays_zip(F.col("columns").alias("column_name"), F.col("vals").alias("value"),
                         F.col("db_types").alias("declared_type"), F.col("parsed_types").alias("parsed_type"))
        return self.staged.select("path", "record_no", F.posexplode(z).alias("pos", "cell")).select(
            "path", "record_no", (F.col("pos") + 1).cast("int").alias("position"), "cell.*")

    def typed_cast(self) -> DataFrame:
        """One row per staged value that does not fit its declared column type."""
        return (self.cells.where(F.col("value").isNotNull() & T.violates_parsed(F.col("value"), F.col("parsed_type")))
                .select("path", "record_no", "column_name", "value", "declared_type"))

    def row_counts(self) -> DataFrame:
        """Per valid-header file: framed records, skipped, long, short and staged counts."""
        cut = F.when(F.col("inline_comments"), F.expr("substring_index(text, comment_char, 1)")) \
            .otherwise(F.col("text"))
        skipped = F.col("text").startswith(F.col("comment_char")) | cut.rlike(BLANK_TEXT)
        n_fields = F.size(self._fields(cut))
        f = self.framed.select("path", skipped.alias("skip"), n_fields.alias("n_fields"),
                               F.size("columns").alias("n_cols"))
        skipped, n_fields = F.col("skip"), F.col("n_fields")
        counts = f.groupBy("path").agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(skipped, 1)).alias("skipped"),
            F.count(F.when(~skipped & (n_fields > F.col("n_cols")), 1)).alias("long_rows"),
            F.count(F.when(~skipped & (n_fields < F.col("n_cols")), 1)).alias("short_rows"))
        files = self.valid_headers.select("path")
        return (files.join(counts, "path", "left")
                .select("path", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("records", "skipped", "long_rows", "short_rows")])
                .withColumn("staged", F.col("records") - F.col("skipped") - F.col("long_rows")))
