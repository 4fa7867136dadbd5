"""Inbox reports: bad records, schema drift of deltas, repeated deliveries and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom import session as fl_session
from feedloom.functions import types as T
from feedloom.operators import keys as K
from feedloom.sources.inbox import FeedInbox


def quarantine(inbox: FeedInbox) -> DataFrame:
    """Every bad data record of valid-header files with its reason and framed text.

    Reasons: ``long_row`` (more fields than columns), ``cast_violation`` (a value that does not fit
    its type), ``null_key`` (a key part null after null tokens) and ``duplicate_key`` (typed key
    shared with another staged record of the file; every such record is listed).
    """
    unc = inbox.uncommented
    long_rows = (unc.where(F.size("fields") > F.size("columns"))
                 .select("path", "record_no", F.lit("long_row").alias("reason"), F.col("framed_text").alias("text")))
    staged = inbox.staged
    # Bad records are written first, so that a short list is known to be short and the other records stay where they are.
    bad_cast = fl_session.stash(inbox.typed_cast().select("path", "record_no").distinct(), "bad-casts")
    cast_rows = (staged.join(bad_cast, ["path", "record_no"], "left_semi")
                 .select("path", "record_no", F.lit("cast_violation").alias("reason"), F.col("framed_text").alias("text")))
    keyed = K.with_keys(staged).select("path", "record_no", "framed_text", "key_canon",
                                       F.exists("key_vals", lambda v: v.isNull()).alias("has_null"))
    null_rows = (keyed.where("has_null")
                 .select("path", "record_no", F.lit("null_key").alias("reason"), F.col("framed_text").alias("text")))
    # Repeated keys are found by a partially aggregated count (one row per key after the map-side
    # combine), then matched back with a semi join, so a key repeated across most of a file never
    # has all of its records sorted and buffered in one window partition.
    # A key that its type can't read has no value to compare; it is reported as a cast violation.
    non_null = keyed.where(~F.col("has_null") & ~F.exists("key_canon", lambda v: v.isNull()))
    repeated = fl_session.stash(non_null.groupBy("path", "key_canon").agg(F.count(F.lit(1)).alias("n"))
                                .where(F.col("n") > 1).select("path", "key_canon"), "repeated-keys")
    dup_rows = (non_null.join(repeated, ["path", "key_canon"], "left_semi")
                .select("path", "record_no", F.lit("duplicate_key").alias("reason"), F.col("framed_text").alias("text")))
    return long_rows.unionByName(cast_rows).unionByName(null_rows).unionByName(dup_rows)


def schema_drift(inbox: FeedInbox, tables: dict[str, DataFrame]) -> DataFrame:
    """Column differences between each valid delta file and the existing table it targets."""
    rows = []
    for name, df in sorted(tables.items()):
        for f in df.schema.fields:
            t = f.dataType.simpleString()
            rows.append((name, f.name, "string" if t.startswith(("string", "varchar", "char")) else t))
    spark = inbox.files.sparkSession
    table_cols = spark.createDataFrame(rows, "table_name string, column_name string, table_type string")
    deltas = (inbox.valid_headers.where(F.coalesce(F.col("export_mode") != "FULL", F.lit(True)))
              .join(table_cols.select("table_name").distinct(), "table_name", "left_semi"))
    file_cols = deltas.select(
        "path", "table_name",
        F.explode(F.arrays_zip(F.col("columns").alias("column_name"), F.col("db_types").alias("declared")))
        .alias("c")).select("path", "table_name", "c.column_name",
                            T.spark_type_name(F.col("c.declared")).alias("file_type"))
    expected = deltas.select("path", "table_name").join(table_cols, "table_name")
    both = file_cols.join(expected, ["path", "table_name", "column_name"], "full")
    change = (F.when(F.col("table_type").isNull(), F.lit("unknown_column"))
              .when(F.col("file_type").isNull(), F.lit("omitted_column"))
              .when(F.col("file_type") != F.col("table_type"), F.lit("type_change")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("path", "table_name", "column_name", "change"))


def duplicate_deliveries(inbox: FeedInbox) -> DataFrame:
    """Listed files whose bytes equal another listed file's, with the group's first delivery.

    Files are grouped by a SHA-256 digest and length of their content, so only digests are
    shuffled, never the content.
    """
    digests = inbox.listed.select("path", "modification_time", "length",
                                  F.sha2(F.col("content"), 256).alias("digest"))
    group = Window.partitionBy("digest", "length")
    return (digests
            .withColumn("copies", F.count(F.lit(1)).over(group))
            .withColumn("original_path", F.min_by("path", F.struct("modification_time", "path")).over(group))
            .where(F.col("copies") > 1)
            .select("path", "original_path", "copies"))


DUPLICATE_DELIVERIES_SQL = """
WITH inv AS (
  SELECT path, modification_time, content FROM feed_files
  WHERE NOT starts_with(regexp_extract(path, '[^/]*$', 0), '.')
    AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '_'))
SELECT path,
       first_value(path) OVER (PARTITION BY content ORDER BY modification_time, path
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS original_path,
       count(*) OVER (PARTITION BY content) AS copies
FROM inv QUALIFY copies > 1
"""


def column_profile(inbox: FeedInbox) -> DataFrame:
    """Per (table, column) over all valid-header files: cells, nulls, longest value, distinct texts
    and the number of distinct declared types."""
    cells = inbox.cells.join(inbox.valid_headers.select("path", "table_name"), "path")
    return (cells.groupBy("table_name", "column_name")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
                 F.max(F.char_length("value")).cast("int").alias("max_length"),
                 F.count_distinct("value").alias("distinct_values"),
                 F.count_distinct("declared_type").alias("declared_types")))
