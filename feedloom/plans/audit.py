"""What a load did to the catalog: references it broke, values on which inboxes disagree, feeds to deliver again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import keys as K
from feedloom.plans.loader import LoadRun

# Which columns refer to which table's key: (table, column, referred table, its key).
REFERENCES = [("genre", "parent_id", "genre", "genre_id"), ("genre_artist", "genre_id", "genre", "genre_id"),
              ("genre_artist", "artist_id", "artist", "artist_id"), ("album", "artist_id", "artist", "artist_id")]


def _values(table: DataFrame, column: str) -> DataFrame:
    """``value, rows``: the non-null values of a column; none if the table has no such column."""
    value = F.col(column) if column in table.columns else F.lit(None)
    return (table.select(value.cast("string").alias("value")).where("value IS NOT NULL")
            .groupBy("value").agg(F.count("*").alias("rows")))


def reference_check(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per reference between tables: rows whose value is no key of the referred table, before and after a load.

    ``rows_after`` counts all referring rows after the load, ``lost_ids`` the values in use that were keys before it but
    aren't any more. Rows are counted per value first, so a value that many rows share is joined once.
    """
    found = []
    for table, column, referred, key in REFERENCES:
        old, new = (_values(state[table], column).withColumn("after", F.lit(n)) for n, state in enumerate((before, after)))
        old_keys, new_keys = (_values(state[referred], key).select("value", F.lit(True).alias(name))
                              for name, state in (("was_key", before), ("is_key", after)))
        used = old.unionByName(new).join(old_keys, "value", "left").join(new_keys, "value", "left")
        is_after, lost = F.col("after") == 1, F.col("is_key").isNull()

        def total(condition, value="rows"):
            return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0))

        found.append(used.withColumn("one", F.lit(1).cast("long")).agg(
            total(~is_after & F.col("was_key").isNull()).alias("broken_before"), total(is_after & lost).alias("broken_after"),
            total(is_after).alias("rows_after"), total(is_after & lost & F.col("was_key"), "one").alias("lost_ids"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, found)


def inbox_disagreements(run: LoadRun) -> DataFrame:
    """Values of the catalog on which the feeds of at least two inboxes differ.

    An inbox stands by the typed value in its last finished file that holds the key and lists the column; null is no value.
    Texts compare exactly. ``latest_inbox`` is the one whose value came last.
    """
    finished = run.outcomes.where("status = 'finished'").select("path", "seq").join(run.inbox.dialects().select("path", "inbox"), "path")
    table_keys = [part for name in run.table_names() for part in (F.lit(name), F.array(*map(F.lit, run.keys_of(name))))]
    staged = run.inbox.staged.withColumn("primary_keys", F.coalesce(F.element_at(F.create_map(*table_keys), F.col("table_name")), "primary_keys"))
    cells = F.zip_with("columns", F.zip_with("vals", "parsed_types", K.canonical_text), lambda name, value: F.struct(name.alias("column_name"), value.alias("value")))
    delivered = (K.with_keys(staged).join(finished, "path")
                 .select("table_name", F.array_join("key_canon", "|").alias("key_text"), "inbox", "seq",
                         F.explode(F.filter(cells, lambda cell: ~F.array_contains("primary_keys", cell["column_name"]))).alias("cell"))
                 .select("table_name", "key_text", "inbox", "seq", "cell.*"))
    own = (delivered.groupBy("table_name", "key_text", "column_name", "inbox")
           .agg(F.max_by(F.struct("value"), "seq")["value"].alias("value"), F.max("seq").alias("seq")).where("value IS NOT NULL"))
    return (own.groupBy("table_name", "key_text", "column_name")
            .agg(F.count("*").alias("inboxes"), F.size(F.collect_set("value")).cast("long").alias("distinct_values"),
                 F.max_by("inbox", "seq").alias("latest_inbox"))
            .where("distinct_values > 1"))


def feeds_to_resend(inventory: DataFrame, history: DataFrame) -> DataFrame:
    """Feeds whose last attempt failed, and whether they must be delivered again.

    That isn't needed if a later snapshot of the table was loaded (``superseded``), or if the inbox already lists the path with
    a size or time that no attempt had (``redelivered``).
    """
    last = F.max_by(F.struct("table_name", "status", "reason", "modification_time"), "processed_at")
    attempts = (history.groupBy("path").agg(last.alias("last"), F.max("processed_at").alias("processed_at"), F.count("*").alias("attempts"))
                .where("last.status = 'failed'").select("path", "last.*", "processed_at", "attempts"))
    snapshots = (history.where("status = 'finished' AND export_mode = 'FULL'").groupBy("table_name")
                 .agg(F.max("modification_time").alias("replaced_at")))
    listing = ["path", "length", "modification_time"]
    unseen = (inventory.select(*listing).join(history.select(*listing), listing, "left_anti")
              .select("path", F.lit(True).alias("unseen")).distinct())
    superseded = F.coalesce(F.col("replaced_at") > F.col("modification_time"), F.lit(False))
    return (attempts.join(snapshots, "table_name", "left").join(unseen, "path", "left")
            .select("path", "table_name", "reason", "processed_at", "attempts", superseded.alias("superseded"),
                    F.coalesce("unseen", F.lit(False)).alias("redelivered"))
            .withColumn("resend", ~F.col("superseded") & ~F.col("redelivered")))


FEEDS_TO_RESEND_SQL = """
WITH last AS (
  SELECT *, count(*) OVER (PARTITION BY path) AS attempts FROM load_history
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY processed_at DESC) = 1),
listed AS (
  SELECT path, length, modification_time FROM feed_files
  WHERE NOT regexp_matches(regexp_extract(path, '[^/]*$', 0), '^[._]')),
told AS (
  SELECT path, table_name, reason, processed_at, attempts,
    EXISTS (FROM load_history s WHERE s.table_name = last.table_name AND s.status = 'finished' AND s.export_mode = 'FULL'
            AND s.modification_time > last.modification_time) AS superseded,
    EXISTS (FROM listed l WHERE l.path = last.path AND NOT EXISTS (
      FROM load_history s WHERE s.path = l.path AND s.length = l.length AND s.modification_time = l.modification_time)) AS redelivered
  FROM last WHERE status = 'failed')
SELECT *, NOT superseded AND NOT redelivered AS resend FROM told
"""
