"""Feeds made from what the loader knows: corrected copies of failed feeds, and feeds that carry a load's changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import keys as K
from feedloom.plans.loader import LoadRun
from feedloom.session import stash
from feedloom.sources import outbox

REPAIRABLE = ["cast_violation", "key_violation"]


def corrected_feeds(run: LoadRun, folder: str) -> DataFrame:
    """Write a copy without its bad records of every feed that failed on them, under the feed's own path in ``folder``.

    Records with a value that doesn't fit its type or with a null in the key are left out first. Of those that then share a
    key, the first stays if all are equal in value, else none does. Returns per feed how many records it had, lost and kept;
    a feed that keeps none is not written.
    """
    failed = run.outcomes.where(F.col("reason").isin(REPAIRABLE)).select("path", "reason")
    staged = stash(run.inbox.staged.join(failed, "path").select(
        "path", "table_name", "reason", "record_no", "framed_text", "key_canon", "no_key",
        F.zip_with("vals", "parsed_types", K.canonical_text).alias("typed")), "failed-records")
    bad = run.inbox.typed_cast().select("path", "record_no").distinct()
    sound = staged.where("NOT no_key").join(bad, ["path", "record_no"], "left_anti")
    digest = F.xxhash64("typed", F.transform("typed", lambda v: v.isNull()))
    one_each = (sound.groupBy("path", "key_canon").agg(F.min("record_no").alias("record_no"), F.min(digest).alias("least"), F.max(digest).alias("most"))
                .where("least = most").select("path", "record_no"))
    kept = stash(staged.join(one_each, ["path", "record_no"], "left_semi").select("path", "record_no", "framed_text"), "kept-records")

    numbers = kept.groupBy("path").agg(F.count("*").alias("kept"))
    headers = run.inbox.checked_headers.select("path", F.posexplode("lines").alias("place", "text"))
    records = (headers.join(numbers.select("path"), "path", "left_semi").select(F.col("path").alias("file"), F.col("place").cast("long"), "text")
               .unionByName(kept.select(F.col("path").alias("file"), (F.col("record_no") + 3).alias("place"), F.col("framed_text").alias("text"))))
    outbox.write_feeds(records, folder)
    counts = staged.groupBy("path", "table_name", "reason").agg(F.count("*").alias("staged"))
    return (counts.join(numbers, "path", "left").fillna(0, "kept")
            .select("path", "table_name", "reason", "staged", (F.col("staged") - F.col("kept")).alias("removed"), "kept"))


def change_feeds(run: LoadRun, after: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write one feed per table that the load changed, which brings the given tables to their state ``after`` it.

    A table that is new, has other columns, or has fewer rows of some key is written whole as a snapshot, any other as a delta
    with the rows of new keys and of keys whose rows changed. Equal rows are written once. Returns the data records.
    """
    feeds, records = [], []
    for name, new in sorted(after.items()):
        old, keys = run.tables.get(name), run.keys_of(name)
        same_columns = old is not None and [(f.name, f.dataType) for f in old.schema] == [(f.name, f.dataType) for f in new.schema]
        full, rows = True, new
        if same_columns:
            counted = [table.groupBy(*table.columns).agg(F.count("*").alias(n)) for table, n in ((old, "n_old"), (new, "n_new"))]
            match = reduce(lambda a, b: a & b, [counted[0][c].eqNullSafe(counted[1][c]) for c in new.columns])
            both = counted[0].join(counted[1], match, "full").select(
                *[F.coalesce(counted[1][k], counted[0][k]).alias(k) for k in keys], F.coalesce("n_old", F.lit(0)).alias("n_old"), F.coalesce("n_new", F.lit(0)).alias("n_new"))
            by_key = both.groupBy(*keys).agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"), F.max(F.col("n_old") != F.col("n_new")).alias("differs"))
            changed = stash(by_key.where("differs"), "changed-keys")
            state = changed.agg(F.count("*"), F.count_if(F.col("n_new") < F.col("n_old"))).first()
            if not state[0]:
                continue
            full = state[1] > 0
            rows = new if full else new.join(changed.select(*keys), keys, "left_semi").select(*new.columns)
        mode = "FULL" if full else "INCREMENTAL"
        head = outbox.header_lines(new.columns, keys, [outbox.declared_type(f.dataType.simpleString()) for f in new.schema], mode)
        feeds.append(run.inbox.files.sparkSession.createDataFrame([(name, place, line) for place, line in enumerate(head)], "file string, place long, text string"))
        rows = rows.distinct()
        records.append(rows.select(F.lit(name).alias("table_name"), F.lit(mode).alias("export_mode"), outbox.record_text(rows).alias("record")))
    if not records:
        return run.inbox.files.sparkSession.createDataFrame([], "table_name string, export_mode string, record string")
    written = stash(reduce(DataFrame.unionByName, records), "change-records")
    data = written.select(F.col("table_name").alias("file"), F.lit(4).cast("long").alias("place"), F.col("record").alias("text"))
    outbox.write_feeds(reduce(DataFrame.unionByName, [*feeds, data]), folder)
    return written
