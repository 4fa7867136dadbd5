"""An inbox in a real folder, whose files may be far larger than one task can hold.

Files are read as text in splits, each record being a line that ends in the record delimiter. What the loader
asks of an inbox (headers, records, UTF-8 check) is derived from these pieces instead of whole file contents.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import stash
from feedloom.sources.inbox import DIALECT_COLUMNS, FeedInbox, framed_text


def _plain_path() -> Column:
    """The file's path without scheme and host, as inbox settings name it."""
    return F.regexp_replace("_metadata.file_path", r"\A[a-z0-9]+:(//[^/]*)?", "")


class FolderInbox(FeedInbox):
    """The feed files under ``folder``, subfolders included. ``settings`` gives the reading rules per path prefix."""

    def __init__(self, spark: SparkSession, folder: str, settings: DataFrame):
        self.folder, self.settings, self.infer_values = folder, settings, False
        # Without the column ``content`` only the file system's listing is read.
        self.files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
                      .select(_plain_path().alias("path"), F.col("modificationTime").alias("modification_time"), "length"))

    def _scan(self, delimiter: str) -> DataFrame:
        text = self.files.sparkSession.read.option("recursiveFileLookup", "true").option("lineSep", delimiter).text(self.folder)
        return text.select(_plain_path().alias("path"), F.col("_metadata.file_block_start").alias("split"),
                           F.monotonically_increasing_id().alias("id"), F.lit(delimiter).alias("record_delimiter"), "value")

    @cached_property
    def pieces(self) -> DataFrame:
        """Every listed file's records, header included: ``path``, ``place`` (from 0), ``text`` and whether it is valid UTF-8.

        A record's place is its place in the split plus the records of the splits before it, so results don't
        depend on how files are split.
        """
        delimiters = sorted(row[0] for row in self.settings.select("record_delimiter").distinct().collect())
        read = reduce(DataFrame.unionByName, map(self._scan, delimiters))
        # Written first, so that a short list of files is known to be short and records stay where they are.
        rules = stash(self.dialects().join(self.listed.select("path", "length"), "path").select("path", "record_delimiter", "length"), "rules")
        raw = stash(read.join(rules, ["path", "record_delimiter"]), "pieces")
        splits = raw.groupBy("path", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.sum(F.octet_length("value")).alias("bytes"),
                                                  F.first(F.octet_length("record_delimiter")).alias("width"))
        of_file = Window.partitionBy("path")
        before = F.sum("n").over(of_file.orderBy("split")) - F.col("n")
        splits = splits.select("path", "split", (before - F.col("first")).alias("shift"), F.sum("n").over(of_file).alias("in_file"),
                               (F.sum(F.col("bytes") + F.col("n") * F.col("width")).over(of_file)).alias("if_closed"))
        placed = raw.join(stash(splits, "splits"), ["path", "split"]).select(
            "path", (F.col("id") + F.col("shift")).alias("place"), framed_text(F.col("value")).alias("text"),
            F.is_valid_utf8("value").alias("valid"), "in_file", (F.col("if_closed") > F.col("length")).alias("open"))
        # What follows the last delimiter is a record only if it isn't empty.
        return placed.where(~(F.col("open") & (F.col("place") == F.col("in_file") - 1) & (F.col("text") == ""))).drop("in_file", "open")

    def utf8_check(self) -> DataFrame:
        valid = self.pieces.groupBy("path").agg(F.min("valid").alias("valid_utf8"))
        return self.listed.select("path").join(valid, "path", "left").select("path", F.coalesce("valid_utf8", F.lit(True)).alias("valid_utf8"))

    @cached_property
    def header_lines(self) -> DataFrame:
        """Up to four header lines (``lines``) per file of valid UTF-8, with its reading rules."""
        lines = (self.pieces.where("place < 4").groupBy("path")
                 .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda line: line["text"]).alias("lines")))
        readable = self.listed.join(self.utf8_check().where("valid_utf8"), "path", "left_semi").join(self.dialects(), "path")
        return readable.join(lines, "path", "left").select(
            "path", "table_name", "modification_time", "length", *DIALECT_COLUMNS[1:], F.coalesce("lines", F.array().cast("array<string>")).alias("lines"))

    @cached_property
    def records(self) -> DataFrame:
        """Every data record of each valid-header file: ``path``, ``record_no`` (from 1, the header counts) and ``text``."""
        return (self.pieces.where("place >= 4").join(self.valid_headers.select("path"), "path", "left_semi")
                .select("path", (F.col("place") + 1).alias("record_no"), "text"))
