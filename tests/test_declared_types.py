"""Feeds whose declared types or keys differ from the table's; all feed contents are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedloom.functions import types
from feedloom.operators import keys
from feedloom.plans.loader import LoadRun
from feedloom.sources.inbox import FeedInbox

SETTINGS = ("inbox string, field_delimiter string, record_delimiter string, comment_char string, "
            "null_tokens array<string>, inline_comments boolean, on_match string")


def feed(day, columns, key, kinds, mode, *records):
    text = "\x02\n".join(["#" + "\x01".join(columns), "#primaryKey:" + key, "#dbTypes:" + "\x01".join(kinds),
                          "#exportMode:" + mode, *map("\x01".join, records)]) + "\x02\n"
    content = text.encode()
    return f"/in/{day:02}/artist", dt.datetime(2026, 1, day), len(content), bytearray(content)


def run(spark, *feeds):
    files = spark.createDataFrame(list(feeds), "path string, modification_time timestamp, length long, content binary")
    settings = spark.createDataFrame([("/in/", "\x01", "\x02", "#", [], False, "update")], SETTINGS)
    artist = spark.createDataFrame([(1, 0), (2, 0)], "artist_id long, flag int")
    return LoadRun(FeedInbox(files, settings), {"artist": artist}, {"artist": ["artist_id"]})


def outcome(load):
    return [(r["status"], r["staged"], r["inserted"], r["matched"]) for r in load.ledger().collect()]


def test_boolean_into_int_column(spark):
    load = run(spark, feed(5, ["artist_id", "flag"], "artist_id", ["BIGINT", "BOOLEAN"], "DELTA", ("1", "true"), ("3", "false")))
    assert outcome(load) == [("finished", 2, 1, 1)]
    assert {tuple(r) for r in load.table_after("artist").collect()} == {(1, 1), (2, 0), (3, 0)}


def test_renamed_key_and_long_decimals(spark):
    load = run(spark,
               feed(5, ["artist_id", "flag"], "artist_id", ["BIGINT", "INT"], "DELTA", ("1", "5"), ("9", "5")),
               feed(6, ["id", "worth"], "id", ["DECIMAL(25,0)", "DECIMAL(50,2)"], "FULL",
                    ("1" * 25, "9" * 48 + ".25"), ("1" * 24 + "2", "1")),
               feed(7, ["id", "worth"], "id", ["DECIMAL(25,0)", "DECIMAL(50,2)"], "DELTA", ("1" * 25, "7"), ("3", "8")))
    assert outcome(load) == [("finished", 2, 1, 1), ("finished", 2, 2, 0), ("finished", 2, 1, 1)]
    rows = {(str(r["id"]), r["worth"]) for r in load.table_after("artist").collect()}
    assert rows == {("1" * 25, "7"), ("1" * 24 + "2", "1"), ("3", "8")}


def test_texts_that_only_look_valid(spark):
    cases = [("12\n", "INTEGER", True), ("12", "INTEGER", False), ("2026-01-01 10:00:60", "DATETIME", True),
             ("2026-01-01 10:00:59", "DATETIME", False), ("2026-02-30", "DATE", True)]
    rows = spark.createDataFrame(cases, "value string, kind string, bad boolean")
    assert rows.where(types.violates(F.col("value"), F.col("kind")) != F.col("bad")).count() == 0


def test_plain_numbers(spark):
    cases = [("007", "7"), ("+7.0", "7"), ("-0.0", "0"), ("-.50", "-0.5"), ("1" * 40, "1" * 40), ("x", None)]
    rows = spark.createDataFrame(cases, "value string, want string").withColumn("got", keys.plain_number(F.col("value")))
    assert rows.where("NOT got <=> want").collect() == []
