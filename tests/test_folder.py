"""Feeds in a real folder, read in splits, against the same files read whole. All feeds are made up."""

from __future__ import annotations

import os

import feeds
import pytest
from support import assert_rows_equal, rows_of

from feedloom.plans.loader import LoadRun
from feedloom.sources import inbox
from feedloom.sources.folder import FolderInbox

D2 = feeds.D2


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    base = tmp_path_factory.mktemp("inbox")
    record = "\x01".join
    many = [record([str(i), f"né\n{i}" if i % 7 else "a\r\nb", str(i % 5)]) for i in range(2000)]
    files = {
        "a/item": feeds.feed(feeds.HEADER + many),
        "b/crlf": feeds.feed(feeds.HEADER + many[:50], end=D2 + "\r\n"),
        "b/bare": feeds.feed(feeds.HEADER + many[:50], end=D2, last=False),
        "c/blank": feeds.feed(feeds.HEADER + ["1\x01x\x012", "", "# note", "2\x01y"]) + b"\x02",
        "c/head_only": feeds.feed(feeds.HEADER), "c/short": feeds.feed(feeds.HEADER[:2]), "c/empty": b"",
        "d/broken": feeds.feed(feeds.HEADER + ["1\x01x\x012"]) + b"\xff\xfe" + D2.encode(), "d/.hidden": b"x",
        "d/bad_key": feeds.feed(feeds.HEADER + ["1\x01x\x012", "1\x01y\x012"]), "d/bad_value": feeds.feed(feeds.HEADER + ["1\x01x\x01z"])}
    for name, content in files.items():
        (base / name).parent.mkdir(exist_ok=True)
        (base / name).write_bytes(content)
        os.utime(base / name, (1_770_000_000, 1_770_000_000))
    return str(base)


@pytest.mark.parametrize("split_bytes", [9000, 1 << 27])
def test_splits_give_the_same_records(spark, folder, split_bytes):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rules = feeds.settings(spark).where("inbox = '/inbox/ready/'").selectExpr("'/' AS inbox", *inbox.DIALECT_COLUMNS[1:])
    whole_files = inbox.list_directory(spark, folder)
    whole = inbox.FeedInbox(whole_files.selectExpr("regexp_replace(path, '^file:/+', '/') AS path", "modification_time", "length", "content"), rules)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        split = FolderInbox(spark, folder, rules)
        for view in ("inventory", "utf8_check", "header_validation", "scan", "row_counts", "typed_cast"):
            assert_rows_equal(rows_of(getattr(split, view)()), rows_of(getattr(whole, view)()))
        assert split.pieces.select("path").distinct().count() == 9
        runs = [LoadRun(own, {}) for own in (split, whole)]
        columns = ["path", "export_mode", "status", "reason", "staged", "inserted", "matched"]
        assert_rows_equal(*[rows_of(run.ledger().select(*columns)) for run in runs])
        assert_rows_equal(*[rows_of(run.table_after("item")) for run in runs])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
