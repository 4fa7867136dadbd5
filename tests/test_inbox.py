"""Header rules, framing and record cleaning on small made-up feeds."""

from __future__ import annotations

import pytest

import feeds
from feeds import D1, D2, HEADER
from feedloom.sources.inbox import FeedInbox


def inbox_of(spark, files):
    return FeedInbox(feeds.listing(spark, files), feeds.settings(spark))


HEADER_CASES = [
    ("ok", HEADER, []),
    ("lower_full", HEADER[:3] + ["#exportMode:full"], []),
    ("odd_mode", HEADER[:3] + ["#exportMode:whatever"], []),
    ("my_key_label", [HEADER[0], "#myPRIMARYKEY:id"] + HEADER[2:], []),
    ("composite", [HEADER[0], "#primaryKey:id\x01n"] + HEADER[2:], []),
    ("short", HEADER[:3], ["short_header"]),
    ("short_with_record", HEADER[:3] + ["1\x01a\x011"], ["bad_label", "missing_comment_prefix"]),
    ("no_hash", [HEADER[0], "primaryKey:id"] + HEADER[2:], ["missing_comment_prefix"]),
    # Values are positional, so swapped lines also give a wrong key and wrong types.
    ("swapped", [HEADER[0], HEADER[2], HEADER[1], HEADER[3]],
     ["bad_label", "bad_primary_key", "type_count_mismatch", "unknown_type"]),
    ("two_colons", HEADER[:3] + ["#exportMode:FULL:x"], ["bad_label"]),
    ("type_count", [HEADER[0], HEADER[1], "#dbTypes:BIGINT\x01VARCHAR(20)", HEADER[3]], ["type_count_mismatch"]),
    ("widget", [HEADER[0], HEADER[1], "#dbTypes:BIGINT\x01WIDGET\x01INTEGER", HEADER[3]], ["unknown_type"]),
    ("lower_type", [HEADER[0], HEADER[1], "#dbTypes:bigint\x01varchar(20)\x01integer", HEADER[3]], []),
    ("empty_key", [HEADER[0], "#primaryKey:"] + HEADER[2:], ["bad_primary_key"]),
    ("unknown_key", [HEADER[0], "#primaryKey:nope"] + HEADER[2:], ["bad_primary_key"]),
    ("dup_column", ["#id\x01name\x01name", HEADER[1], HEADER[2], HEADER[3]], ["duplicate_column"]),
]


def test_header_rules(spark):
    files = [(f"/inbox/ready/2026-01-10/{name}/item",
              feeds.feed(lines + ([] if name.startswith("short") else ["1\x01a\x011"])))
             for name, lines, _ in HEADER_CASES]
    got = {r["path"].split("/")[4]: r["errors"] for r in inbox_of(spark, files).header_validation().collect()}
    assert got == {name: errors for name, _, errors in HEADER_CASES}


def test_header_values(spark):
    files = [("/inbox/ready/2026-01-10/a/item", feeds.feed(HEADER[:3] + ["#exportMode:full"] + ["1\x01a\x011"]))]
    row = inbox_of(spark, files).headers().first()
    assert row["columns"] == ["id", "name", "n"]
    assert row["primary_keys"] == ["id"]
    assert row["db_types"] == ["BIGINT", "VARCHAR(20)", "INTEGER"]
    assert row["export_mode"] == "FULL"
    assert row["table_name"] == "item"


# Dirty records under the header above; the expected values for the default and legacy inboxes.
BODY = [
    "1\x01plain\x0110",
    "2\x01two\nlines\x0120",
    '3\x01say "hi\x0130',
    "4\x01short",
    "5\x01long\x0150\x01extra",
    "6\x01C# minor\x0160",
    "7\x01NA\x0170",
    "8\x01\x01",
    "#trailer",
    "",
]
DEFAULT_ROWS = {(1, "plain", "10"), (2, "two\nlines", "20"), (3, 'say "hi', "30"), (4, "short", None),
                (6, "C# minor", "60"), (7, "NA", "70"), (8, None, None)}
LEGACY_ROWS = {(1, "plain", "10"), (2, "two\nlines", "20"), (3, 'say "hi', "30"), (4, "short", None),
               (6, "C", None), (7, None, "70"), (8, None, None)}


def staged_rows(inbox):
    vals = inbox.null_values().collect()
    rows = {}
    for r in vals:
        rows.setdefault((r["path"], r["record_no"]), {})[r["column_name"]] = r["value"]
    return {(int(v["id"]), v["name"], v["n"]) for v in rows.values()}


@pytest.mark.parametrize("end,last", [(D2 + "\n", True), (D2, True), (D2 + "\r\n", True), (D2 + "\n", False)])
def test_dirty_body_default(spark, end, last):
    files = [("/inbox/ready/2026-01-10/a/item", feeds.feed(HEADER + BODY, end=end, last=last))]
    assert staged_rows(inbox_of(spark, files)) == DEFAULT_ROWS


def test_dirty_body_pipe(spark):
    lines = [ln.replace(D1, "|") for ln in HEADER + BODY]
    files = [("/inbox/ready/pipe/2026-01-10/a/item", feeds.feed(lines))]
    assert staged_rows(inbox_of(spark, files)) == DEFAULT_ROWS


def test_dirty_body_legacy(spark):
    files = [("/inbox/ready/legacy/2026-01-10/a/item", feeds.feed(HEADER + BODY))]
    assert staged_rows(inbox_of(spark, files)) == LEGACY_ROWS


def test_row_counts_and_quarantine(spark):
    from feedloom.operators import feeds as feed_reports
    files = [("/inbox/ready/2026-01-10/a/item", feeds.feed(HEADER + BODY))]
    inbox = inbox_of(spark, files)
    counts = inbox.row_counts().first()
    assert (counts["records"], counts["skipped"], counts["long_rows"], counts["short_rows"], counts["staged"]) == \
        (10, 2, 1, 1, 7)
    reasons = {(r["record_no"], r["reason"]) for r in feed_reports.quarantine(inbox).collect()}
    assert reasons == {(9, "long_row")}


def test_scan_record_numbers(spark):
    files = [("/inbox/ready/2026-01-10/a/item", feeds.feed(HEADER + BODY))]
    rows = inbox_of(spark, files).scan().orderBy("record_no").collect()
    assert [r["record_no"] for r in rows] == list(range(5, 15))
    assert rows[1]["text"] == "2\x01two\nlines\x0120"
    assert rows[4]["fields"] == ["5", "long", "50", "extra"]


def test_cast_violations_and_exact_values(spark):
    body = ["x\x01a\x011", "2\x01" + "n" * 21 + "\x012", "9007199254740993\x01007\x013", "4\x01b\x01z"]
    files = [("/inbox/ready/2026-01-10/a/item", feeds.feed(HEADER + body))]
    bad = {(r["record_no"], r["column_name"], r["value"]) for r in inbox_of(spark, files).typed_cast().collect()}
    assert bad == {(5, "id", "x"), (6, "name", "n" * 21), (8, "n", "z")}


def test_invalid_utf8(spark):
    # Deliberately corrupted bytes, made up for the test.
    files = [("/inbox/ready/2026-01-10/a/item", feeds.feed(HEADER + ["1\x01a\x011"]) + b"\xc3\x28"),
             ("/inbox/ready/2026-01-10/b/item", feeds.feed(HEADER + ["1\x01a\x011"]))]
    got = {r["path"].split("/")[4]: r["valid_utf8"] for r in inbox_of(spark, files).utf8_check().collect()}
    assert got == {"a": False, "b": True}


def test_inventory_skips_marker_files(spark):
    files = [("/inbox/ready/2026-01-10/a/item", feeds.feed(HEADER)),
             ("/inbox/ready/2026-01-10/a/.item.tmp", feeds.feed(HEADER)),
             ("/inbox/ready/2026-01-10/a/_SUCCESS", b"")]
    assert [r["table_name"] for r in inbox_of(spark, files).inventory().collect()] == ["item"]


def test_dialect_longest_prefix(spark):
    files = [("/inbox/ready/pipe/2026-01-10/a/item", b""), ("/inbox/ready/2026-01-10/a/item", b""),
             ("/elsewhere/item", b"")]
    got = {r["path"]: r["inbox"] for r in inbox_of(spark, files).dialects().collect()}
    assert got == {"/inbox/ready/pipe/2026-01-10/a/item": "/inbox/ready/pipe/",
                   "/inbox/ready/2026-01-10/a/item": "/inbox/ready/"}


def test_quarantine_repeated_and_null_keys(spark):
    from feedloom.operators import feeds as feed_reports
    # Ids 7 and 007 are the same typed key; a key repeated three times and one null key.
    body = ["7\x01a\x011", "007\x01b\x012", "7\x01c\x013", "8\x01d\x014", "\x01e\x015", "9\x01f\x016"]
    files = [("/inbox/ready/2026-01-10/a/item", feeds.feed(HEADER + body))]
    reasons = {(r["record_no"], r["reason"]) for r in feed_reports.quarantine(inbox_of(spark, files)).collect()}
    assert reasons == {(5, "duplicate_key"), (6, "duplicate_key"), (7, "duplicate_key"), (9, "null_key")}
