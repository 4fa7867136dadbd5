"""Snapshot and delta application on a small made-up table, through the whole loader run."""

from __future__ import annotations

import datetime as dt

import os
import re

import pytest

import feeds
from feedloom import jobs, session
from feedloom.operators.merge import apply_deltas
from feedloom.plans.loader import LoadRun
from feedloom.sources.inbox import FeedInbox

HEAD = ["#id\x01v", "#primaryKey:id", "#dbTypes:BIGINT\x01VARCHAR(20)"]


def file(mode: str, rows: list[str], header=HEAD, inbox="/inbox/ready/") -> bytes:
    return feeds.feed(header + [f"#exportMode:{mode}"] + rows)


def run_of(spark, files, base=((1, "a"), (2, "b"))):
    listing = feeds.listing(spark, [(f"/inbox/ready/2026-01-10/d{i}/item" if not p else p, c)
                                    for i, (p, c) in enumerate(files)])
    table = spark.createDataFrame(list(base), "id bigint, v string")
    return LoadRun(FeedInbox(listing, feeds.settings(spark)), {"item": table}, {"item": ["id"]})


def table_rows(run):
    return sorted(tuple(r) for r in run.table_after("item").collect())


def ledger_rows(run):
    return [(r["status"], r["reason"], r["staged"], r["inserted"], r["matched"]) for r in run.ledger().collect()]


def test_full_replaces(spark):
    run = run_of(spark, [(None, file("FULL", ["9\x01z"]))])
    assert table_rows(run) == [(9, "z")]
    assert ledger_rows(run) == [("finished", None, 1, 1, 0)]


def test_delta_update_and_ignore(spark):
    upd = run_of(spark, [(None, file("INCREMENTAL", ["2\x01B", "3\x01c"]))])
    assert table_rows(upd) == [(1, "a"), (2, "B"), (3, "c")]
    assert ledger_rows(upd) == [("finished", None, 2, 1, 1)]
    ign = run_of(spark, [("/inbox/ready/legacy/2026-01-10/d0/item", file("INCREMENTAL", ["2\x01B", "3\x01c"]))])
    assert table_rows(ign) == [(1, "a"), (2, "b"), (3, "c")]


def test_null_overwrites_and_omitted_column_keeps(spark):
    run = run_of(spark, [(None, file("INCREMENTAL", ["2\x01"]))])
    assert table_rows(run) == [(1, "a"), (2, None)]
    head = ["#id", "#primaryKey:id", "#dbTypes:BIGINT"]
    run = run_of(spark, [(None, file("INCREMENTAL", ["2", "5"], header=head))])
    assert table_rows(run) == [(1, "a"), (2, "b"), (5, None)]


@pytest.mark.parametrize("rows,reason", [(["3\x01c", "3\x01d"], "key_violation"), (["\x01x"], "key_violation"),
                                         ([], "no_records"), (["x\x01y"], "cast_violation")])
def test_failures_leave_table(spark, rows, reason):
    run = run_of(spark, [(None, file("INCREMENTAL", rows))])
    assert table_rows(run) == [(1, "a"), (2, "b")]
    assert ledger_rows(run)[0][:2] == ("failed", reason)


def test_unknown_column_and_missing_table(spark):
    head = ["#id\x01v\x01w", "#primaryKey:id", "#dbTypes:BIGINT\x01VARCHAR(20)\x01INTEGER"]
    run = run_of(spark, [(None, file("INCREMENTAL", ["3\x01c\x011"], header=head)),
                         ("/inbox/ready/2026-01-10/x/other", file("INCREMENTAL", ["1\x01a"]))])
    assert [r[:2] for r in ledger_rows(run)] == [("failed", "unknown_column"), ("failed", "missing_table")]
    assert table_rows(run) == [(1, "a"), (2, "b")]


def test_full_changes_schema_for_later_deltas(spark):
    head = ["#id\x01v\x01w", "#primaryKey:id", "#dbTypes:BIGINT\x01VARCHAR(20)\x01INTEGER"]
    run = run_of(spark, [(None, file("FULL", ["7\x01g\x011"], header=head)),
                         (None, file("INCREMENTAL", ["7\x01h\x012", "8\x01i\x013"], header=head))])
    assert ledger_rows(run) == [("finished", None, 1, 1, 0), ("finished", None, 2, 1, 1)]
    assert table_rows(run) == [(7, "h", 2), (8, "i", 3)]


def test_deltas_apply_in_time_order_and_twice_is_idempotent(spark):
    first = file("INCREMENTAL", ["3\x01c"])
    second = file("INCREMENTAL", ["3\x01d"])
    run = run_of(spark, [(None, first), (None, second)])
    assert table_rows(run) == [(1, "a"), (2, "b"), (3, "d")]
    again = run_of(spark, [(None, first), (None, second), (None, first), (None, second)])
    assert table_rows(again) == table_rows(run)


def test_composite_key_merge_keeps_repeated_rows(spark):
    head = ["#g\x01a\x01p", "#primaryKey:g\x01a", "#dbTypes:BIGINT\x01BIGINT\x01INTEGER"]
    listing = feeds.listing(spark, [("/inbox/ready/2026-01-10/d0/link", file("INCREMENTAL", ["1\x012\x011", "1\x013\x010"],
                                                                              header=head))])
    base = spark.createDataFrame([(1, 2, 0), (1, 2, 0), (2, 2, 1)], "g bigint, a bigint, p int")
    run = LoadRun(FeedInbox(listing, feeds.settings(spark)), {"link": base}, {"link": ["g", "a"]})
    assert sorted(tuple(r) for r in run.table_after("link").collect()) == [(1, 2, 1), (1, 2, 1), (1, 3, 0), (2, 2, 1)]


def test_legacy_full_side_effect_and_value_inference(spark):
    rules = spark.createDataFrame([("/", "\x01", "\x02", "#", ["", "NA"], True, "ignore")],
                                  "inbox string, field_delimiter string, record_delimiter string, comment_char string, "
                                  "null_tokens array<string>, inline_comments boolean, on_match string")
    files = [("/inbox/ready/2026-01-10/d0/item", file("FULL", ["3\x01c", "3\x01d"])),
             ("/inbox/ready/2026-01-10/d1/item", file("INCREMENTAL", ["4\x01007", "5\x01010"])),
             ("/inbox/ready/2026-01-10/d2/item", file("INCREMENTAL", ["4\x01x"]))]
    listing = feeds.listing(spark, files)
    table = spark.createDataFrame([(1, "a")], "id bigint, v string")
    run = LoadRun(FeedInbox(listing, rules, infer_values=True), {"item": table}, {"item": ["id"]}, legacy=True)
    assert [r[:2] for r in ledger_rows(run)] == [("failed", "key_violation"), ("finished", None),
                                                ("finished", None)]
    # The failed snapshot still replaced the table; the all-digit column lost its leading zeros;
    # the last delta only inserts, so key 4 keeps its first value.
    assert table_rows(run) == [(3, "c"), (3, "d"), (4, "7"), (5, "10")]


def test_small_delta_leaves_the_table_in_place(spark):
    base = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 2), (None, "n", 0)], "id bigint, v string, w int")
    rows = [(2, None, None, True, False, 1, True), (2, "x", 9, True, True, 2, False), (3, "c", None, True, False, 3, False),
            (3, "d", 4, True, True, 4, True), (3, None, None, False, False, 5, True)]
    deltas = spark.createDataFrame(rows, "id bigint, v string, w int, _has_v boolean, _has_w boolean, _seq long, _update boolean")
    merged = apply_deltas(base, deltas, ["id"], ["id", "v", "w"])
    assert sorted(map(tuple, merged.collect()), key=str) == [(1, "a", 1), (1, "a", 1), (2, None, 2), (3, "d", 4), (None, "n", 0)]
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin .*LeftOuter", plan) and not re.search(r"SortMergeJoin .*LeftOuter", plan)
    inserted = apply_deltas(base, deltas, ["id"], ["id", "v", "w"], mode="ignore").collect()
    assert sorted(map(tuple, inserted), key=str) == [(1, "a", 1), (1, "a", 1), (2, "b", 2), (3, "c", None), (None, "n", 0)]


def test_loading_leaves_no_staging_data(spark, data_root):
    folder = session.checkpoint_dir(spark).removeprefix("file:") + "/stash"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    ledger = jobs.load_inbox(spark, f"{data_root}/sf0.001")
    assert ledger.count() > 0 and jobs.merge_upsert(spark, f"{data_root}/sf0.001").count() > 0
    assert set(os.listdir(folder)) == before


def test_staging_data_goes_after_a_failure(spark):
    with pytest.raises(ZeroDivisionError), session.stashes_removed(spark):
        kept = session.stash(spark.range(3), "numbers")
        path = kept.inputFiles()[0].removeprefix("file://")
        assert os.path.exists(path)
        1 / 0
    assert not os.path.exists(path)
