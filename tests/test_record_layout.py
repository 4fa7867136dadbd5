"""Records of an inbox are laid out so that a step reads only those it needs. All feeds here are made up for the test."""

from __future__ import annotations

import datetime as dt

import feeds
from support import most_rows
from feedloom import jobs
from feedloom.operators.keys import with_keys
from feedloom.plans.loader import LoadRun
from feedloom.plans.store import TableStore
from feedloom.sources.inbox import FeedInbox


def _file(rows: int) -> bytes:
    return feeds.feed([*feeds.HEADER, *[f"{i}\x01name\x011" for i in range(rows)]])


def test_a_table_is_loaded_without_reading_records_of_others(spark):
    files = feeds.listing(spark, [("/inbox/ready/2026-01-10/d0/small", _file(3)), ("/inbox/ready/2026-01-10/d0/large", _file(500))])
    small = FeedInbox(files, feeds.settings(spark)).materialize().staged_for("small")
    assert most_rows(small) <= 3 and small.count() == 3


def test_inferred_kinds_are_found_once(spark):
    files = feeds.listing(spark, [("/inbox/ready/2026-01-10/d0/small", _file(3)), ("/inbox/ready/2026-01-10/d0/large", _file(500))])
    small = FeedInbox(files, feeds.settings(spark), infer_values=True).materialize().staged_for("small")
    assert most_rows(small) <= 3 and small.count() == 3


def test_a_weekly_run_reads_only_its_week(spark, tmp_path, monkeypatch):
    old = feeds.listing(spark, [(f"/inbox/ready/2026-01-05/d{i}/item", _file(1)) for i in range(40)], dt.datetime(2026, 1, 5))
    new = feeds.listing(spark, [("/inbox/ready/2026-01-14/d0/item", _file(1))], dt.datetime(2026, 1, 14))
    read = {}
    monkeypatch.setattr(TableStore, "load", lambda self, files, settings, week: read.update({str(week): most_rows(files)}))
    table = f"{tmp_path}/feed_files.parquet"
    old.unionByName(new).coalesce(1).write.parquet(table)
    TableStore(spark, f"{tmp_path}/store", {}).load_by_week(spark.read.parquet(table), feeds.settings(spark))
    assert read == {"2026-01-05": 40, "2026-01-12": 1}


def test_a_record_is_split_once_however_many_columns_and_keys_it_has(spark):
    inbox = FeedInbox(feeds.listing(spark, [("/inbox/ready/2026-01-10/d0/item", _file(3))]), feeds.settings(spark)).materialize()
    typed = with_keys(inbox.staged).select("key_canon", "key_vals", "raw_vals")
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert sorted(row["key_canon"][0] for row in typed.collect()) == ["0", "1", "2"]


def test_quarantine_frames_files_once(spark, tmp_path, monkeypatch):
    feeds.listing(spark, [("/inbox/ready/2026-01-10/d0/item", _file(3))]).write.parquet(f"{tmp_path}/feed_files.parquet")
    feeds.settings(spark).write.parquet(f"{tmp_path}/inbox_settings.parquet")
    plans, quarantine = [], jobs.feeds.quarantine

    def watched(inbox):
        plans.append(inbox.records._jdf.queryExecution().optimizedPlan().toString())
        return quarantine(inbox)

    monkeypatch.setattr(jobs.feeds, "quarantine", watched)
    assert jobs.feed_quarantine(spark, str(tmp_path)).count() == 0
    assert "content" not in plans[0]


def test_loader_splits_records_once(spark):
    inbox = FeedInbox(feeds.listing(spark, [("/inbox/ready/2026-01-10/d0/item", _file(3))]), feeds.settings(spark))
    run = LoadRun(inbox, {})
    plan = run.inbox.staged.select("vals", "key_canon")._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in plan
    assert run.inbox.staged.count() == 3
