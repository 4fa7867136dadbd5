"""Loader runs that go on from each other. All feeds are made up."""

from __future__ import annotations

import datetime as dt

import feeds
import pytest

from feedloom.plans.loader import LoadRun
from feedloom.plans.store import TableStore
from feedloom.sources.inbox import FeedInbox

HEAD = ["#id\x01v", "#primaryKey:id", "#dbTypes:BIGINT\x01VARCHAR(20)"]


def file(day: int, name: str, mode: str, rows: list[str]) -> tuple:
    content = feeds.feed(HEAD + [f"#exportMode:{mode}"] + rows)
    return f"/inbox/ready/{day}/{name}", dt.datetime(2026, 1, day, 23, 59), len(content), bytearray(content)


FILES = [file(5, "item", "DELTA", ["3\x01c"]), file(11, "other", "FULL", ["1\x01x"]), file(11, "item", "DELTA", ["z\x01z"]),
         file(12, "other", "DELTA", ["1\x01y", "2\x01z"]), file(26, "item", "DELTA", ["3\x01d"]), file(27, "item", "DELTA", ["9\x01bad key\x01"])]


@pytest.fixture
def made(spark, tmp_path):
    files = spark.createDataFrame(FILES, "path string, modification_time timestamp, length bigint, content binary")
    return TableStore(spark, str(tmp_path), {"item": spark.createDataFrame([(1, "a")], "id bigint, v string")}, {"item": ["id"]}), files


def rows(table):
    return sorted(map(tuple, table.collect()))


def test_weekly_runs_end_like_one_run(spark, made):
    store, files = made
    assert store.ledger().count() == store.versions().count() == 0
    store.load_by_week(files, feeds.settings(spark))
    monday = [dt.date(2026, 1, day) for day in (5, 12, 26)]
    assert rows(store.versions()) == [(monday[0], "item", 1, 1, 2, False), (monday[0], "other", 1, 1, 1, False),
                                      (monday[1], "other", 2, 1, 2, True), (monday[2], "item", 2, 1, 2, True)]
    at_once = LoadRun(FeedInbox(files, feeds.settings(spark)), store.first, {"item": ["id"]})
    for name, table in store.tables().items():
        assert rows(table) == rows(at_once.table_after(name))
    columns = ["path", "status", "staged", "inserted", "matched"]
    assert rows(store.ledger().select(*columns)) == rows(at_once.ledger().select(*columns))
    # Another store over the same folder knows all that; repeating a run changes nothing.
    again = TableStore(spark, store.root, store.first, {"item": ["id"]})
    assert again.load(files, feeds.settings(spark)) == 0 and again.commits().count() == store.commits().count()


def test_a_run_that_stops_changes_nothing(spark, made, monkeypatch):
    store, files = made
    first = files.where("modification_time < '2026-01-12'")
    store.load(first, feeds.settings(spark))
    before = rows(store.tables()["item"]), store.ledger().count()
    with monkeypatch.context() as broken:
        broken.setattr(LoadRun, "keys_of", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load(files, feeds.settings(spark))
    assert (rows(store.tables()["item"]), store.ledger().count()) == before
    assert store.load(files, feeds.settings(spark)) == 3
    assert rows(store.tables()["item"]) == [(1, "a"), (3, "d")] and store.ledger().count() == len(FILES)
