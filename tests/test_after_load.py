"""Jobs that judge or pass on what a load did, against plain Python over the file-at-a-time loader."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb
import feeds
import loader_reference
import pytest
from support import assert_rows_equal, rows_of, sorted_rows

from feedloom import jobs, tables
from feedloom.operators import entities
from feedloom.plans import audit, repair
from feedloom.plans.loader import LoadRun
from feedloom.sources.folder import FolderInbox
from feedloom.sources.inbox import FeedInbox


@pytest.fixture(scope="module")
def run(spark, sf001):
    return jobs._run(spark, sf001)


@pytest.fixture(scope="module")
def after(run):
    return {name: run.table_after(name).checkpoint() for name in run.table_names()}


def test_references(spark, sf001, run, after):
    states = loader_reference.load(sf001)[0], {name: {"rows": [r.asDict() for r in t.collect()]} for name, t in run.tables.items()}
    want = []
    for table, column, referred, key in audit.REFERENCES:
        now, was = ([r.get(column) for r in s[table]["rows"] if r.get(column) is not None] for s in states)
        new_keys, old_keys = ({r[key] for r in s[referred]["rows"]} for s in states)
        want.append((table, column, sum(v not in old_keys for v in was), sum(v not in new_keys for v in now), len(now),
                     len({v for v in now if v not in new_keys and v in old_keys})))
    assert_rows_equal(rows_of(audit.reference_check(run.tables, after)), sorted_rows(want))


def test_disagreements(spark):
    # Three made-up inboxes deliver the same keys.
    head = ["#id\x01v\x01n", "#primaryKey:id", "#dbTypes:BIGINT\x01TEXT\x01INTEGER", "#exportMode:DELTA"]
    base = "/inbox/ready/{}2026-01-10/{}/item"
    files = [(base.format("", 1), feeds.feed(head + ["1\x01a\x017", "2\x01b\x01", "3\x01c\x01"])),
             (base.format("legacy/", 2), feeds.feed(head + ["01\x01a\x01007", "2\x01B\x015", "3\x01NA\x01"])),
             (base.format("pipe/", 3), feeds.feed([line.replace("\x01", "|") for line in head + ["2\x01b\x016", "4\x01x\x01"]])),
             (base.format("", 4), feeds.feed(["#id\x01v", *head[1:2], "#dbTypes:BIGINT\x01TEXT", head[3], "1\x01z"]))]
    table = spark.createDataFrame([(1, "a", 1)], "id bigint, v string, n int")
    run = LoadRun(FeedInbox(feeds.listing(spark, files), feeds.settings(spark)), {"item": table}, {"item": ["id"]})
    assert rows_of(audit.inbox_disagreements(run)) == sorted_rows([
        ("item", "1", "v", 2, 2, "/inbox/ready/"), ("item", "2", "v", 3, 2, "/inbox/ready/pipe/"), ("item", "2", "n", 2, 2, "/inbox/ready/pipe/")])


@pytest.mark.parametrize("case", ["sf0.1", "odd"])
def test_feeds_to_resend(spark, data_root, case):
    folder, con = f"{data_root}/{case}", duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("load_history", "feed_files"):
        con.execute(f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')")
    got = rows_of(jobs.failed_feeds_to_resend(spark, folder))
    assert_rows_equal(got, sorted_rows(con.execute(audit.FEEDS_TO_RESEND_SQL).fetchall()))
    assert got or case == "odd"


def rules(spark, folder, run):
    """The reading rules of ``run`` for copies of its files under ``folder``."""
    return run.inbox.settings.selectExpr(f"concat('{folder}', inbox) AS inbox", *[c for c in run.inbox.settings.columns if c != "inbox"])


def test_corrected_feeds_load(spark, run, tmp_path):
    told = {r["path"]: r for r in repair.corrected_feeds(run, str(tmp_path)).collect()}
    outcomes = {r["path"]: r for r in run.outcomes.where("reason IN ('cast_violation', 'key_violation')").collect()}
    assert told.keys() == outcomes.keys() and len(told) > 1
    assert all((r["staged"], r["reason"]) == (outcomes[path]["staged"], outcomes[path]["reason"]) and r["removed"] > 0 for path, r in told.items())
    again = LoadRun(FolderInbox(spark, str(tmp_path), rules(spark, str(tmp_path), run)), run.tables)
    copies = {r["path"].removeprefix(str(tmp_path)): r for r in again.outcomes.collect()}
    assert {path: r["staged"] for path, r in copies.items()} == {path: r["kept"] for path, r in told.items() if r["kept"]}
    assert not {r["reason"] for r in copies.values()} & {"cast_violation", "key_violation", "no_records"}


def test_corrected_records(spark, tmp_path):
    rows = ["1\x01a\x015", "x\x01b\x011", "2\x01c\x01", "02\x01c\x01", "3\x01d\x011", "3\x01e\x011", "\x01f\x011", "4\x01g # h"]
    run = LoadRun(FeedInbox(feeds.listing(spark, [("/inbox/ready/2026-01-10/item", feeds.feed(feeds.HEADER + rows))]), feeds.settings(spark)), {})
    assert [tuple(r)[3:] for r in repair.corrected_feeds(run, str(tmp_path)).collect()] == [(8, 5, 3)]
    assert (tmp_path / "inbox/ready/2026-01-10/item").read_bytes() == feeds.feed(feeds.HEADER + [rows[0], rows[2], rows[7]])


def test_change_feeds_bring_a_copy_up_to_date(spark, run, after, tmp_path):
    records = repair.change_feeds(run, after, str(tmp_path)).collect()
    assert records and all(r["export_mode"] in ("FULL", "INCREMENTAL") for r in records)
    settings = run.inbox.settings.where("inbox = '/inbox/ready/'").withColumn("inbox", run.inbox.settings["inbox"].substr(1, 1))
    replay = LoadRun(FolderInbox(spark, str(tmp_path), settings), run.tables)
    assert {r["status"] for r in replay.outcomes.collect()} == {"finished"}
    for name, table in after.items():
        assert_rows_equal(rows_of(replay.table_after(name)), rows_of(table.distinct() if name in {r["table_name"] for r in records if r["export_mode"] == "FULL"} else table))


def test_merging_artists(spark):
    artist = spark.createDataFrame([(1, "Zoë"), (2, " zoe"), (3, "ZOE"), (4, "zoe"), (5, None), (6, None), (7, "Max")], "artist_id long, name string")
    links = spark.createDataFrame([(10, 1, 0), (10, 2, 1), (11, 2, None), (11, 3, 0), (12, 4, 1), (12, 5, 1), (12, 6, 1), (10, 7, 1), (11, 99, 1)],
                                  "genre_id long, artist_id long, is_primary int")
    album = spark.createDataFrame([(1, 1), (2, 3), (3, 3), (4, 7), (5, None), (6, 99)], "album_id long, artist_id long")
    kept = entities.kept_artists(artist, links)
    assert rows_of(entities.merge_report(kept, links, album)) == sorted_rows(
        [(1, 1, 3, 3, 2), (2, 1, 3, 3, 2), (3, 1, 3, 3, 2), (4, 4, 1, 0, 1), (5, 5, 1, 0, 1), (6, 6, 1, 0, 1), (7, 7, 1, 1, 1)])
    merged = entities.merged_tables(kept, artist, links, album)
    assert rows_of(merged["album"]) == sorted_rows([(1, 1), (2, 1), (3, 1), (4, 7), (5, None), (6, 99)])
    assert rows_of(merged["genre_artist"].where("artist_id = 1")) == sorted_rows([(10, 1, 1), (11, 1, 0)])
    again = entities.kept_artists(merged["artist"], merged["genre_artist"])
    assert again.where("artist_id <> kept_id").count() == 0 and again.count() == 5


def test_merging_artists_of_the_catalog(spark, sf001):
    artist, links, _ = (tables.load(spark, sf001, name) for name in ("artist", "genre_artist", "album"))
    kept = entities.kept_artists(artist, links)
    assert kept.count() == artist.count() and kept.where("kept_id < artist_id").count() > 0
