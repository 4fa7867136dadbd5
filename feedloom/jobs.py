"""Named jobs: each reads the tables it needs from ``data_dir`` and returns the result DataFrame.

``data_dir`` holds one ``<table>.parquet`` per table (the catalog tables, the inbox listing
``feed_files``, the per-inbox rules ``inbox_settings`` and the ledger ``load_history``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import tables
from feedloom.operators import albums, approx, catalog, classify, entities, feeds, graph, hierarchy, keys, links, names
from feedloom.plans import audit, history, ledger, loader, repair, sinks, snapshots
from feedloom.plans.database import Database, column_report, load_database
from feedloom.plans.loader import LoadRun
from feedloom.plans.store import TableStore
from feedloom.session import at_once, new_run_id, stashes_removed, warehouse_dir
from feedloom.sources.inbox import FeedInbox
from feedloom.streaming import arrivals, loader_stream


_LOG = logging.getLogger(__name__)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.load(spark, data_dir, name)


def inbox(spark: SparkSession, data_dir: str) -> FeedInbox:
    """The inbox listing and its reading rules stored in ``data_dir``."""
    return FeedInbox(_t(spark, data_dir, "feed_files"), _t(spark, data_dir, "inbox_settings"))


# --- catalog reports -------------------------------------------------------------------------

def placeholder_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.placeholder_artists(_t(spark, data_dir, "artist"))


def artists_by_parent_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.artists_by_parent_genre(_t(spark, data_dir, "artist"), _t(spark, data_dir, "genre_artist"),
                                           _t(spark, data_dir, "genre"))


def artist_count_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.artist_count_by_genre(_t(spark, data_dir, "genre"), _t(spark, data_dir, "genre_artist"))


def avg_genres_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.avg_genres_per_artist(_t(spark, data_dir, "artist"), _t(spark, data_dir, "genre_artist"))


def duplicate_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.duplicate_genre_names(_t(spark, data_dir, "genre"))


def genre_parentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.genre_parentage(_t(spark, data_dir, "genre"))


def genre_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.genre_roots(_t(spark, data_dir, "genre"))


def genre_depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.genre_depth_histogram(_t(spark, data_dir, "genre"))


def genre_dangling_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.genre_dangling_parents(_t(spark, data_dir, "genre"))


def genre_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.genre_cycles(_t(spark, data_dir, "genre"))


def genre_subtree_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.genre_subtree_artist_counts(_t(spark, data_dir, "genre"), _t(spark, data_dir, "genre_artist"))


def artist_primary_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.artist_primary_anomalies(_t(spark, data_dir, "artist"), _t(spark, data_dir, "genre_artist"))


def artists_without_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.artists_without_genre(_t(spark, data_dir, "artist"), _t(spark, data_dir, "genre_artist"))


def genre_artist_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.genre_artist_orphans(_t(spark, data_dir, "genre_artist"), _t(spark, data_dir, "artist"),
                                      _t(spark, data_dir, "genre"))


def genre_artist_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.genre_artist_duplicates(_t(spark, data_dir, "genre_artist"))


def duplicate_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.duplicate_artist_names(_t(spark, data_dir, "artist"))


def duplicate_artist_names_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.duplicate_artist_names_ci(_t(spark, data_dir, "artist"))


def artist_count_by_genre_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.artist_count_by_genre_ci(_t(spark, data_dir, "genre"), _t(spark, data_dir, "genre_artist"))


def album_counts_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return albums.album_counts_by_artist(_t(spark, data_dir, "album"), _t(spark, data_dir, "artist"))


def albums_by_primary_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return albums.albums_by_primary_genre(_t(spark, data_dir, "album"), _t(spark, data_dir, "genre_artist"),
                                          _t(spark, data_dir, "genre"))


def genre_release_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return albums.genre_release_trend(_t(spark, data_dir, "album"), _t(spark, data_dir, "genre_artist"))


def top_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return albums.top_artists_per_genre(_t(spark, data_dir, "genre_artist"), _t(spark, data_dir, "album"))


def upc_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return albums.upc_conflicts(_t(spark, data_dir, "album"))


def album_price_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return albums.album_price_by_genre(_t(spark, data_dir, "album"), _t(spark, data_dir, "genre_artist"))


def placeholder_album_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return albums.placeholder_album_share(_t(spark, data_dir, "album"), _t(spark, data_dir, "artist"))


# --- feed inbox ------------------------------------------------------------------------------

def feed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).inventory()


def feed_dialect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).dialects()


def feed_utf8_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).utf8_check()


def feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).headers()


def feed_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).header_validation()


def feed_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).column_catalog()


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).scan()


def feed_skip_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).skip_comments()


def feed_drop_long_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).drop_long_rows()


def feed_pad_short_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).pad_short_rows()


def feed_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).null_values()


def feed_typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).typed_cast()


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox(spark, data_dir).row_counts()


# --- loading ---------------------------------------------------------------------------------

def _run(spark: SparkSession, data_dir: str, files: DataFrame | None = None, only: str | None = None) -> LoadRun:
    """A loader run over the stored inbox. With ``only``, just that table's files are read:
    files of other tables never change it, so the others need not be framed or checked."""
    listing = files if files is not None else _t(spark, data_dir, "feed_files")
    if only is not None:
        listing = listing.where(F.regexp_extract("path", r"[^/]*$", 0) == only)
    return LoadRun(FeedInbox(listing, _t(spark, data_dir, "inbox_settings")), tables.load_catalog(spark, data_dir))


def feed_apply_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return loader.apply_order(inbox(spark, data_dir).inventory()).select("path", "table_name", "seq", "table_seq")


def load_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated typed keys per file, among files without cast violations."""
    feeds_in = inbox(spark, data_dir)
    bad_cast = feeds_in.typed_cast().select("path").distinct()
    return keys.key_violations(feeds_in.staged.join(bad_cast, "path", "left_anti"))


def load_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole loader run: write every table's new version, then append the run's ledger rows."""
    with stashes_removed(spark):
        return _apply(_run(spark, data_dir))


def _apply(run: LoadRun) -> DataFrame:
    run_id = new_run_id()
    at_once([lambda name=name: sinks.write_version(run.table_after(name), name, run_id) for name in run.table_names()])
    ledger = sinks.write_version(run.ledger(), "load_ledger_run", run_id)
    sinks.append_rows(ledger, "load_ledger")
    return ledger


def load_inbox_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A loader run over the files that the ledger doesn't list yet; returns their ledger rows."""
    files = loader.restart_listing(_t(spark, data_dir, "feed_files"), _t(spark, data_dir, "load_history"))
    with stashes_removed(spark):
        return _apply(_run(spark, data_dir, files))


def load_weekly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox week by week, each run going on from the tables and the ledger of the one before.

    Returns every version that the runs made of a table: its week, rows and number of files.
    """
    store = TableStore(spark, f"{warehouse_dir(spark)}/weekly-{new_run_id()}", tables.load_catalog(spark, data_dir))
    store.load_by_week(_t(spark, data_dir, "feed_files"), _t(spark, data_dir, "inbox_settings"))
    return store.versions().select(F.col("period").alias("week_start"), "table_name", "version", "files", "rows", "is_current")


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier ledger rows plus the rows of a restarted run; new rows are appended, never rewritten."""
    history = _t(spark, data_dir, "load_history")
    new_rows = load_inbox_restart(spark, data_dir)
    return history.select(*loader.LEDGER_COLUMNS).unionByName(new_rows.select(*loader.LEDGER_COLUMNS))


def artist_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, only="artist").table_after("artist")


def genre_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, only="genre").table_after("genre")


def genre_artist_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, only="genre_artist").table_after("genre_artist")


def album_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, only="album").table_after("album")


def genre_parentage_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.genre_parentage(_run(spark, data_dir, only="genre").table_after("genre"))


def artist_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-02-15 00:00:00") -> DataFrame:
    files = loader.as_of_listing(_t(spark, data_dir, "feed_files"), as_of)
    return _run(spark, data_dir, files, only="artist").table_after("artist")


def artist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every artist with the period in which it was valid, written as a table."""
    with stashes_removed(spark):
        return sinks.write_version(history.table_history(_run(spark, data_dir, only="artist"), "artist"), "artist_history")


def _tables_after(run: LoadRun) -> dict[str, DataFrame]:
    """All tables as the run leaves them, written as new versions."""
    names, run_id = run.table_names(), new_run_id()
    written = at_once([lambda name=name: sinks.write_version(run.table_after(name), name, run_id) for name in names])
    return dict(zip(names, written))


def load_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which references between the catalog tables the load broke or mended."""
    with stashes_removed(spark):
        return audit.reference_check(tables.load_catalog(spark, data_dir), _tables_after(_run(spark, data_dir)))


def inbox_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog values on which the feeds of different inboxes disagree."""
    with stashes_removed(spark):
        return sinks.write_version(audit.inbox_disagreements(_run(spark, data_dir)), "inbox_disagreements")


def failed_feeds_to_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds whose last load attempt failed, why, and whether they must be delivered again."""
    return audit.feeds_to_resend(inbox(spark, data_dir).inventory(), _t(spark, data_dir, "load_history"))


def repair_failed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write corrected copies of the feeds that failed on bad records into a new folder of the warehouse."""
    with stashes_removed(spark):
        folder = f"{warehouse_dir(spark)}/corrected_feeds/{new_run_id()}"
        return sinks.write_version(repair.corrected_feeds(_run(spark, data_dir), folder), "repair_failed_feeds")


def catalog_change_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox and write feeds that bring a copy of the old catalog to the new state."""
    with stashes_removed(spark):
        run = _run(spark, data_dir)
        folder = f"{warehouse_dir(spark)}/change_feeds/{new_run_id()}"
        return sinks.write_version(repair.change_feeds(run, _tables_after(run), folder), "catalog_change_feeds")


def merge_duplicate_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge entries that stand for the same artist; writes the tables with only the kept entries."""
    artist, links, album = (_t(spark, data_dir, name) for name in ("artist", "genre_artist", "album"))
    kept, run_id = sinks.write_version(entities.kept_artists(artist, links), "kept_artists"), new_run_id()
    merged = entities.merged_tables(kept, artist, links, album)
    at_once([lambda name=name: sinks.write_version(merged[name], f"merged_{name}", run_id) for name in merged])
    return entities.merge_report(kept, links, album)


def load_full_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist table replaced by its newest loadable snapshot, written as a new table version."""
    with stashes_removed(spark):
        return sinks.write_version(snapshots.full_replace(_run(spark, data_dir, only="artist"), "artist"), "artist")


def merge_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merged(spark, data_dir, "artist", "ignore")


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merged(spark, data_dir, "artist", "update")


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merged(spark, data_dir, "genre_artist", "update")


def _merged(spark: SparkSession, data_dir: str, table: str, mode: str) -> DataFrame:
    """A table with its delta files merged in, written as a new table version."""
    with stashes_removed(spark):
        return sinks.write_version(snapshots.merge_deltas(_run(spark, data_dir, only=table), table, mode), table)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.snapshot_diff(_run(spark, data_dir, only="artist"), "artist")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad records with their reasons, written to a table kept for inspection."""
    with stashes_removed(spark):
        return sinks.write_version(feeds.quarantine(inbox(spark, data_dir).materialize()), "feed_quarantine")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.schema_drift(inbox(spark, data_dir), tables.load_catalog(spark, data_dir))


def feed_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.duplicate_deliveries(inbox(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.column_profile(inbox(spark, data_dir))


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_summary(_t(spark, data_dir, "load_history"))


# --- more catalog analytics ------------------------------------------------------------------

def genre_artist_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated link table, written as a new table version."""
    return sinks.write_version(links.genre_artist_dedup(_t(spark, data_dir, "genre_artist")), "genre_artist_dedup")


def artist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denormalised artist profile, written as a new table version."""
    result = albums.artist_profile(_t(spark, data_dir, "artist"), _t(spark, data_dir, "genre_artist"),
                                   _t(spark, data_dir, "genre"), _t(spark, data_dir, "album"))
    return sinks.write_version(result, "artist_profile")


def artist_primary_genre_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.artist_primary_genre_path(_t(spark, data_dir, "artist"), _t(spark, data_dir, "genre_artist"),
                                               _t(spark, data_dir, "genre"))


def genre_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.genre_pair_cooccurrence(_t(spark, data_dir, "genre_artist"))


def artist_genre_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.artist_genre_components(_t(spark, data_dir, "genre_artist"))


def approx_artist_count_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_artist_count_by_genre(_t(spark, data_dir, "genre"), _t(spark, data_dir, "genre_artist"))


def approx_genres_per_artist_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_genres_per_artist_quantiles(_t(spark, data_dir, "artist"),
                                                     _t(spark, data_dir, "genre_artist"))


def sample_genre_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_genre_artist(_t(spark, data_dir, "genre_artist"))


def near_duplicate_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.near_duplicate_artist_names(_t(spark, data_dir, "artist"))


def placeholder_artist_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted placeholder flags; held-out precision and recall are logged."""
    predictions, metrics = classify.placeholder_artist_classifier(_t(spark, data_dir, "artist"))
    report = metrics.first()
    _LOG.info("placeholder classifier held-out precision=%s recall=%s", report["precision"], report["recall"])
    return predictions


# Declared types of the artist table in the relational database.
ARTIST_SQL_TYPES = {"artist_id": "BIGINT", "name": "VARCHAR(1000)", "is_actual_artist": "INTEGER", "view_url": "VARCHAR(1000)"}

JDBC_URL_CONF = "spark.feedloom.jdbc.url"


def _database(spark: SparkSession) -> Database:
    """The database named by ``spark.feedloom.jdbc.url``; a local session without it gets an embedded in-memory one
    that only this process sees."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    if not url:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {JDBC_URL_CONF} to the target database")
        url = f"jdbc:derby:memory:feedloom_{new_run_id()};create=true"
    return Database(spark, url)


def load_jdbc_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loaded artist table to a relational database and read it back."""
    database = _database(spark)
    with stashes_removed(spark):
        database.replace("artist", _run(spark, data_dir, only="artist").table_after("artist"), ARTIST_SQL_TYPES, ["artist_id"])
    return database.read("artist")


def load_inbox_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole inbox into a relational database; reports the columns of all tables as read back from it."""
    database = _database(spark)
    with stashes_removed(spark):
        load_database(_run(spark, data_dir), database)
    return column_report({name: database.read(name) for name in database.table_names()})


# --- streaming -------------------------------------------------------------------------------

def feed_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.run_arrival_windows(spark, f"{data_dir.rstrip('/')}/feed_files.parquet")


def load_inbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = loader_stream.stream_listing(spark, f"{data_dir.rstrip('/')}/feed_files.parquet")
    runner = loader_stream.StreamingLoader(spark, _t(spark, data_dir, "inbox_settings"),
                                           tables.load_catalog(spark, data_dir))
    return runner.run(stream)


# Reading rules of the original loader: one dialect for every file, a '#' anywhere starts a
# comment, the CSV reader's default null words, and deltas that only insert new keys.
LEGACY_NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                      "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def load_inbox_legacy_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader with the original tool's quirks: fixed reading rules for every file, value type
    inference per file column, insert-only deltas, and FULL files that replace their table even
    when they then fail on keys or for having no records. Returns the run's ledger."""
    rules = spark.createDataFrame(
        [("/", "\x01", "\x02", "#", LEGACY_NULL_TOKENS, True, "ignore")],
        "inbox string, field_delimiter string, record_delimiter string, comment_char string, "
        "null_tokens array<string>, inline_comments boolean, on_match string")
    feeds_in = FeedInbox(_t(spark, data_dir, "feed_files"), rules, infer_values=True)
    with stashes_removed(spark):
        run = LoadRun(feeds_in, tables.load_catalog(spark, data_dir), legacy=True)
        names, run_id = run.table_names(), new_run_id()
        at_once([lambda name=name: sinks.write_version(run.table_after(name), "legacy_" + name, run_id) for name in names])
        return sinks.write_version(run.ledger(), "legacy_load_ledger", run_id)
