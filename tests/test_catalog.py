"""The catalog reports on a small hand-written catalog (names and ids made up for the test)."""

from __future__ import annotations

import pytest

from feedloom.operators import catalog, hierarchy

ARTISTS = [(100, "Ada", 1, "u/100"), (101, "Bo", 1, "u/101"), (102, "Various Artists", 0, "u/102"),
           (103, "Cy", 1, "u/103"), (104, "Di", None, "u/104")]
GENRES = [(1, None, "Music"), (2, 1, "Rock"), (3, 2, "Punk"), (4, None, "Video"), (10, 4, "Rock"),
          (11, 99, "Orphan"), (12, 1, "Unused")]
LINKS = [(2, 100, 1), (10, 100, 0), (3, 100, 0), (3, 101, 1), (1, 103, 1), (2, 102, 1), (10, 999, 1)]


@pytest.fixture(scope="module")
def cat(spark):
    artist = spark.createDataFrame(ARTISTS, "artist_id bigint, name string, is_actual_artist int, view_url string")
    genre = spark.createDataFrame(GENRES, "genre_id bigint, parent_id bigint, name string")
    links = spark.createDataFrame(LINKS, "genre_id bigint, artist_id bigint, is_primary int")
    return artist, genre, links


def test_placeholders(cat):
    artist, _, _ = cat
    assert [tuple(r) for r in catalog.placeholder_artists(artist).collect()] == [("Various Artists", 102)]


def test_artists_by_parent_genre_sorted(cat):
    artist, genre, links = cat
    rows = [tuple(r) for r in catalog.artists_by_parent_genre(artist, links, genre).collect()]
    assert rows == [("Music", "Rock", "Ada", "u/100"), ("Rock", "Punk", "Bo", "u/101")]


def test_artist_count_by_genre(cat):
    _, genre, links = cat
    rows = [tuple(r) for r in catalog.artist_count_by_genre(genre, links).collect()]
    assert rows == [("Music", 1), ("Punk", 2), ("Rock", 3)]


def test_avg_genres_per_artist(cat, spark):
    artist, _, links = cat
    assert catalog.avg_genres_per_artist(artist, links).first()[0] == 1.5
    more = links.unionByName(spark.createDataFrame([(3, 101, 0)], links.schema))
    assert catalog.avg_genres_per_artist(artist, more).first()[0] == 1.75


def test_duplicate_genre_names(cat):
    _, genre, _ = cat
    assert [tuple(r) for r in catalog.duplicate_genre_names(genre).collect()] == [("Rock", 2, "2,10")]


def test_genre_parentage(cat):
    _, genre, _ = cat
    rows = [tuple(r) for r in hierarchy.genre_parentage(genre).collect()]
    assert sorted(rows) == sorted([
        (1, "Music", 0, "Music"), (11, "Orphan", 1, "Orphan"), (3, "Punk", 2, "Punk --> Rock --> Music"),
        (2, "Rock", 1, "Rock --> Music"), (10, "Rock", 1, "Rock --> Video"), (12, "Unused", 1, "Unused --> Music"),
        (4, "Video", 0, "Video")])
    assert [r[1] for r in rows] == sorted(r[1] for r in rows)


def test_cycle_fails_parentage_and_is_found(cat, spark):
    _, genre, _ = cat
    cyclic = genre.unionByName(spark.createDataFrame([(20, 21, "A"), (21, 20, "B"), (22, 22, "Self"),
                                                      (23, 20, "Lead-in")], genre.schema))
    with pytest.raises(Exception):
        hierarchy.genre_parentage(cyclic, max_depth=10).collect()
    found = {tuple(r) for r in hierarchy.genre_cycles(cyclic).collect()}
    assert found == {(20, 2, 20), (21, 2, 20), (22, 1, 22)}
    assert hierarchy.genre_cycles(genre).count() == 0


def test_genre_roots(cat):
    _, genre, _ = cat
    got = {r["genre_id"]: (r["root_id"], r["depth"], r["reaches_root"]) for r in hierarchy.genre_roots(genre).collect()}
    assert got[3] == (1, 2, True)
    assert got[11] == (11, 0, False)
    assert got[4] == (4, 0, True)
