"""Reports over artists that hold a large share of the links or albums."""

from __future__ import annotations

import datetime as dt

from support import most_rows
from feedloom.operators import albums


def _catalog(spark):
    """An artist with 200 albums and 100 primary genres; album 0 is also credited to another artist."""
    released = dt.datetime(2020, 6, 1)
    album = spark.createDataFrame([(i, 1, released) for i in range(200)] + [(0, 2, released), (900, 2, released)],
                                  "album_id long, artist_id long, release_date timestamp")
    links = spark.createDataFrame([(genre, 1, 1) for genre in range(100)] + [(0, 2, 1)],
                                  "genre_id long, artist_id long, is_primary int")
    return album, links


def test_albums_are_counted_before_they_meet_genres(spark):
    album, links = _catalog(spark)
    counts = albums.albums_by_primary_genre(album, links, spark.createDataFrame([(0, "Rock")], "genre_id long, name string"))
    assert most_rows(counts) <= 500
    assert {r["genre_id"]: r["albums"] for r in counts.collect()} == {0: 201} | {genre: 200 for genre in range(1, 100)}


def test_releases_are_counted_before_they_meet_genres(spark):
    counts = albums.genre_release_trend(*_catalog(spark))
    assert most_rows(counts) <= 500
    assert {(r["genre_id"], r["release_year"]): r["albums"] for r in counts.collect()} == \
        {(0, 2020): 201} | {(genre, 2020): 200 for genre in range(1, 100)}
