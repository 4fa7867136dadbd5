"""Catalog analytics over artist, genre and genre_artist: the catalog's standard reports.

Every function takes DataFrames and returns a lazy DataFrame. Joins are plain equi-joins so that
Catalyst pushes the flag filters into the Parquet scans and AQE picks broadcast or sort-merge joins
from the measured sizes (the genre table is small, genre_artist is the largest table and is skewed
on one genre; AQE splits skewed join partitions). Distinct counts plan as two-phase aggregates that
first shuffle on (group, artist_id), so a hot genre is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_list(ids) -> F.Column:
    """Distinct ids of a group, sorted numerically, joined with ','."""
    return F.array_join(F.transform(F.sort_array(F.collect_set(ids)), lambda x: x.cast("string")), ",")


def placeholder_artists(artist: DataFrame) -> DataFrame:
    """Entries flagged as not being real artists (is_actual_artist = 0), such as compilation credits."""
    return artist.where(F.col("is_actual_artist") == 0).select("name", "artist_id")


def artists_by_parent_genre(artist: DataFrame, genre_artist: DataFrame, genre: DataFrame) -> DataFrame:
    """Real artists with their primary genre and that genre's immediate parent.

    Artists whose primary genre is a root or has a dangling parent drop out of the inner joins;
    several primary links give several rows.
    """
    artists = (artist.where(F.col("is_actual_artist") == 1)
               .select("artist_id", F.col("name").alias("artist_name"), F.col("view_url").alias("url")))
    primary = genre_artist.where(F.col("is_primary") == 1).select("genre_id", "artist_id")
    genres = genre.select("genre_id", "parent_id", F.col("name").alias("primary_genre"))
    parents = genre.select(F.col("genre_id").alias("parent_id"), F.col("name").alias("parent_genre"))
    return (primary.join(artists, "artist_id")
            .join(genres, "genre_id")
            .join(parents, "parent_id")
            .select("parent_genre", "primary_genre", "artist_name", "url")
            .orderBy(F.col("parent_genre").asc_nulls_first(), F.col("primary_genre").asc_nulls_first(),
                     F.col("artist_name").asc_nulls_first()))


def artist_count_by_genre(genre: DataFrame, genre_artist: DataFrame) -> DataFrame:
    """Distinct artists per genre name; same-named genres merge and unused genres are absent."""
    return (genre_artist.select("genre_id", "artist_id")
            .join(genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")
            .groupBy("genre_name")
            .agg(F.count_distinct("artist_id").alias("artist_count"))
            .orderBy(F.col("genre_name").asc_nulls_first()))


def genre_counts_per_artist(artist: DataFrame, genre_artist: DataFrame) -> DataFrame:
    """(artist_id, genre_count) for catalog artists with at least one link; repeated links count."""
    counts = genre_artist.groupBy("artist_id").agg(F.count(F.lit(1)).alias("genre_count"))
    return counts.join(artist.select("artist_id"), "artist_id", "left_semi")


def avg_genres_per_artist(artist: DataFrame, genre_artist: DataFrame) -> DataFrame:
    """Mean number of genre links over artists that have any, rounded half up to four places."""
    counts = genre_counts_per_artist(artist, genre_artist)
    return counts.agg(F.round(F.avg("genre_count"), 4).cast("double").alias("avg_number_of_genres"))


def duplicate_genre_names(genre: DataFrame) -> DataFrame:
    """Genre names used by several rows, with the row count and the sorted distinct ids."""
    return (genre.groupBy(F.col("name").alias("genre_name"))
            .agg(F.count(F.lit(1)).alias("number_of_duplicates"), id_list("genre_id").alias("genre_id_list"))
            .where(F.col("number_of_duplicates") > 1)
            .orderBy(F.col("genre_name").asc_nulls_first()))
