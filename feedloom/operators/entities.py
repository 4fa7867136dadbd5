"""Catalog entries that stand for the same artist, and the tables with such entries merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import name_key
from feedloom.operators.components import connected_components
from feedloom.operators.links import genre_artist_dedup


def kept_artists(artist: DataFrame, genre_artist: DataFrame) -> DataFrame:
    """``artist_id, kept_id`` for every artist: the smallest id of those that stand for the same artist.

    Two entries match when their names are equal but for case, accents and outer white space and both are linked to a
    common genre; matches chain. Each entry is linked to the smallest one with its name and genre, not to all others.
    """
    # Names repeat, so the key is computed once for each.
    keyed = artist.select("name").where("name IS NOT NULL").distinct().withColumn("name_key", name_key("name"))
    several = keyed.join(artist.select("artist_id", "name"), "name").select("artist_id", "name_key")
    genres = genre_artist.select("artist_id", "genre_id").where("genre_id IS NOT NULL").distinct()
    named = several.join(genres, "artist_id")
    smallest = named.groupBy("name_key", "genre_id").agg(F.min("artist_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = named.join(smallest, ["name_key", "genre_id"]).select(F.col("artist_id").alias("a"), "b").where("a <> b").distinct()
    groups = connected_components(links)
    return (artist.select("artist_id").join(groups, F.col("artist_id") == F.col("node"), "left")
            .select("artist_id", F.coalesce("component", "artist_id").alias("kept_id")))


def merge_report(kept: DataFrame, genre_artist: DataFrame, album: DataFrame) -> DataFrame:
    """Each artist with its kept entry, and the size, albums and genres of the whole group."""
    groups = kept.groupBy("kept_id").agg(F.count("*").alias("group_size"))
    albums = album.groupBy("artist_id").agg(F.count("*").alias("albums")).join(kept, "artist_id").groupBy("kept_id").agg(F.sum("albums").alias("albums"))
    genres = (genre_artist.select("artist_id", "genre_id").where("genre_id IS NOT NULL").distinct().join(kept, "artist_id")
              .select("kept_id", "genre_id").distinct().groupBy("kept_id").agg(F.count("*").alias("genres")))
    return (kept.join(groups, "kept_id").join(albums, "kept_id", "left").join(genres, "kept_id", "left").fillna(0, ["albums", "genres"])
            .select("artist_id", "kept_id", "group_size", "albums", "genres"))


def merged_tables(kept: DataFrame, artist: DataFrame, genre_artist: DataFrame, album: DataFrame) -> dict[str, DataFrame]:
    """The catalog tables with only the kept entries; albums and genre links (one per pair) point to them.

    Albums and links of unknown artists stay as they are.
    """
    def moved(table: DataFrame) -> DataFrame:
        return table.join(kept, "artist_id", "left").withColumn("artist_id", F.coalesce("kept_id", "artist_id")).select(*table.columns)

    gone = kept.where("artist_id <> kept_id").select("artist_id")
    return {"artist": artist.join(gone, "artist_id", "left_anti"), "album": moved(album), "genre_artist": genre_artist_dedup(moved(genre_artist))}
