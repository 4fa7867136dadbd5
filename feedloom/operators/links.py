"""Quality reports and cleaning for the artist-to-genre link table (genre_artist)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.catalog import id_list


def artist_primary_anomalies(artist: DataFrame, genre_artist: DataFrame) -> DataFrame:
    """Catalog artists with links but not exactly one distinct primary genre."""
    per_artist = (genre_artist.groupBy("artist_id")
                  .agg(F.count_distinct(F.when(F.col("is_primary") == 1, F.col("genre_id"))).alias("primary_genres"),
                       F.array_join(F.transform(F.sort_array(F.collect_set(
                           F.when(F.col("is_primary") == 1, F.col("genre_id")))), lambda x: x.cast("string")),
                           ",").alias("genre_id_list")))
    return (per_artist.join(artist.select("artist_id"), "artist_id", "left_semi")
            .where(F.col("primary_genres") != 1)
            .select("artist_id", "primary_genres", "genre_id_list"))


ARTIST_PRIMARY_ANOMALIES_SQL = """
SELECT ga.artist_id,
       count(DISTINCT ga.genre_id) FILTER (WHERE ga.is_primary = 1) AS primary_genres,
       coalesce(array_to_string(list_sort(list(DISTINCT ga.genre_id) FILTER (WHERE ga.is_primary = 1)), ','), '')
         AS genre_id_list
FROM genre_artist ga
WHERE ga.artist_id IN (SELECT artist_id FROM artist)
GROUP BY ga.artist_id
HAVING count(DISTINCT ga.genre_id) FILTER (WHERE ga.is_primary = 1) <> 1
"""


def artists_without_genre(artist: DataFrame, genre_artist: DataFrame) -> DataFrame:
    """Artist rows whose id appears in no link."""
    return (artist.join(genre_artist.select("artist_id"), "artist_id", "left_anti")
            .select("artist_id", "name", "is_actual_artist"))


ARTISTS_WITHOUT_GENRE_SQL = """
SELECT artist_id, name, is_actual_artist FROM artist a
WHERE NOT EXISTS (SELECT 1 FROM genre_artist ga WHERE ga.artist_id = a.artist_id)
"""


def genre_artist_orphans(genre_artist: DataFrame, artist: DataFrame, genre: DataFrame) -> DataFrame:
    """Distinct link keys whose artist or genre is missing from the catalog, with their row counts.

    Links are first counted per key (a map-side partial aggregate), then checked against the two
    id sets with outer-joined existence flags.
    """
    pairs = genre_artist.groupBy("genre_id", "artist_id").agg(F.count(F.lit(1)).alias("links"))
    artists = artist.select("artist_id", F.lit(True).alias("has_artist"))
    genres = genre.select("genre_id", F.lit(True).alias("has_genre"))
    flagged = pairs.join(artists, "artist_id", "left").join(genres, "genre_id", "left")
    missing = (F.when(F.col("has_artist").isNull() & F.col("has_genre").isNull(), "both")
               .when(F.col("has_artist").isNull(), "artist")
               .when(F.col("has_genre").isNull(), "genre"))
    return (flagged.withColumn("missing", missing).where(F.col("missing").isNotNull())
            .select("genre_id", "artist_id", "missing", "links"))


GENRE_ARTIST_ORPHANS_SQL = """
SELECT genre_id, artist_id,
       CASE WHEN a IS NULL AND g IS NULL THEN 'both' WHEN a IS NULL THEN 'artist' ELSE 'genre' END AS missing,
       links
FROM (
  SELECT ga.genre_id, ga.artist_id, count(*) AS links,
         max(a.artist_id) AS a, max(g.genre_id) AS g
  FROM genre_artist ga
  LEFT JOIN (SELECT DISTINCT artist_id FROM artist) a ON a.artist_id = ga.artist_id
  LEFT JOIN (SELECT DISTINCT genre_id FROM genre) g ON g.genre_id = ga.genre_id
  GROUP BY ga.genre_id, ga.artist_id
) t WHERE a IS NULL OR g IS NULL
"""


def genre_artist_duplicates(genre_artist: DataFrame) -> DataFrame:
    """Link keys occurring in several rows, with the number of distinct flags (null is a value)."""
    return (genre_artist.groupBy("genre_id", "artist_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.coalesce(F.col("is_primary").cast("string"), F.lit("null"))).alias("flag_values"))
            .where(F.col("rows") > 1)
            .withColumn("conflicting", F.col("flag_values") > 1))


GENRE_ARTIST_DUPLICATES_SQL = """
SELECT genre_id, artist_id, count(*) AS rows,
       count(DISTINCT coalesce(CAST(is_primary AS VARCHAR), 'null')) AS flag_values,
       count(DISTINCT coalesce(CAST(is_primary AS VARCHAR), 'null')) > 1 AS conflicting
FROM genre_artist GROUP BY genre_id, artist_id HAVING count(*) > 1
"""


def genre_artist_dedup(genre_artist: DataFrame) -> DataFrame:
    """One row per link key; is_primary is 1 if any row has 1, else 0 if any has 0, else null."""
    return genre_artist.groupBy("genre_id", "artist_id").agg(
        F.when(F.max(F.col("is_primary") == 1), 1)
         .when(F.max(F.col("is_primary") == 0), 0).cast("int").alias("is_primary"))


GENRE_ARTIST_DEDUP_SQL = """
SELECT genre_id, artist_id,
       CAST(CASE WHEN bool_or(is_primary = 1) THEN 1 WHEN bool_or(is_primary = 0) THEN 0 END AS INTEGER) AS is_primary
FROM genre_artist GROUP BY genre_id, artist_id
"""
