"""Album analytics: per artist, per primary genre, per label and product-code conflicts.

Albums are attributed to genres through the credited artist's primary links. A few artists hold a large
share of both albums and links, so albums are summed up per artist before they are joined with genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def primary_genres(genre_artist: DataFrame) -> DataFrame:
    """Distinct (artist_id, genre_id) for links flagged primary."""
    return genre_artist.where(F.col("is_primary") == 1).select("artist_id", "genre_id").distinct()


def album_counts_by_artist(album: DataFrame, artist: DataFrame) -> DataFrame:
    """Per credited artist id: albums, explicit albums and first and last release."""
    per_artist = (album.where(F.col("artist_id").isNotNull())
                  .groupBy("artist_id")
                  .agg(F.count(F.lit(1)).alias("albums"),
                       F.count(F.when(F.col("is_explicit"), 1)).alias("explicit_albums"),
                       F.min("release_date").alias("first_release"),
                       F.max("release_date").alias("last_release")))
    names = artist.select("artist_id", F.col("name").alias("artist_name"))
    return (per_artist.join(names, "artist_id", "left")
            .select("artist_id", "artist_name", "albums", "explicit_albums", "first_release", "last_release"))


ALBUM_COUNTS_BY_ARTIST_SQL = """
SELECT al.artist_id, any_value(a.name) AS artist_name, count(*) AS albums,
       count(*) FILTER (WHERE al.is_explicit) AS explicit_albums,
       min(al.release_date) AS first_release, max(al.release_date) AS last_release
FROM album al LEFT JOIN artist a ON a.artist_id = al.artist_id
WHERE al.artist_id IS NOT NULL GROUP BY al.artist_id
"""


def _albums_per_genre(album: DataFrame, genre_artist: DataFrame, by: list[str]) -> DataFrame:
    """Distinct albums per primary genre of their artist and ``by``.

    An artist with many albums may have many genres, so albums are counted per artist before they meet
    genres. Only albums credited to several artists, which a genre must count once, meet them one by one.
    """
    credits = (album.where(F.col("artist_id").isNotNull()).groupBy("album_id", *by)
               .agg(F.min("artist_id").alias("artist_id"), F.max("artist_id").alias("other_id")))
    genres = primary_genres(genre_artist)
    single = (credits.where(F.col("artist_id") == F.col("other_id"))
              .groupBy("artist_id", *by).agg(F.count("album_id").alias("albums"))
              .join(genres, "artist_id").groupBy("genre_id", *by).agg(F.sum("albums").alias("albums")))
    several = credits.where(F.col("artist_id") != F.col("other_id")).select(*[F.col(c).alias("_" + c) for c in ("album_id", *by)])
    same_album = F.lit(True)
    for c in ("album_id", *by):
        same_album = same_album & F.col(c).eqNullSafe(F.col("_" + c))
    shared = (album.join(several, same_album, "left_semi").join(genres, "artist_id")
              .groupBy("genre_id", *by).agg(F.count_distinct("album_id").alias("albums")))
    return single.unionByName(shared).groupBy("genre_id", *by).agg(F.sum("albums").alias("albums"))


def albums_by_primary_genre(album: DataFrame, genre_artist: DataFrame, genre: DataFrame) -> DataFrame:
    """Albums per primary genre of their credited artist, with the genre's name."""
    counts = _albums_per_genre(album, genre_artist, [])
    names = genre.select("genre_id", F.col("name").alias("genre_name"))
    return counts.join(names, "genre_id", "left").select("genre_id", "genre_name", "albums")


ALBUMS_BY_PRIMARY_GENRE_SQL = """
WITH pg AS (SELECT DISTINCT artist_id, genre_id FROM genre_artist WHERE is_primary = 1)
SELECT pg.genre_id, any_value(g.name) AS genre_name, count(DISTINCT al.album_id) AS albums
FROM album al JOIN pg ON pg.artist_id = al.artist_id
LEFT JOIN genre g ON g.genre_id = pg.genre_id
GROUP BY pg.genre_id
"""


def genre_release_trend(album: DataFrame, genre_artist: DataFrame) -> DataFrame:
    """Album releases per primary genre and UTC release year."""
    year = F.year(F.to_utc_timestamp("release_date", F.current_timezone())).cast("int")
    released = album.where(F.col("release_date").isNotNull()).withColumn("release_year", year)
    return _albums_per_genre(released, genre_artist, ["release_year"])


GENRE_RELEASE_TREND_SQL = """
WITH pg AS (SELECT DISTINCT artist_id, genre_id FROM genre_artist WHERE is_primary = 1)
SELECT pg.genre_id, CAST(year(timezone('UTC', al.release_date)) AS INTEGER) AS release_year,
       count(DISTINCT al.album_id) AS albums
FROM album al JOIN pg ON pg.artist_id = al.artist_id
WHERE al.release_date IS NOT NULL GROUP BY 1, 2
"""


def top_artists_per_genre(genre_artist: DataFrame, album: DataFrame, k: int = 10) -> DataFrame:
    """Per genre, the k linked artists with the most albums (ties by smaller artist id).

    Albums are counted per artist first, so the ranking window sees one row per distinct link;
    the window is partitioned by genre and Spark plans a per-partition group limit before it.
    """
    albums = (album.where(F.col("artist_id").isNotNull())
              .groupBy("artist_id").agg(F.count(F.lit(1)).alias("albums")))
    members = genre_artist.select("genre_id", "artist_id").distinct()
    ranked = members.join(albums, "artist_id").withColumn(
        "rank", F.row_number().over(
            Window.partitionBy("genre_id").orderBy(F.col("albums").desc(), F.col("artist_id").asc())))
    return ranked.where(F.col("rank") <= k).select("genre_id", F.col("rank").cast("int"), "artist_id", "albums")


TOP_ARTISTS_PER_GENRE_SQL = """
WITH albums AS (SELECT artist_id, count(*) AS albums FROM album WHERE artist_id IS NOT NULL GROUP BY artist_id),
members AS (SELECT DISTINCT genre_id, artist_id FROM genre_artist),
ranked AS (
  SELECT m.genre_id, m.artist_id, a.albums,
         row_number() OVER (PARTITION BY m.genre_id ORDER BY a.albums DESC, m.artist_id) AS rank
  FROM members m JOIN albums a USING (artist_id)
)
SELECT genre_id, CAST(rank AS INTEGER) AS rank, artist_id, albums FROM ranked WHERE rank <= 10
"""


def upc_conflicts(album: DataFrame) -> DataFrame:
    """Product codes (compared as text) held by two or more album rows."""
    return (album.where(F.col("upc").isNotNull())
            .groupBy("upc")
            .agg(F.count(F.lit(1)).alias("albums"),
                 F.array_join(F.transform(F.sort_array(F.collect_list("album_id")),
                                          lambda x: x.cast("string")), ",").alias("album_id_list"))
            .where(F.col("albums") > 1))


UPC_CONFLICTS_SQL = """
SELECT upc, count(*) AS albums, array_to_string(list_sort(list(album_id)), ',') AS album_id_list
FROM album WHERE upc IS NOT NULL GROUP BY upc HAVING count(*) > 1
"""


def album_price_by_genre(album: DataFrame, genre_artist: DataFrame) -> DataFrame:
    """Price statistics of albums per primary genre of their artist, summed up per artist first."""
    per_artist = (album.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
                  .agg(F.count("*").alias("albums"), F.count("price").alias("priced"), F.count_if(F.col("price") == 0).alias("free"),
                       F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.sum("price").alias("total")))
    return (per_artist.join(primary_genres(genre_artist), "artist_id").groupBy("genre_id")
            .agg(F.sum("albums").alias("albums"), F.sum("priced").alias("priced"), F.sum("free").alias("free"),
                 F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
                 (F.sum("total").cast("double") / F.nullif(F.sum("priced"), F.lit(0))).alias("avg_price")))


ALBUM_PRICE_BY_GENRE_SQL = """
WITH pg AS (SELECT DISTINCT artist_id, genre_id FROM genre_artist WHERE is_primary = 1)
SELECT pg.genre_id, count(*) AS albums, count(price) AS priced,
       count(*) FILTER (WHERE price = 0) AS free,
       min(price) AS min_price, max(price) AS max_price, avg(price)::DOUBLE AS avg_price
FROM album al JOIN pg ON pg.artist_id = al.artist_id
GROUP BY pg.genre_id
"""


def placeholder_album_share(album: DataFrame, artist: DataFrame) -> DataFrame:
    """Per label (nulls one group): albums, albums credited to placeholder artists, and their share."""
    placeholders = (artist.where(F.col("is_actual_artist") == 0)
                    .select("artist_id", F.lit(1).alias("is_placeholder")))
    return (album.select("label", "artist_id")
            .join(placeholders, "artist_id", "left")
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("albums"), F.count("is_placeholder").alias("placeholder_albums"))
            .withColumn("share", (F.col("placeholder_albums") / F.col("albums")).cast("double")))


PLACEHOLDER_ALBUM_SHARE_SQL = """
SELECT al.label, count(*) AS albums,
       count(*) FILTER (WHERE al.artist_id IN (SELECT artist_id FROM artist WHERE is_actual_artist = 0))
         AS placeholder_albums,
       (count(*) FILTER (WHERE al.artist_id IN (SELECT artist_id FROM artist WHERE is_actual_artist = 0)))::DOUBLE
         / count(*) AS share
FROM album al GROUP BY al.label
"""


def artist_profile(artist: DataFrame, genre_artist: DataFrame, genre: DataFrame, album: DataFrame) -> DataFrame:
    """One row per artist with its genre figures, primary genre and album count."""
    links = (genre_artist.groupBy("artist_id")
             .agg(F.count_distinct("genre_id").alias("genres"),
                  F.count_distinct(F.when(F.col("is_primary") == 1, F.col("genre_id"))).alias("primary_genres"),
                  F.min(F.when(F.col("is_primary") == 1, F.col("genre_id"))).alias("primary_genre_id")))
    albums = album.groupBy("artist_id").agg(F.count(F.lit(1)).alias("albums"))
    names = genre.select(F.col("genre_id").alias("primary_genre_id"),
                         F.col("name").alias("primary_genre_name"))
    return (artist.select("artist_id", "name", "is_actual_artist")
            .join(links, "artist_id", "left")
            .join(albums, "artist_id", "left")
            .join(names, "primary_genre_id", "left")
            .select("artist_id", "name", "is_actual_artist",
                    F.coalesce("genres", F.lit(0)).cast("bigint").alias("genres"),
                    F.coalesce("primary_genres", F.lit(0)).cast("bigint").alias("primary_genres"),
                    "primary_genre_id", "primary_genre_name",
                    F.coalesce("albums", F.lit(0)).cast("bigint").alias("albums")))


ARTIST_PROFILE_SQL = """
WITH links AS (
  SELECT artist_id, count(DISTINCT genre_id) AS genres,
         count(DISTINCT genre_id) FILTER (WHERE is_primary = 1) AS primary_genres,
         min(genre_id) FILTER (WHERE is_primary = 1) AS primary_genre_id
  FROM genre_artist GROUP BY artist_id
), albums AS (SELECT artist_id, count(*) AS albums FROM album GROUP BY artist_id)
SELECT a.artist_id, a.name, a.is_actual_artist, coalesce(l.genres, 0) AS genres,
       coalesce(l.primary_genres, 0) AS primary_genres, l.primary_genre_id,
       g.name AS primary_genre_name, coalesce(al.albums, 0) AS albums
FROM artist a LEFT JOIN links l USING (artist_id) LEFT JOIN albums al USING (artist_id)
LEFT JOIN genre g ON g.genre_id = l.primary_genre_id
"""
