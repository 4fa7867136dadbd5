"""Approximate and sampled views of the largest table, for dashboards and exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.catalog import genre_counts_per_artist


def approx_artist_count_by_genre(genre: DataFrame, genre_artist: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct artists per genre name with mergeable HLL sketches.

    Sketches are built per genre_id map-side, merged per name, and estimated; a sketch keeps
    exact coupons while a group is small, so small counts come out exact. With ``lg_k`` 14 the
    relative standard error is about 0.8%.
    """
    per_genre = genre_artist.groupBy("genre_id").agg(F.hll_sketch_agg("artist_id", lg_k).alias("sk"))
    named = per_genre.join(genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")
    return (named.groupBy("genre_name")
            .agg(F.hll_union_agg("sk").alias("sk"))
            .select("genre_name", F.hll_sketch_estimate("sk").alias("approx_artist_count")))


def approx_genres_per_artist_quantiles(artist: DataFrame, genre_artist: DataFrame,
                                       quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of genre links per artist (rank error about 1/accuracy) and the
    exact maximum as q = 1.0."""
    counts = genre_counts_per_artist(artist, genre_artist)
    qs = list(quantiles)
    agg = counts.agg(F.percentile_approx("genre_count", qs, accuracy).alias("v"), F.max("genre_count").alias("mx"))
    rows = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.get(F.col("v"), i).alias("value"))
                     for i, q in enumerate(qs)], F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("value")))
    return agg.select(F.inline(rows)).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def sample_genre_artist(genre_artist: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample: each row is kept with probability ``fraction``.

    A hash of the row and its number among equal rows decides, so the sample doesn't depend on how
    files are split. Equal rows are counted, not gathered.
    """
    columns = genre_artist.columns
    counted = genre_artist.groupBy(*columns).agg(F.count("*").alias("_n"))
    each = counted.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    draw = F.pmod(F.xxhash64(*columns, "_i", F.lit(seed)), F.lit(1 << 40))
    return each.where(draw < int(fraction * (1 << 40))).select(*columns)
