"""Reading the catalog's Parquet tables from a folder that holds one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_TABLES = ("artist", "genre", "genre_artist", "album")

# Primary keys of the catalog tables as the feeds declare them.
CATALOG_KEYS = {
    "artist": ["artist_id"],
    "genre": ["genre_id"],
    "genre_artist": ["genre_id", "artist_id"],
    "album": ["album_id"],
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four catalog tables, by name."""
    return {name: load(spark, data_dir, name) for name in CATALOG_TABLES}
