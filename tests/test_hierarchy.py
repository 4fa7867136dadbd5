"""Genre chains against answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedloom.operators import hierarchy

# music > rock > punk; 9 points to a missing genre; 4 has no name.
GENRES = [(1, None, "music"), (2, 1, "rock"), (3, 2, "punk"), (4, 2, None), (9, 77, "lost")]
SCHEMA = "genre_id long, parent_id long, name string"


def chain(spark, levels):
    return spark.range(1, levels + 1).selectExpr("id AS genre_id", "nullif(id - 1, 0) AS parent_id", "string(id) AS name")


def test_parentage(spark):
    rows = hierarchy.genre_parentage(spark.createDataFrame(GENRES, SCHEMA)).collect()
    assert {tuple(r) for r in rows} == {
        (1, "music", 0, "music"), (2, "rock", 1, "rock --> music"), (3, "punk", 2, "punk --> rock --> music"),
        (4, None, 2, "rock --> music"), (9, "lost", 1, "lost")}


def test_roots_and_subtrees(spark):
    genre = spark.createDataFrame(GENRES, SCHEMA)
    assert {tuple(r) for r in hierarchy.genre_roots(genre).collect()} == {
        (1, 1, 0, True), (2, 1, 1, True), (3, 1, 2, True), (4, 1, 2, True), (9, 9, 0, False)}
    links = spark.createDataFrame([(3, 10), (3, 10), (2, 10), (4, 11)], "genre_id long, artist_id long")
    counts = {r["genre_id"]: tuple(r)[1:] for r in hierarchy.genre_subtree_artist_counts(genre, links).collect()}
    assert counts == {1: (3, 0, 2), 2: (2, 1, 2), 3: (0, 1, 1), 4: (0, 1, 1), 9: (0, 0, 0)}


def test_depth_limit(spark):
    deepest = hierarchy.genre_roots(chain(spark, 100)).where("genre_id = 100").first()
    assert (deepest["root_id"], deepest["depth"]) == (1, 99)
    with pytest.raises(ValueError, match="100 levels"):
        hierarchy.genre_parentage(chain(spark, 101))
    with pytest.raises(ValueError, match="cycle"):
        hierarchy.genre_parentage(spark.createDataFrame([(1, 2, "a"), (2, 1, "b")], SCHEMA))


def test_distinct_rows_are_compared_in_small_parts(spark):
    rows = spark.range(1000).selectExpr("id % 500 AS a", "id % 5 AS b")
    found = hierarchy.distinct_in_parts(rows, 1000, 100)
    assert found.count() == 500
    sizes = [row["n"] for row in found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert len(sizes) > 5 and max(sizes) < 200
