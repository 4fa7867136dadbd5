"""Physical-plan checks: filters reach the scan, no nested-loop or cartesian joins, no Python in scans."""

from __future__ import annotations

import pytest

from feedloom import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["artist_after_load", "genre_artist_after_load", "load_key_violations",
                                  "artists_by_parent_genre", "feed_dialect_resolution", "genre_pair_cooccurrence",
                                  "near_duplicate_artist_names", "merge_upsert"])
def test_no_nested_loop_or_cartesian_join(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_flag_filter_pushed_to_scan(spark, sf001):
    plan = plan_of(jobs.placeholder_artists(spark, sf001))
    assert "PushedFilters: [IsNotNull(is_actual_artist), EqualTo(is_actual_artist,0)]" in plan


def test_projection_pruned_at_scan(spark, sf001):
    plan = plan_of(jobs.artist_count_by_genre(spark, sf001))
    assert "ReadSchema: struct<genre_id:bigint,artist_id:bigint>" in plan
    assert "is_primary" not in plan


def test_no_python_in_feed_parsing(spark, sf001):
    for name in ["feed_scan", "feed_typed_cast", "feed_header_validation", "artist_after_load"]:
        plan = plan_of(getattr(jobs, name)(spark, sf001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_ranked_matches_sorting(spark):
    from pyspark.sql import functions as F
    from feedloom.plans.loader import ranked
    # Uneven groups (one holds most rows), repeated order values broken by the id, more sort
    # partitions than some groups have rows.
    rows = [(i, "hot" if i % 5 else f"g{i % 3}", (i * 7919) % 41) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, grp string, t long").repartition(7)
    got = {r["id"]: (r["pos"], r["grp_pos"]) for r in
           ranked(ranked(df, [F.col("t").asc(), F.col("id").asc()], "pos"),
                  [F.col("t").asc(), F.col("id").asc()], "grp_pos", by=["grp"]).collect()}
    overall = sorted(rows, key=lambda r: (r[2], r[0]))
    want_pos = {r[0]: i + 1 for i, r in enumerate(overall)}
    want_grp = {}
    for g in {r[1] for r in rows}:
        for i, r in enumerate(r for r in overall if r[1] == g):
            want_grp[r[0]] = i + 1
    assert got == {k: (want_pos[k], want_grp[k]) for k in want_pos}
    empty = spark.createDataFrame([], "id long, t long")
    assert ranked(empty, [F.col("t").asc()], "pos").count() == 0
