"""Graph, approximate, sampling, name-matching and classifier jobs against brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from feedloom import jobs


@pytest.fixture(scope="module")
def links(sf001):
    return pq.read_table(f"{sf001}/genre_artist.parquet").to_pylist()


def test_components_match_union_find(spark, sf001, links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in links:
        a, b = find(("genre", r["genre_id"])), find(("artist", r["artist_id"]))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        label = min(n[1] for n in nodes if n[0] == "genre")
        want.update({n: label for n in nodes})
    got = {(r["node_type"], r["node_id"]): r["component_id"]
           for r in jobs.artist_genre_components(spark, sf001).collect()}
    assert got == want


def test_approx_artist_count_within_bounds(spark, sf001):
    genre = {r["genre_id"]: r["name"] for r in pq.read_table(f"{sf001}/genre.parquet").to_pylist()}
    exact = defaultdict(set)
    for r in pq.read_table(f"{sf001}/genre_artist.parquet").to_pylist():
        if r["genre_id"] in genre:
            exact[genre[r["genre_id"]]].add(r["artist_id"])
    got = {r["genre_name"]: r["approx_artist_count"] for r in jobs.approx_artist_count_by_genre(spark, sf001).collect()}
    assert set(got) == set(exact)
    for name, ids in exact.items():
        n = len(ids)
        assert got[name] == n if n <= 10 else abs(got[name] - n) <= 0.1 * n


def test_quantiles_within_rank_bounds(spark, sf001, links):
    artists = {r["artist_id"] for r in pq.read_table(f"{sf001}/artist.parquet").to_pylist()}
    counts = sorted(Counter(r["artist_id"] for r in links if r["artist_id"] in artists).values())
    n = len(counts)
    got = {r["q"]: r["value"] for r in jobs.approx_genres_per_artist_quantiles(spark, sf001).collect()}
    assert got[1.0] == counts[-1]
    for q in (0.5, 0.9, 0.99):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, c in enumerate(counts) if c == got[q]]
        assert any(abs(rank - target) <= 0.01 * n for rank in ranks)


def test_sample_is_reproducible_and_sized(spark, sf001, links):
    first = sorted(tuple(r) for r in jobs.sample_genre_artist(spark, sf001).collect())
    second = sorted(tuple(r) for r in jobs.sample_genre_artist(spark, sf001).collect())
    assert first == second
    n = len(links)
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert not Counter(first) - Counter(tuple(r.values()) for r in links)


def test_near_duplicates_match_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    names = [r["name"] for r in pq.read_table(f"{folder}/artist.parquet").to_pylist() if r["name"] is not None]
    forms = Counter(n.strip().lower() for n in names)

    def sh(f):
        return {f} if len(f) < 3 else {f[i:i + 3] for i in range(len(f) - 2)}

    sets = {f: sh(f) for f in forms}
    want = {}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                want[(a, b)] = (j, forms[a], forms[b])
    got = {(r["name_a"], r["name_b"]): (r["similarity"], r["artists_a"], r["artists_b"])
           for r in jobs.near_duplicate_artist_names(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][1:] == v[1:] and math.isclose(got[k][0], v[0])


def test_placeholder_classifier_quality(spark, sf001):
    from feedloom.operators import classify
    from feedloom import tables
    predictions, metrics = classify.placeholder_artist_classifier(tables.load(spark, sf001, "artist"))
    m = metrics.first()
    assert m["precision"] >= 0.6 and m["recall"] >= 0.6
    rows = predictions.collect()
    assert len(rows) == pq.read_metadata(f"{sf001}/artist.parquet").num_rows
    assert all(0.0 <= r["p_actual"] <= 1.0 and r["predicted_actual"] == int(r["p_actual"] >= 0.5) for r in rows)
