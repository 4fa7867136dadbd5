"""Genre hierarchy: chains to the root, paths, roots, subtrees, dangling parents and cycles.

A chain starts at a genre (level 1) and follows parent_id while the parent exists. Chains grow by
doubling: a chain that is still open is continued by the whole chain known for its next genre, so a
hierarchy of 100 levels takes seven joins. A chain longer than ``max_depth`` levels, which is what a
cycle produces, makes the query fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom import session as fl_session


def genre_chains(genre: DataFrame, max_depth: int = 100) -> DataFrame:
    """One row per (start genre, level): ``genre_id`` (start), ``lvl``, ``node_id``, ``name``, ``parent_id``.

    ``name`` and ``parent_id`` belong to the node at that level. Fails past ``max_depth`` levels.
    """
    fl_session.checkpoint_dir(genre.sparkSession)
    chains = genre.select("genre_id", F.lit(1).alias("lvl"), F.col("genre_id").alias("node_id"), "name", "parent_id").checkpoint()
    reach = 1
    while True:
        # All chains are known up to level ``reach``; those that get there may go on.
        open_ends = chains.where(F.col("lvl") == reach).select(F.col("genre_id").alias("start"), F.col("parent_id").alias("next"))
        further = (open_ends.join(chains, open_ends["next"] == chains["genre_id"])
                   .select(F.col("start").alias("genre_id"), (F.col("lvl") + reach).alias("lvl"), "node_id", "name", "parent_id")).checkpoint()
        deepest = further.agg(F.max("lvl")).first()[0]
        if deepest is None:
            return chains
        if deepest > max_depth:
            raise ValueError(f"a genre has more than {max_depth} levels above it, or lies below a cycle")
        chains, reach = chains.unionByName(further), 2 * reach


def genre_paths(genre: DataFrame, max_depth: int = 100) -> DataFrame:
    """Unsorted genre_parentage rows: genre_id, genre_name, number_of_parents, parentage."""
    chains = genre_chains(genre, max_depth)
    return (chains.groupBy("genre_id")
            .agg(F.min_by("name", "lvl").alias("genre_name"),
                 F.count("parent_id").alias("number_of_parents"),
                 F.expr("listagg(name, ' --> ') WITHIN GROUP (ORDER BY lvl)").alias("parentage"))
            .where(F.col("parentage").isNotNull())
            .select("genre_id", "genre_name", "number_of_parents", "parentage"))


def genre_parentage(genre: DataFrame, max_depth: int = 100) -> DataFrame:
    """Each genre's ancestor count and its path of names up to the root, joined with ' --> '.

    A dangling parent counts as an ancestor but adds no name; roots are kept with 0; genres
    whose chain has only null names are dropped. Sorted by genre name, nulls first.
    """
    return genre_paths(genre, max_depth).orderBy(F.col("genre_name").asc_nulls_first())


def artist_primary_genre_path(artist: DataFrame, genre_artist: DataFrame, genre: DataFrame,
                              max_depth: int = 100) -> DataFrame:
    """Each real artist's distinct primary genres with the genre's full path to the root."""
    pairs = genre_artist.where(F.col("is_primary") == 1).select("artist_id", "genre_id").distinct()
    real = artist.where(F.col("is_actual_artist") == 1).select("artist_id", F.col("name").alias("artist_name"))
    names = genre.select("genre_id", F.col("name").alias("genre_name"))
    paths = genre_paths(genre, max_depth).select("genre_id", "parentage")
    return (pairs.join(real, "artist_id").join(names, "genre_id").join(paths, "genre_id", "left")
            .select("artist_id", "genre_id", "artist_name", "genre_name", "parentage"))


def genre_roots(genre: DataFrame, max_depth: int = 100) -> DataFrame:
    """Each genre's top ancestor, depth, and whether the chain ends at a true root (null parent)."""
    chains = genre_chains(genre, max_depth)
    last = F.max_by(F.struct("node_id", "parent_id"), "lvl")
    return (chains.groupBy("genre_id")
            .agg(last.alias("last"), F.max("lvl").alias("levels"))
            .select("genre_id",
                    F.col("last.node_id").alias("root_id"),
                    (F.col("levels") - 1).cast("int").alias("depth"),
                    F.col("last.parent_id").isNull().alias("reaches_root")))


def genre_depth_histogram(genre: DataFrame, max_depth: int = 100) -> DataFrame:
    """Genres per (depth, reaches_root), with how many of them have a name."""
    roots = genre_roots(genre, max_depth)
    return (roots.join(genre.select("genre_id", "name"), "genre_id")
            .groupBy("depth", "reaches_root")
            .agg(F.count(F.lit(1)).alias("genres"), F.count("name").alias("named")))


def genre_dangling_parents(genre: DataFrame) -> DataFrame:
    """Genres whose non-null parent_id matches no genre_id."""
    ids = genre.select(F.col("genre_id").alias("parent_id"))
    return (genre.where(F.col("parent_id").isNotNull())
            .join(ids, "parent_id", "left_anti")
            .select("genre_id", "parent_id", "name"))


GENRE_DANGLING_PARENTS_SQL = """
SELECT genre_id, parent_id, name FROM genre
WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT genre_id FROM genre)
"""


# Rows that one task compares to find repeated ones. Up to MOST_PARTS parts are dealt out without sorting or holding rows.
ROWS_PER_PART, MOST_PARTS = 250_000, 200


def distinct_in_parts(rows: DataFrame, count: int, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """The distinct ones of about ``count`` rows, none of them compared before they are dealt out into parts.

    A plain ``distinct`` compares rows in the tasks that read them first. That takes memory for all rows of a task, for little gain
    where few rows repeat.
    """
    return rows.repartition(min(1 + count // rows_per_part, MOST_PARTS), *rows.columns).distinct()


def genre_subtree_artist_counts(genre: DataFrame, genre_artist: DataFrame, max_depth: int = 100) -> DataFrame:
    """Per genre: descendants, distinct artists linked directly, and distinct artists in its subtree.

    Every (start, ancestor) pair of the chains says that ``start`` lies in ``ancestor``'s subtree,
    so distinct links are joined to their chain rows and counted per ancestor. Rows are dealt out by
    (ancestor, artist_id), so the root's huge subtree is spread over tasks.
    """
    n_links = genre_artist.count()
    chains = genre_chains(genre, max_depth).select(F.col("genre_id").alias("start_id"), "node_id")
    links = distinct_in_parts(genre_artist.select("genre_id", "artist_id"), n_links)
    descendants = chains.groupBy(F.col("node_id").alias("genre_id")).agg(
        (F.count(F.lit(1)) - 1).alias("descendants"))
    direct = links.groupBy("genre_id").agg(F.count(F.lit(1)).alias("direct_artists"))
    # A link counts for its genre and, in most catalogs, for two or three genres above it.
    within = links.join(chains, links.genre_id == chains.start_id).select(F.col("node_id").alias("genre_id"), "artist_id")
    subtree = (distinct_in_parts(within, 4 * n_links).where("artist_id IS NOT NULL")
               .groupBy("genre_id").agg(F.count("*").alias("subtree_artists")))
    return (genre.select("genre_id")
            .join(descendants, "genre_id", "left")
            .join(direct, "genre_id", "left")
            .join(subtree, "genre_id", "left")
            .select("genre_id",
                    F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
                    F.coalesce("direct_artists", F.lit(0)).cast("bigint").alias("direct_artists"),
                    F.coalesce("subtree_artists", F.lit(0)).cast("bigint").alias("subtree_artists")))


def genre_cycles(genre: DataFrame) -> DataFrame:
    """Genres lying on a cycle of parent links, with the cycle's length and smallest id.

    Pointer doubling: after k rounds every genre knows its 2^k-th ancestor and the smallest id
    on the way. After ceil(log2(n)) + 1 rounds the 2^k-th ancestor of any non-terminating chain
    lies on its cycle, and every cycle node is such an ancestor, so the cycle nodes are exactly
    those ancestors. Each round is one join on the genre key; lineage is cut by checkpoints.
    """
    spark = genre.sparkSession
    fl_session.checkpoint_dir(spark)
    ids = genre.select("genre_id").distinct()
    # Edges to existing parents only; a dangling or null parent ends the chain.
    step = (genre.select("genre_id", "parent_id").where(F.col("parent_id").isNotNull())
            .join(ids.select(F.col("genre_id").alias("parent_id")), "parent_id", "left_semi")
            .dropDuplicates(["genre_id"])
            .select(F.col("genre_id").alias("node"), F.col("parent_id").alias("jump")))
    n = step.count()
    if n == 0:
        return spark.createDataFrame([], "genre_id bigint, cycle_length int, cycle_min_id bigint")
    rounds = max(1, (n).bit_length() + 1)
    jumps = step.checkpoint()
    for _ in range(rounds):
        nxt = jumps.select(F.col("node").alias("jump"), F.col("jump").alias("jump2"))
        jumps = (jumps.join(nxt, "jump")  # nodes whose jump terminates drop out
                 .select("node", F.col("jump2").alias("jump"))).checkpoint()
    on_cycle = jumps.select(F.col("jump").alias("node")).distinct()
    # Smallest id on each cycle: doubling again, restricted to cycle nodes, carrying a running min.
    cyc = (step.join(on_cycle, "node", "left_semi")
           .select("node", "jump", F.least("node", "jump").alias("low"))).checkpoint()
    for _ in range(rounds):
        nxt = cyc.select(F.col("node").alias("jump"), F.col("jump").alias("jump2"), F.col("low").alias("low2"))
        cyc = (cyc.join(nxt, "jump")
               .select("node", F.col("jump2").alias("jump"), F.least("low", "low2").alias("low"))).checkpoint()
    sizes = cyc.groupBy("low").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return (cyc.join(sizes, "low")
            .select(F.col("node").alias("genre_id"), "cycle_length", F.col("low").alias("cycle_min_id")))
