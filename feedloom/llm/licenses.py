"""Finding license notices in documents.

The known notices are full license texts, the headers that files carry, and short wordings, in the
folder ``notices``. Overlapping windows of each document retrieve the notices that it may hold, by MinHash;
then every run of words as long as such a notice is compared with it by the shingles they share.

A window and a piece of a notice, both of ``WINDOW`` shingles, meet if they have the same least hash in any of
``BANDS`` orders of all hashes. Windows start every ``STEP`` shingles, so one lies within two shingles of
the piece: a whole piece is missed once in over a million times, one that lacks three shingles less than once in a
thousand, and notices of over ``WINDOW`` shingles have several pieces. Shorter notices are retrieved by windows of
one shingle, whose least hash is their own; these never miss.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import checkpoint_dir

SHINGLE = 5
CONTAINED = 0.8
WINDOW = 16
STEP = 4
BANDS = 10
# Most pieces of a notice that windows are compared with, spread over its length.
PIECES = 8


def known_notices() -> dict[str, str]:
    """The notices of each license by SPDX identifier, parted by lines of ``%%``; each license has a file."""
    folder = files("feedloom.llm") / "notices"
    return {file.name.removesuffix(".txt"): file.read_text("utf-8")
            for file in sorted(folder.iterdir(), key=lambda file: file.name) if file.name.endswith(".txt")}


def _words(text: Column) -> Column:
    """The words of ``text`` in lower case without marks."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is computed once however often ``result`` reads it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _shingles(words: Column, size: int, begins: list[str] | None = None) -> Column:
    """For each place of array ``words`` the hash of ``size`` words from there on, fewer at the end.

    Null at places where the first word is none of ``begins``.
    """
    def shingle(at: Column) -> Column:
        own = F.xxhash64(F.slice(words, at, size))
        return own if begins is None else F.when(F.get(words, at - 1).isin(begins), own)

    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(1), F.size(words)), shingle))


def _min_hashes(shingles: Column, starts: Column) -> Column:
    """The least hash in each band of the windows of ``shingles`` that begin at ``starts`` (from 1)."""
    def band(number: int) -> Column:
        ordered = F.transform(shingles, lambda own: own.bitwiseXOR(F.xxhash64(F.lit(number))))
        return _with(ordered, lambda own: F.transform(starts, lambda at: F.array_min(F.slice(own, at, WINDOW))))

    return F.concat(*map(band, range(BANDS)))


def notices(spark: SparkSession, texts: dict[str, str]) -> DataFrame:
    """One row per notice with words: ``license``, ``notice`` (its number there), ``words``, ``shingles`` and ``keys``.

    ``length`` counts all shingles, ``size`` the distinct ones. A notice of fewer than five words is one shingle.
    ``keys`` are the hashes that retrieve the notice. For a short notice these are one shingle more than it may lack.
    """
    given = F.explode(F.array(*[F.struct(F.lit(name).alias("license"), F.lit(own).alias("texts")) for name, own in texts.items()]))
    rows = (spark.range(1).select(given.alias("of")).select("of.license", F.posexplode(F.split("of.texts", "\n%%\n")).alias("notice", "text"))
            .select("license", "notice", _words(F.col("text")).alias("words")).where(F.size("words") > 0))
    length = F.greatest(F.size("words") - (SHINGLE - 1), F.lit(1))
    rows = rows.withColumn("length", length)
    last = F.least(F.ceil(F.col("length") / WINDOW), F.lit(PIECES)) - 1
    starts = F.transform(F.sequence(F.lit(0), last.cast("int")),
                         lambda piece: (1 + piece * (F.col("length") - WINDOW) / F.greatest(last, F.lit(1))).cast("int"))
    few = F.slice(F.array_distinct("shingles"), F.lit(1), (F.col("size") - F.ceil(CONTAINED * F.col("size")) + 1).cast("int"))
    # Written out, or else Spark would compute the shingles again for every expression that reads them.
    return (rows.withColumn("shingles", F.slice(_shingles(F.col("words"), SHINGLE), F.lit(1), F.col("length")))
            .withColumn("size", F.size(F.array_distinct("shingles"))).checkpoint()
            .withColumn("keys", F.when(F.col("length") < WINDOW, few).otherwise(_min_hashes(F.col("shingles"), starts))))


def find_notices(docs: DataFrame, texts: dict[str, str] | None = None) -> DataFrame:
    """The license notices in ``docs``: ``doc_id, license, word, contained``, one row per document and license.

    ``contained`` is the largest share of a notice's shingles found in one run of words as long as the
    notice, at least ``CONTAINED``, and ``word`` the place (from 0) where the first such run begins to match.
    Where notices of several licenses fit the same words, as those of two versions do, the one that
    shares most with them counts. Rows that share an id count as one document; null texts have no notices.
    """
    checkpoint_dir(docs.sparkSession)
    known = notices(docs.sparkSession, known_notices() if texts is None else texts)
    # Notices come from the caller's memory, so what retrieves them may be collected.
    begins: dict[int, list[str]] = {}
    keys: set[int] = set()
    for row in known.select(F.size("words").alias("n"), F.get("words", F.lit(0)).alias("first"), "keys").collect():
        keys.update(row["keys"])
        if row["n"] < SHINGLE:
            begins.setdefault(row["n"], []).append(row["first"])
    wanted = F.array_remove(F.split(F.lit(",".join(map(str, sorted(keys)))), ","), "").cast("array<long>")

    def short(words: Column) -> list[Column]:
        """Shingles of fewer than five words, at the words that short notices begin with."""
        return [_shingles(words, size, sorted(set(own))) for size, own in sorted(begins.items())]

    def retrieved(words: Column) -> Column:
        """The keys of notices that windows of ``words`` meet."""
        return _with(_shingles(words, SHINGLE), lambda own: F.array_intersect(
            F.concat(own, *short(words), _min_hashes(own, F.sequence(F.lit(1), F.size(own), F.lit(STEP)))), wanted))

    def met(text: Column) -> Column:
        """What ``retrieved`` gives for ``text``, never null, or else Spark would compute it again to filter nulls.

        It reads the text once: Spark filters by it early, and would split the text again for every further reading.
        """
        return F.coalesce(_with(_words(text), retrieved), F.array().cast("array<long>"))

    marks = known.select("notice", "license", "length", "size", F.explode(F.array_distinct("shingles")).alias("shingle"))
    candidates = docs.select("doc_id", "text", met(F.col("text")).alias("met")).where(F.size("met") > 0)
    # The number of words is a column of its own, or else all words would go along with each shingle.
    split = candidates.select("doc_id", F.xxhash64("text").alias("text"), "met", _words(F.col("text")).alias("words")).withColumn("n", F.size("words"))
    # The shingles are made in the generator itself: as a column they would be computed again to filter rows.
    every = F.concat(_shingles(F.col("words"), SHINGLE), *short(F.col("words")))
    hits = (split.select("doc_id", "text", "n", "met", F.posexplode(every).alias("at", "shingle"))
            .join(F.broadcast(marks), "shingle").join(F.broadcast(known.select("license", "notice", "keys")), ["license", "notice"])
            .where(F.arrays_overlap("met", "keys")).withColumn("place", F.col("at") % F.col("n")))
    return _one_per_license(_runs(hits))


def _runs(hits: DataFrame) -> DataFrame:
    """The best run of each stretch of a text where runs contain enough of a notice, with ``begin``, ``end`` and ``shared``.

    A shingle counts for all runs that hold it, once each: for those that start after its last occurrence
    before and up to its place. The sum over these ranges of starts gives what each run shares.
    """
    notice = ["doc_id", "text", "license", "notice", "length", "size"]
    before = F.coalesce(F.lag("place").over(Window.partitionBy(*notice, "shingle").orderBy("place")), F.lit(-1))
    first = F.greatest(F.col("before") + 1, F.col("place") - F.col("length") + 1)
    steps = F.inline(F.array(F.struct(first.alias("start"), F.lit(1).alias("step")),
                             F.struct((F.col("place") + 1).alias("start"), F.lit(-1).alias("step"))))
    by_start = Window.partitionBy(*notice).orderBy("start")
    enough = F.col("shared") >= CONTAINED * F.col("size")
    return (hits.withColumn("before", before).select(*notice, steps).groupBy(*notice, "start").agg(F.sum("step").alias("step"))
            .withColumn("shared", F.sum("step").over(by_start)).withColumn("next", F.lead("start").over(by_start))
            .withColumn("stretch", F.sum(F.when(enough, 0).otherwise(1)).over(by_start)).where(enough)
            .groupBy(*notice, "stretch").agg(F.max(F.struct("shared", (-F.col("start")).alias("back"), "next")).alias("best"))
            .select("doc_id", "text", "license", (F.col("best.next") - 1).alias("begin"),
                    (F.col("length") - 1 - F.col("best.back")).alias("end"), F.col("best.shared").alias("shared"),
                    (F.col("best.shared") / F.col("size")).alias("contained")))


def _one_per_license(runs: DataFrame) -> DataFrame:
    """The best of ``runs`` for each document and license, without those where another license's notice fits better."""
    def fits_better(other: Column, own: Column) -> Column:
        more = (other["shared"] > own["shared"]) | ((other["shared"] == own["shared"]) & (other["contained"] > own["contained"]))
        return more & (other["license"] != own["license"]) & (other["begin"] <= own["end"]) & (own["begin"] <= other["end"])

    fitting = F.filter("runs", lambda own: ~F.exists("runs", lambda other: fits_better(other, own)))
    return (runs.groupBy("doc_id", "text").agg(F.collect_list(F.struct("license", "begin", "end", "shared", "contained")).alias("runs"))
            .select("doc_id", F.inline(fitting)).groupBy("doc_id", "license")
            .agg(F.max(F.struct("contained", (-F.col("begin")).alias("back"))).alias("best"))
            .select("doc_id", "license", (-F.col("best.back")).cast("long").alias("word"), F.col("best.contained").alias("contained")))
