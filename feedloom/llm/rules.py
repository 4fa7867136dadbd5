"""Quality rules that vote on documents instead of vetoing them.

Each rule votes for a document, against it, or abstains. How telling a vote is gets estimated without
labels (weak supervision): expectation-maximisation alternates between each document's probability
of being good and how often each rule casts each vote on good documents and on each kind of bad ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.words import words
from feedloom.session import checkpoint_dir

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words"]


def removed_chars(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` match ``pattern``."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``STATISTICS`` added, replacing columns of those names.

    ``word_chars`` counts the characters in words, ``n_symbols`` those of ``SYMBOLS``, ``n_upper`` capital
    letters, ``n_lines`` the lines that have a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words within runs of eight words found twice or more in the text, the first
    run included. A null text counts as empty.
    """
    docs = docs.drop(*STATISTICS)
    given = docs.columns
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Each step is a projection of its own: a column named in a lambda is then read, not recomputed.
    steps = docs.withColumns({"__words": words(F.col("text")), "__lines": lines})
    runs = F.transform(F.sequence(F.lit(1), F.size("__words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("__words", i, WINDOW)))
    steps = steps.withColumns({
        "__joined": F.array_join("__words", ""),
        "__runs": F.when(F.size("__words") > WINDOW, runs),
        "n_words": F.size("__words").cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
    }).drop("__words", "__lines")
    placed = F.sort_array(F.transform("__runs", lambda run, i: F.struct(run.alias("run"), i.alias("place"))))
    steps = steps.withColumns({
        "word_chars": F.length("__joined").cast("long"),
        "n_symbols": removed_chars(F.col("__joined"), SYMBOLS),
        "n_upper": removed_chars(F.col("__joined"), r"\p{Lu}+"),
        "__placed": F.when(F.size(F.array_distinct("__runs")) < F.size("__runs"), placed),
    }).drop("__joined", "__runs")
    twice = F.filter("__placed", lambda x, i: (x["run"] == F.get("__placed", i - 1)["run"]) | (x["run"] == F.get("__placed", i + 1)["run"]))
    begins = F.sort_array(F.transform(twice, lambda x: x["place"]))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(begins, nothing, lambda had, at: F.struct(
        (at + WINDOW).alias("end"), (had["n"] + F.least(F.lit(WINDOW), at + WINDOW - had["end"])).alias("n")), lambda had: had["n"])
    return (steps.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .select(*given, *STATISTICS))


def _vote(share: Column, good_below: float, bad_above: float) -> Column:
    return F.when(share > bad_above, -1).when(share <= good_below, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """Each rule's vote on a row with ``STATISTICS``: 1 good, -1 bad, 0 abstains."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    word_length = share("word_chars", "n_words")
    return {
        "symbols": _vote(share("n_symbols", "word_chars"), 0.01, 0.08),
        "capitals": _vote(share("n_upper", "word_chars"), 0.15, 0.5),
        "repeated_lines": F.when(F.col("n_lines") < 2, 0).otherwise(_vote(share("n_dup_lines", "n_lines"), 0.1, 0.5)),
        "repeated_words": _vote(share("n_repeat_words", "n_words"), 0.1, 0.3),
        "word_length": F.when((word_length < 2) | (word_length > 20), -1).when(word_length.between(3, 12), 1).otherwise(0),
    }


def vote_weights(counts: dict[tuple[int, ...], int], rounds: int = 50) -> list[tuple[float, list[dict[int, float]]]]:
    """Fit the rules on how many documents got each combination of votes.

    Bad documents come in kinds, one per rule: a text of symbols need not repeat itself. Returned are,
    for each kind, its log odds against good documents and what each rule's votes add to them. The fit
    starts from documents without a vote against them as good and from the others as of the kinds
    whose rules voted so.
    """
    if not counts:
        return []
    rules = range(len(next(iter(counts))))
    kinds = [None, *rules]
    member = {}
    for cast in counts:
        against = [rule for rule in rules if cast[rule] == -1] or [None]
        member[cast] = {kind: 0.9 * (kind in against) / len(against) + 0.1 / len(kinds) for kind in kinds}
    for _ in range(rounds):
        total = dict.fromkeys(kinds, 1.0)
        seen = {(kind, rule, vote): 1 / 3 for kind in kinds for rule in rules for vote in (-1, 0, 1)}
        for cast, n in counts.items():
            for kind in kinds:
                total[kind] += n * member[cast][kind]
                for rule in rules:
                    seen[kind, rule, cast[rule]] += n * member[cast][kind]
        fitted = [(math.log(total[kind] / total[None]),
                   [{vote: math.log(seen[kind, rule, vote] / total[kind] * total[None] / seen[None, rule, vote])
                     for vote in (-1, 0, 1)} for rule in rules]) for kind in rules]
        for cast in counts:
            odds = [math.exp(min(500.0, prior + sum(weight[rule][cast[rule]] for rule in rules))) for prior, weight in fitted]
            member[cast] = dict(zip(kinds, (x / (1 + sum(odds)) for x in (1.0, *odds))))
    return fitted


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, and with ``STATISTICS``, ``base_failed``, ``quality`` and ``kept`` added.

    ``quality`` is the probability that a document is good, given all votes. ``base_failed`` marks texts
    of under 20 words or with over 30 % of their words in repeated runs; these are never kept, others
    when ``quality`` is at least a half. The rules are fitted on all of ``docs``, by way of a table with a
    row per combination of votes (3 to the power of the number of rules at most).
    """
    checkpoint_dir(docs.sparkSession)
    rules = votes()
    cast = (with_statistics(docs.drop("base_failed", "quality", "kept")).drop("text")
            .withColumn("__votes", F.array(*rules.values())).checkpoint())
    counts = {tuple(r["__votes"]): r["count"] for r in cast.groupBy("__votes").count().collect()}
    against = F.lit(0.0)
    for prior, weights in vote_weights(counts):
        odds = F.lit(prior)
        for rule, weight in enumerate(weights):
            vote = F.get("__votes", F.lit(rule))
            odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
        against = against + F.exp(odds)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (cast.withColumns({"base_failed": failed, "quality": 1 / (1 + against)})
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop("__votes"))
