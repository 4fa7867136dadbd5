"""A quality classifier made of a few readable rules over text statistics.

Small decision trees are grown on a sample of labelled documents; each path in them is a rule such as
"few distinct words and many symbols". A logistic model with an absolute-value penalty (lasso) weighs
the rules and drops most of them. What is left is compiled into one Spark expression, so scoring reads
each text once and needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.rules import removed_chars
from feedloom.llm.samples import labelled_sample
from feedloom.llm.words import words

FEATURES = ["n_words", "word_length", "distinct_words", "symbols", "capitals", "digits", "marks", "line_words", "distinct_lines"]
# Documents of each label that the trees and weights are fitted on, at most.
SAMPLE = 10_000

Rule = tuple[tuple[int, bool, float], ...]


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with the statistics ``FEATURES`` of ``text`` as doubles; a null text counts as empty."""
    docs = docs.drop(*FEATURES)
    given = docs.columns
    lines = F.array_remove(F.split(F.coalesce("text", F.lit("")), "\\s*\n\\s*"), "")
    docs = docs.withColumns({"__words": words(F.col("text")), "__lines": lines}).withColumn("__joined", F.array_join("__words", ""))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0)).cast("double")

    n_words, n_chars, n_lines, joined = F.size("__words"), F.length("__joined"), F.size("__lines"), F.col("__joined")
    return docs.withColumns({
        "n_words": n_words.cast("double"),
        "word_length": share(n_chars, n_words),
        "distinct_words": share(F.size(F.array_distinct("__words")), n_words),
        "symbols": share(removed_chars(joined, "[#*$%&|<>=~^_{}\\[\\]\\\\]+"), n_chars),
        "capitals": share(removed_chars(joined, r"\p{Lu}+"), n_chars),
        "digits": share(removed_chars(joined, "[0-9]+"), n_chars),
        "marks": share(removed_chars(joined, "[!?.,;:]+"), n_chars),
        "line_words": share(n_words, n_lines),
        "distinct_lines": share(F.size(F.array_distinct("__lines")), n_lines),
    }).select(*given, *FEATURES)


def _split(x: np.ndarray, y: np.ndarray, features: np.ndarray) -> tuple[int, float] | None:
    """The feature and threshold that leave the purest halves."""
    best, found = len(y) * y.mean() * (1 - y.mean()) - 1e-9, None
    for feature in features:
        for threshold in np.unique(np.quantile(x[:, feature], np.linspace(0.02, 0.98, 25))):
            left = x[:, feature] <= threshold
            if not 5 <= left.sum() <= len(y) - 5:
                continue
            impure = sum(part.sum() * (1 - part.mean()) for part in (y[left], y[~left]))
            if impure < best:
                best, found = impure, (int(feature), float(threshold))
    return found


def _paths(x: np.ndarray, y: np.ndarray, random: np.random.Generator, depth: int, path: Rule = ()) -> list[Rule]:
    """The conjunctions on the way to every node of a tree grown on ``x`` and ``y``."""
    split = _split(x, y, random.permutation(x.shape[1])[:5]) if depth and len(y) >= 20 else None
    rules = [path] if path else []
    if split:
        feature, threshold = split
        left = x[:, feature] <= threshold
        for side, above in ((left, False), (~left, True)):
            rules += _paths(x[side], y[side], random, depth - 1, (*path, (feature, above, threshold)))
    return rules


def _holds(rules: list[Rule], x: np.ndarray) -> np.ndarray:
    held = np.ones((len(x), len(rules)))
    for i, rule in enumerate(rules):
        for feature, above, threshold in rule:
            held[:, i] *= (x[:, feature] > threshold) == above
    return held


def _lasso(held: np.ndarray, y: np.ndarray, penalty: float, steps: int = 500) -> tuple[float, np.ndarray]:
    """Logistic weights by accelerated proximal gradient steps; the intercept is not penalised."""
    held = np.column_stack([np.ones(len(y)), held])
    rate = 4 * len(y) / np.linalg.norm(held, 2) ** 2
    weight = ahead = np.zeros(held.shape[1])
    for step in range(steps):
        slope = held.T @ (1 / (1 + np.exp(-held @ ahead)) - y) / len(y)
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        ahead, weight = new + step / (step + 3) * (new - weight), new
    return float(weight[0]), weight[1:]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a rule is a tuple of (feature number, is above, threshold)."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        """The probability of label 1 for a row with ``FEATURES``."""
        odds = F.lit(self.intercept)
        for rule, weight in self.rules:
            held = F.lit(True)
            for feature, above, threshold in rule:
                value = F.col(FEATURES[feature])
                held = held & (value > threshold if above else value <= threshold)
            odds = odds + F.when(held, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, trees: int = 30, depth: int = 3, penalty: float = 1e-3) -> RuleEnsemble:
    """Learn from the ``docs`` that ``labels`` (``doc_id, label``) marks 0 or 1, from at most ``sample`` of either.

    Rows without a label don't count. With one label only, or none, the ensemble has no rules and scores
    that label's share.
    """
    rows = [tuple(r) for label in (0, 1) for r in
            with_features(labelled_sample(docs, labels, label, sample)).select("label", *FEATURES).collect()]
    rows = np.array(rows, float).reshape(-1, 1 + len(FEATURES))
    y, x = rows[:, 0], rows[:, 1:]
    share = (y.sum() + 1) / (len(y) + 2)
    if len(set(y)) < 2:
        return RuleEnsemble(float(np.log(share / (1 - share))), [])
    random = np.random.default_rng(1)
    rules = set()
    for _ in range(trees):
        drawn = random.integers(0, len(y), min(len(y), 4_000))
        rules.update(_paths(x[drawn], y[drawn], random, depth))
    rules = sorted(rules)
    intercept, weights = _lasso(_holds(rules, x), y, penalty)
    return RuleEnsemble(intercept, [(rule, float(w)) for rule, w in zip(rules, weights) if abs(w) > 1e-4])


def with_score(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``docs`` with the double ``score``, 0 to 1: how likely the text is of good quality."""
    docs = docs.drop("score")
    given = [F.col(f"__given.{name}").alias(name) for name in docs.columns]
    scored = with_features(docs.select(F.struct(*docs.columns).alias("__given"), F.col("text")))
    return scored.select(*given, model.score().alias("score"))


def accepted(docs: DataFrame, model: RuleEnsemble, threshold: float) -> DataFrame:
    """The documents that score at least ``threshold``, with their score.

    The condition stands in a generator: as a filter it would be moved below the statistics, and every
    rule would then compute them anew.
    """
    once = F.when(F.col("score") >= threshold, F.array(F.lit(True)))
    return with_score(docs, model).withColumn("__kept", F.explode(once)).drop("__kept")
