"""Scoring texts with a maximum-entropy language model on the words before each word.

The probability of a word is that of its class times that of the word within its class. Classes are
taken from the words' endings, which tell languages and word forms apart; a softmax chooses among them.
Within a class the word is found by a path of forks, each a softmax of two that starts from the
words' counts on either side. All these choices read the same features: the last word, the last two
words, and the word before the last, hashed into a table of weights that grows with the number of
training words. Words that no fork parts follow their counts, with some of each count set aside for
words never seen. The weights are trained by gradient updates that every task makes on its own documents,
averaged over all tasks; word counts travel between blocks of documents, never whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.blocks import BLOCK, from_blocks, in_blocks, messages, unpacked
from feedloom.llm.words import WordArrays, mixed, sliced
from feedloom.session import checkpoint_dir

# Class 0 is the end of a text; a word's class is kept in the low bits of its key.
CLASS_BITS = 5
CLASSES = 1 << CLASS_BITS
# Forks on the path to a word within its class; each path ends in a leaf of one or a few words.
DEPTH = 10
FEATURES = 3
BATCH = 49_152
# Log odds of a choice that only goes one way.
CERTAIN = 40
# Small corpora are read in smaller batches, so that this many gradient steps are made at least.
STEPS = 100
TRAIN = "__train"
_MARKS = np.isin(np.arange(256), list(b".,;:!?"))


class Tokens(NamedTuple):
    """Keys of all words and text ends; document ``d`` has ``keys[first[d]:first[d + 1]]``."""

    keys: np.ndarray
    first: np.ndarray


def tokens(arrays: WordArrays) -> Tokens:
    padded = np.concatenate([np.zeros(3, np.uint8), arrays.data])
    end = arrays.end + 3 - (_MARKS[padded[arrays.end + 2]] & (arrays.end - arrays.start > 1))
    ending = padded[end - 1].astype(np.uint64) << np.uint64(8) | padded[end - 2] * (end - 3 - arrays.start > 1)
    kind = mixed(ending + np.uint64(1)) % np.uint64(CLASSES - 1) + np.uint64(1)
    keys = arrays.hashes() >> np.uint64(CLASS_BITS) << np.uint64(CLASS_BITS) | kind
    return Tokens(np.insert(keys, arrays.first[1:], np.uint64(0)), arrays.first + np.arange(len(arrays.first)))


def contexts(text: Tokens) -> np.ndarray:
    """For each feature (rows) the hashed value at each token, all from tokens before it in its text."""
    place = np.arange(len(text.keys)) - np.repeat(text.first[:-1], np.diff(text.first))

    def before(steps: int) -> np.ndarray:
        moved = np.zeros(len(text.keys), np.uint64)
        moved[steps:] = text.keys[:-steps]
        return np.where(place >= steps, moved, np.uint64(steps))

    one, two = before(1), mixed(before(2))
    return np.stack([mixed(one), mixed(one + two), two])


def leaves(keys: np.ndarray) -> np.ndarray:
    """The leaf where each word's path ends: its class, then one bit for each fork."""
    return ((keys & np.uint64(CLASSES - 1)) << np.uint64(DEPTH) | keys >> np.uint64(64 - DEPTH)).astype(np.int64)


class Vocabulary(NamedTuple):
    """What is known of all training words.

    ``words`` and ``distinct`` count them by class; ``aside`` is set aside of each count, and ``mass`` is
    what remains of the counts in each leaf. For each step (rows) of the path to each leaf, ``code`` stands for
    the fork, ``right`` is 1 where the path goes right, and ``odds`` is the log ratio of counts, right to left.
    """

    words: np.ndarray
    distinct: np.ndarray
    aside: float
    mass: np.ndarray
    code: np.ndarray
    right: np.ndarray
    odds: np.ndarray


def vocabulary(leaf: np.ndarray, counts: np.ndarray) -> Vocabulary:
    """From the leaves in use and, a column for each, their words, distinct words, and words seen once and twice."""
    words, distinct = np.zeros((2, CLASSES << DEPTH), np.int64)
    words[leaf], distinct[leaf] = counts[:2]
    once, twice = counts[2:].sum(axis=1)
    aside = float((once + 0.5) / (once + 2 * twice + 1))
    mass = words - aside * distinct
    # Below fork i of a class lie i * 2 and i * 2 + 1; the top is 1 and the leaves come last.
    below = np.zeros((CLASSES, 2 << DEPTH))
    below[:, 1 << DEPTH:] = mass.reshape(CLASSES, -1)
    for level in reversed(range(DEPTH)):
        below[:, 1 << level:2 << level] = below[:, 2 << level:4 << level].reshape(CLASSES, -1, 2).sum(axis=2)
    sides = below.reshape(-1, 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        odds = np.clip(np.nan_to_num(np.log(sides[:, 1] / sides[:, 0])), -CERTAIN, CERTAIN).astype(np.float32)
    leaf = np.arange(len(mass))
    kind, end = leaf >> DEPTH << DEPTH, leaf & (1 << DEPTH) - 1 | 1 << DEPTH
    fork = np.stack([kind | end >> step for step in range(1, DEPTH + 1)])
    right = np.stack([end >> step & 1 for step in range(DEPTH)]).astype(np.float32)
    return Vocabulary(words.reshape(CLASSES, -1).sum(axis=1), distinct.reshape(CLASSES, -1).sum(axis=1), aside, mass,
                      mixed((fork + 1).astype(np.uint64) << np.uint64(20)), right, odds[fork])


class Weights:
    """A table of weights: one for each feature value and fork, then a row of all classes for each feature value.

    Feature values share weights where their hashes meet. The table grows with the cube root of the
    training words, so that it fits in memory for any corpus.
    """

    def __init__(self, n_words: int, value: float = 0):
        self.bits = 12 + round(math.log2(max(n_words, 1)) / 3)
        n_forks, self.n_values = 1 << self.bits, 1 << self.bits - 6
        self.table = np.full((n_forks // CLASSES + FEATURES * self.n_values + 1, CLASSES), value, np.float32)
        self.forks, self.classes = self.table[:n_forks // CLASSES].reshape(-1), self.table[n_forks // CLASSES:]

    def class_rows(self, context: np.ndarray) -> np.ndarray:
        """For each feature (rows) where the class weights of each token are."""
        return (context >> np.uint64(70 - self.bits)).astype(np.int64) + self.n_values * np.arange(FEATURES)[:, None]

    def class_odds(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unnormalised class probabilities, a row per token, and the sum of each row."""
        score = self.classes.take(rows[0], axis=0)
        for row in rows[1:]:
            score += self.classes.take(row, axis=0)
        score += self.classes[-1]
        odds = np.exp(np.clip(score, -40, 40, out=score), out=score)
        return odds, odds @ np.ones(CLASSES, np.float32)

    def paths(self, context: np.ndarray, leaf: np.ndarray, known: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each step of the paths to ``leaf``: places of the weights, odds of going the other way, and whether it goes right."""
        for code, odds, right in zip(known.code, known.odds, known.right):
            places = (context + code[leaf] >> np.uint64(64 - self.bits)).view(np.int64)
            score, goes_right = odds[leaf], right[leaf]
            for place in places:
                score += self.forks.take(place)
            yield places, np.exp(np.clip(score * (1 - 2 * goes_right), -CERTAIN, CERTAIN)), goes_right


def updated(weights: Weights, squares: Weights, text: Tokens, known: Vocabulary, rate: float = 0.15) -> None:
    """Adaptive gradient steps over ``text`` in batches; changes ``weights`` and ``squares`` in place."""
    context, leaf = contexts(text), leaves(text.keys)
    batch = min(BATCH, 1 + int(known.words.sum()) // STEPS)
    for at in range(0, len(leaf), batch):
        own, goal = context[:, at:at + batch], leaf[at:at + batch]
        rows = weights.class_rows(own)
        slope, total = weights.class_odds(rows)
        slope /= total[:, None]
        slope[np.arange(len(goal)), goal >> DEPTH] -= 1
        for column in rows:
            order = np.lexsort([(column - column.min() >> part & 0xFFFF).astype(np.uint16) for part in range(0, weights.bits - 6, 16)])
            row = column[order]
            begin = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            step = np.add.reduceat(slope.take(order, axis=0), begin)
            row = row[begin]
            squares.classes[row] += step ** 2
            weights.classes[row] -= rate * step / np.sqrt(squares.classes[row])
        step = slope.sum(axis=0)
        squares.classes[-1] += step ** 2
        weights.classes[-1] -= rate * step / np.sqrt(squares.classes[-1])

        places, slopes = [], []
        for place, other, right in weights.paths(own, goal, known):
            places.append(place.ravel())
            slopes.append(np.tile((1 - 2 * right) * other / (1 + other), FEATURES))
        step = np.bincount(np.concatenate(places), np.concatenate(slopes), len(weights.forks)).astype(np.float32)
        squares.forks += step * step
        step /= np.sqrt(squares.forks)
        step *= rate
        weights.forks -= step


def train(docs: DataFrame, known: Vocabulary) -> Weights:
    """The weights learned from all of ``docs``, each text read once.

    Every task takes gradient steps over its own documents, about two words for each weight that it
    sends. Spark then averages each weight over the tasks, by the squared gradients that they met.
    """
    n_words = int(known.words.sum())
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares = Weights(n_words), Weights(n_words, 1e-6)
        for batch in batches:
            for _, arrays in sliced(batch["text"], lower=True):
                updated(weights, squares, tokens(arrays), shared.value)
        row = np.flatnonzero(weights.table.any(axis=1))
        values = [pa.FixedSizeListArray.from_arrays(pa.array(x.table[row].ravel()), CLASSES).cast(pa.list_(pa.float32()))
                  for x in (weights, squares)]
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), *values], ["row", "weights", "squares"])

    weights = Weights(n_words)
    learned = docs.select("text").coalesce(1 + n_words // (2 * weights.table.size)).mapInArrow(learn, "row int, weights array<float>, squares array<float>")
    means = [F.sum(F.col("weights")[i] * F.col("squares")[i]) / F.sum(F.col("squares")[i]) for i in range(CLASSES)]
    found = learned.repartition("row").groupBy("row").agg(F.array(*means).cast("array<float>").alias("weights")).toArrow()
    weights.table[found["row"].to_numpy()] = found["weights"].combine_chunks().flatten().to_numpy().reshape(-1, CLASSES)
    return weights


def _keys(table: pa.Table) -> Iterator[tuple[int, Tokens]]:
    return ((at, tokens(arrays)) for at, arrays in sliced(table["text"], lower=True))


def _send_counts(table: pa.Table, n_blocks: int) -> Iterator[dict]:
    """Each distinct key of a block with its count in the block's training texts."""
    trains = table[TRAIN].to_numpy()
    every, counted = [], []
    for at, text in _keys(table):
        own, count = np.unique(text.keys, return_inverse=True)
        weight = np.repeat(trains[at:at + len(text.first) - 1], np.diff(text.first))
        every.append(own)
        counted.append(np.bincount(count, weight, len(own)))
    keys, place = np.unique(np.concatenate(every), return_inverse=True)
    return messages(table[BLOCK][0].as_py(), n_blocks, keys, np.bincount(place, np.concatenate(counted), len(keys)))


TOTALS = "block int, bucket int, counts binary, leaf int, words long, n_distinct long, once long, twice long"
TOTALS_ARROW = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("counts", pa.binary()), ("leaf", pa.int32()),
                          *((name, pa.int64()) for name in ("words", "n_distinct", "once", "twice"))])


def _totals(table: pa.Table) -> pa.Table:
    """For each block the corpus counts of the keys it sent, in their order; and for each leaf what it holds.

    A leaf has its words, distinct words, and how many occur once and twice.
    """
    sent, counts = unpacked(table["keys"]), unpacked(table["counts"], np.uint32)
    keys, place = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.bincount(place, np.concatenate(counts), len(keys)).astype(np.int64)
    ends = np.cumsum([len(own) for own in sent])
    answers = {"block": table["block"], "bucket": table["bucket"],
               "counts": pa.array([total[own].tobytes() for own in np.split(place, ends[:-1])], pa.binary())}
    seen = total[total > 0]
    leaf, place = np.unique(leaves(keys[total > 0]), return_inverse=True)
    held = [np.bincount(place, x, len(leaf)).astype(np.int64) for x in (seen, seen > 0, seen == 1, seen == 2)]
    held = {"leaf": leaf, **dict(zip(TOTALS_ARROW.names[4:], held))}
    return pa.concat_tables([
        pa.table({name: part[name] if name in part else pa.nulls(len(next(iter(part.values()))), kind)
                  for name, kind in zip(TOTALS_ARROW.names, TOTALS_ARROW.types)}).cast(TOTALS_ARROW)
        for part in (answers, held)])


def _scored(table: pa.Table, totals: pa.Table, weights: Weights, known: Vocabulary) -> pa.Table:
    parts = list(_keys(table))
    keys = np.unique(np.concatenate([text.keys for _, text in parts]))
    counts = np.concatenate(unpacked(totals.sort_by("bucket")["counts"], np.int64))
    n, v = int(known.words.sum()), int(known.distinct.sum())
    unseen = np.where(known.words > 0, known.aside * known.distinct / np.maximum(known.words, 1), 1).astype(np.float32)
    columns = [[], [], [], []]
    for _, text in parts:
        count = counts[np.searchsorted(keys, text.keys)]
        leaf, context = leaves(text.keys), contexts(text)
        model = np.empty(len(count))
        for at in range(0, len(count), BATCH):
            part = slice(at, at + BATCH)
            own, seen = leaf[part], count[part]
            odds, total = weights.class_odds(weights.class_rows(context[:, part]))
            against = np.ones(len(own))
            for _, other, _ in weights.paths(context[:, part], own, known):
                against *= 1 + other
            kind = own >> DEPTH
            inside = (np.maximum(seen, 1) - known.aside) / np.where(seen > 0, known.mass[own], 1) * (1 - unseen[kind])
            known_word = odds[np.arange(len(own)), kind] / against * inside
            model[part] = np.log10(np.where(seen > 0, known_word, odds @ unseen) / total)
        base = np.log10((count + 0.5) / (n + 0.5 * (v + 1)))
        for column, values in zip(columns, (np.ones(len(count), np.int64), (count > 0).astype(np.int64), base, model)):
            column.append(np.add.reduceat(values, text.first[:-1]))
    arrays = [pa.array(np.concatenate(column)) for column in columns]
    return pa.table([table["doc_id"], table[TRAIN], arrays[0], arrays[1], pa.array(np.full(table.num_rows, n)), arrays[2], arrays[3]],
                    names=["doc_id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, trains: str) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` under a model of those where column ``trains`` is true.

    Returns ``doc_id, trained, n_tokens, n_known, train_tokens, base_score, score``. A-Z count as a-z; every text
    has an end as its last token, so an empty or null text has one token. ``n_known`` tokens occur in
    training texts, which have ``train_tokens`` in all. ``base_score`` is the probability under the words'
    counts alone, each half a count higher, with one more word standing for all others.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(trains, F.lit(False)).alias(TRAIN))
    blocks, n_blocks = in_blocks(docs, 16 << 20)
    totals = (from_blocks(blocks, lambda table: _send_counts(table, n_blocks))
              .groupBy("bucket").applyInArrow(_totals, TOTALS).checkpoint())
    names = TOTALS_ARROW.names[4:]
    held = totals.where("leaf IS NOT NULL").groupBy("leaf").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    known = vocabulary(held["leaf"].to_numpy(), np.stack([held[name].to_numpy() for name in names]))
    model = docs.sparkSession.sparkContext.broadcast((train(docs.where(TRAIN), known), known))
    return blocks.groupBy(BLOCK).cogroup(totals.where("block IS NOT NULL").groupBy("block")).applyInArrow(
        lambda texts, counts: _scored(texts, counts, *model.value),
        "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
