"""A toxicity classifier on subwords, which also recognises misspelled insults.

A word is the average of the vectors of its character n-grams, a passage the average of its words, and
a linear softmax tells the two classes apart; vectors and softmax are trained together. One insult in a
long text would vanish in an average over the text, so every run of a few words is scored and the
worst one counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.samples import labelled_sample

BUCKETS = 1 << 16
WIDTH = 4
RUN = 8
LEAST_DOCUMENTS = 5
# Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 1_000
# A worker keeps the scores of up to so many words.
REMEMBERED = 500_000


def subwords(word: bytes) -> list[int]:
    """Hash buckets of the word itself and of its 3- to 5-byte pieces, ends marked."""
    word = b"<" + word + b">"
    return [zlib.crc32(word) % BUCKETS, *(zlib.crc32(word[i:i + n]) % BUCKETS for n in (3, 4, 5) for i in range(len(word) - n + 1))]


def split(text: str | None) -> list[bytes]:
    """The words of ``text`` in lower case; a word right after itself is left out."""
    words = (text or "").lower().encode().split()
    return [word for word, before in zip(words, [None, *words]) if word != before]


def _runs(n: int) -> np.ndarray:
    """First word of each run of ``RUN`` words in a text of ``n`` words, half overlapping."""
    return np.minimum(np.arange(0, max(n - RUN // 2, 1), RUN // 2), max(n - RUN, 0))


@dataclass
class SubwordModel:
    """``margins`` holds, per subword, the log odds its vector adds for the toxic class."""

    margins: np.ndarray
    bias: float
    _known: dict[bytes, float] = field(default_factory=dict)

    def __getstate__(self):
        return {"margins": self.margins, "bias": self.bias, "_known": {}}

    def margin(self, text: str | None) -> float:
        """The log odds that the worst run of words adds; 0 for a text without words."""
        words, known = split(text), self._known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = float(self.margins[subwords(word)].mean())
        sums = np.concatenate([[0.0], np.cumsum([known[word] for word in words])])
        size = min(RUN, len(words))
        return float((sums[size:] - sums[:len(sums) - size]).max() / size) if size else 0.0

    def score(self, text: str | None) -> float:
        """The probability that ``text`` is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.margin(text) + self.bias, -500, 500))))


def _calibrated(margin: np.ndarray, y: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Scale and shift that turn the documents' margins into probabilities (Platt scaling)."""
    scale, shift = 1.0, 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(scale * margin + shift, -50, 50)))
        slope = np.array([(p - y) @ margin, (p - y).sum()]) + 1e-2 * np.array([scale - 1, shift])
        spread = np.maximum(p * (1 - p), 1e-6)
        curve = np.array([[spread @ margin ** 2, spread @ margin], [spread @ margin, spread.sum()]]) + 1e-1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        scale, shift = scale - np.clip(step[0], -0.5, 0.5), shift - np.clip(step[1], -0.5, 0.5)
    return float(max(scale, 0.1)), float(shift)


def _train(texts: list[str], y: np.ndarray) -> SubwordModel:
    random = np.random.default_rng(3)
    number: dict[bytes, int] = {}
    docs = [np.array([number.setdefault(word, len(number)) for word in split(text)], np.int64) for text in texts]
    pieces = [subwords(word) for word in number] or [[0]]
    size = np.array([len(p) for p in pieces])
    flat, begin = np.concatenate(pieces), np.concatenate([[0], np.cumsum(size)[:-1]])

    def pieces_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of ``words`` in a row, and where each word's begin."""
        starts = np.cumsum(size[words]) - size[words]
        return flat[np.arange(size[words].sum()) + np.repeat(begin[words] - starts, size[words])], starts

    # A piece must occur in a few documents to count, else single texts are learned by heart.
    frequency = np.zeros(BUCKETS, np.int64)
    for doc in filter(len, docs):
        frequency[np.unique(pieces_of(np.unique(doc))[0])] += 1
    common = (frequency >= LEAST_DOCUMENTS)[:, None]
    # A text of fewer words is one shorter run; the places left over hold any word and weigh nothing.
    parts = [(i, d[a:a + RUN]) for i, d in enumerate(docs) if len(d) for a in _runs(len(d))]
    owner = np.array([i for i, _ in parts], np.int64)
    runs = np.array([np.pad(part, (0, RUN - len(part))) for _, part in parts], np.int64).reshape(-1, RUN)
    length = np.array([len(part) for _, part in parts], np.int64).reshape(-1, 1)
    share = (np.arange(RUN) < length) / np.maximum(length, 1)
    vectors, softmax, offset = np.zeros((BUCKETS, WIDTH)), random.normal(0, 1, (WIDTH, 2)), np.zeros(2)
    squares = [np.full_like(p, 1e-8) for p in (vectors, softmax, offset)]

    def step(chosen: np.ndarray) -> None:
        """One adaptive gradient step on the softmax loss, with both classes weighing the same."""
        label = y[owner[chosen]].astype(int)
        words, members = np.unique(runs[chosen], return_inverse=True)
        own, starts = pieces_of(words)
        by_member = (np.add.reduceat(vectors[own], starts) / size[words][:, None])[members.reshape(-1, RUN)]
        passage = (by_member * share[chosen][:, :, None]).sum(axis=1)
        logits = passage @ softmax + offset
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = p / p.sum(axis=1, keepdims=True) - np.eye(2)[label]
        error *= (0.5 / np.maximum(np.bincount(label, minlength=2), 1))[label][:, None]
        to_words = np.repeat(error @ softmax.T, RUN, axis=0) * share[chosen].reshape(-1, 1)
        by_word = [np.bincount(members.ravel(), column, len(words)) / size[words] for column in to_words.T]
        by_piece = np.stack([np.bincount(own, np.repeat(column, size[words]), BUCKETS) for column in by_word], axis=1)
        slopes = common * by_piece, passage.T @ error, error.sum(axis=0)
        for value, slope, square, rate in zip((vectors, softmax, offset), slopes, squares, (0.5, 0.05, 0.05)):
            square += slope ** 2
            value -= rate * slope / np.sqrt(square)

    def drawn(kind: np.ndarray, n: int) -> np.ndarray:
        return random.choice(kind, min(len(kind), n), replace=False)

    toxic, clean = np.flatnonzero(y[owner] == 1), np.flatnonzero(y[owner] == 0)
    if not (len(toxic) and len(clean)):
        return SubwordModel(np.zeros(BUCKETS), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    # First every run of a toxic document counts as toxic; then only the worst one of each document.
    for _ in range(20):
        step(np.concatenate([drawn(toxic, 10_000), drawn(clean, 10_000)]))
    for _ in range(8):
        by_word = np.add.reduceat((vectors @ (softmax[:, 1] - softmax[:, 0]))[flat], begin) / size
        order = np.lexsort((-(by_word[runs] * share).sum(axis=1), owner))
        worst = order[np.concatenate([[True], np.diff(owner[order]) > 0])]
        for _ in range(4):
            step(np.concatenate([worst, drawn(clean, 5_000)]))
    model = SubwordModel(vectors @ (softmax[:, 1] - softmax[:, 0]), 0.0)
    scale, shift = _calibrated(np.array([model.margin(text) for text in texts]), y)
    return SubwordModel(scale * model.margins, shift)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SubwordModel:
    """Learn from the ``docs`` that ``labels`` (``doc_id, label``) marks 0 or 1, from at most ``sample`` of either.

    Rows without a label don't count. With one label only, or none, every text gets that label's share.
    """
    rows = [r for label in (0, 1) for r in labelled_sample(docs, labels, label, sample).orderBy(F.xxhash64("text")).collect()]
    return _train([r["text"] for r in rows], np.array([r["label"] for r in rows], float))


def with_score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``docs`` with the double ``score``, 0 to 1: how likely the text is toxic. Whole texts are read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scored = shared.value.score
        for texts in batches:
            yield pd.Series([scored(text) for text in texts], dtype="float64")

    return docs.withColumn("score", score("text"))
