"""Corpus operations against plain restatements of what they compute."""

from __future__ import annotations

import collections
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from corpus import SCHEMA, documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedloom.llm import (classifier, language_model, licenses, mixing, packing, passages, rules, simhash, sketches,
                          toxicity)
from feedloom.llm.words import word_count

RANKS = "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


def split(text):
    return (text or "").encode().split()


def test_repeated_passages(docs):
    length = 35
    texts = [(r[0], split(r[1])) for r in documents()]
    seen = collections.Counter(tuple(w[i:i + length]) for _, w in texts for i in range(len(w) - length + 1))
    want = []
    for doc_id, w in texts:
        gone = {k for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for k in range(i, i + length)}
        want.append((doc_id, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    got = [(r["doc_id"], r["n_words"], r["n_removed"], split(r["text"])) for r in passages.remove_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(r[2] for r in want) > 500


def test_near_duplicates(docs):
    def fingerprint(text):
        w = split((text or "").lower() if (text or "").isascii() else "".join(c.lower() if c.isascii() else c for c in text))
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(len(w) - 2, 1))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {(r[0], fingerprint(r[1])) for r in documents() if r[0] is not None}
    group = {i: i for i, _ in prints}
    for _ in range(20):
        for i, a in prints:
            group[i] = min(group[j] for j, b in prints if (a ^ b).bit_count() <= 3)
    got = simhash.near_duplicate_groups(simhash.with_fingerprint(docs)).where("doc_id IS NOT NULL").collect()
    assert {(r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in got} == {(i, p, group[i]) for i, p in prints}
    kept = simhash.keep_one_of_each_group(docs).where("doc_id IS NOT NULL").select("doc_id").distinct().collect()
    assert {r[0] for r in kept} == set(group.values())


def test_large_groups_are_linked_without_comparing_all(monkeypatch):
    import numpy as np
    prints = np.unique(np.random.default_rng(1).integers(0, 1 << 14, 900, dtype=np.uint64))
    compared = simhash._forest(len(prints), simhash._near_pairs(prints, 2))
    monkeypatch.setattr(simhash, "COMPARED", 10)
    assert (simhash._forest(len(prints), simhash._near_pairs(prints, 2)) == compared).all()


def test_packing(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    capacity = 96
    packed = packing.pack(packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS), capacity), capacity).collect()
    lengths = collections.Counter()
    for doc_id, text, *_ in documents():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            lengths[doc_id, piece, a, b - a, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[a:b]))] += 1
    assert collections.Counter(tuple(r)[:5] for r in packed) == lengths
    sequences = collections.defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) <= 1.03 * sum(r["length"] for r in packed) / capacity + 1


def test_encoder_remembers_only_words_of_its_texts():
    ours = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("One harbour, two harbour. end", "a harbour harbour, harbour.,"):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert set(ours._words) == {"harbour,", "two", "harbour.", "end", "harbour", "harbour.,"}


def test_special_and_odd_texts_encode_alike():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, ours = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), packing.Encoder(os.path.join(folder, RANKS))
    for text in ("", " ", " a", "a ", "a  b", "it's 12,5 x", "x<|endoftext|> y", "a\n\n b\tc", "  ü 日本 é!?"):
        assert ours.encode(text) == b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids)


def test_mixing(docs):
    mixed = mixing.mix(docs, word_count(F.col("text"))).collect()
    assert len(mixed) == len(documents())
    sizes = collections.Counter()
    for _, text, _, source, _ in documents():
        sizes[source] += len(split(text))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {source: i % 3 + 1 for i, source in enumerate(order)}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (low, level) if sum(min(3 * sizes[s], level * weight[s]) for s in order) > sum(sizes.values()) else (level, high)
    for source in order:
        rows = [r for r in mixed if r["source"] == source]
        assert rows[0]["target"] == pytest.approx(min(3 * sizes[source], high * weight[source]), rel=1e-6)
        assert all(0 <= r["copies"] <= 3 for r in rows)
        assert abs(sum(r["copies"] * r["size"] for r in rows) - rows[0]["target"]) <= max(r["size"] for r in rows)


def test_source_targets_need_no_task_with_all_sources(spark):
    sizes = spark.range(0, 1000, 1, 4).select(F.col("id").cast("string").alias("source_key"), (F.col("id") ** 2).cast("long").alias("source_size"))
    targets = mixing.source_targets(sizes, F.lit(1))
    assert "SinglePartition" not in targets._jdf.queryExecution().toString()
    rows = targets.collect()
    assert sum(r["target"] for r in rows) == pytest.approx(sum(r["source_size"] for r in rows))
    assert all(r["target"] <= 3 * r["source_size"] for r in rows)


def test_language_model(docs):
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs.where("doc_id IS NOT NULL").withColumn("own", F.col("doc_id") % 3 > 0), "own").collect()}
    texts = [(r[0], [*("".join(c.lower() if c.isascii() else c for c in r[1] or "").encode().split()), None]) for r in documents() if r[0] is not None]
    counts = collections.Counter(w for i, t in texts if i % 3 for w in t)
    total = sum(counts.values())
    for doc_id, t in texts:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        got = rows[doc_id]
        assert (got["n_tokens"], got["n_known"], got["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert got["base_score"] == pytest.approx(base) and got["score"] < 0


def test_language_model_tells_words_of_one_class_apart(spark):
    # Invented phrases: all words after the first end alike, so they share a class, and are equally frequent.
    pairs = [("red", "lamping"), ("blue", "tarning"), ("old", "moxing"), ("new", "geling")]
    texts = [(i, " ".join(" ".join(pairs[(i * 7 + j * j) % 4]) for j in range(40)), True) for i in range(400)]
    asked = [(1000 + 4 * i + j, f"{pairs[i][0]} {pairs[j][1]}", False) for i in range(4) for j in range(4)]
    rows = language_model.score_texts(spark.createDataFrame(texts + asked, "doc_id long, text string, own boolean"), "own").collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    for i in range(4):
        assert all(score[1000 + 5 * i] > score[1000 + 4 * i + j] + 0.5 for j in range(4) if j != i)


def test_language_model_paths_share_out_each_class():
    draw = np.random.default_rng(3)
    leaf = np.unique(draw.integers(0, language_model.CLASSES << language_model.DEPTH, 3000))
    words = draw.integers(1, 90, len(leaf))
    known = language_model.vocabulary(leaf, np.stack([words, np.ones_like(words), words == 1, words == 2]))
    weights = language_model.Weights(1000)
    weights.forks[:] = draw.normal(size=len(weights.forks))
    context = np.repeat(draw.integers(0, 1 << 63, (language_model.FEATURES, 1), dtype=np.uint64), len(leaf), axis=1)
    path = 1 / np.prod([1 + other for _, other, _ in weights.paths(context, leaf, known)], axis=0)
    assert np.bincount(leaf >> language_model.DEPTH, path) == pytest.approx(np.ones(language_model.CLASSES), abs=1e-4)


def test_statistics_and_votes(docs):
    judged = {r["doc_id"]: r for r in rules.judge(docs).collect()}
    for doc_id, text, *_ in documents():
        w = split(text)
        runs = collections.Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        repeated = {k for i in range(len(w) - 7) if runs[tuple(w[i:i + 8])] > 1 for k in range(i, i + 8)}
        row = judged[doc_id]
        assert (row["n_words"], row["n_repeat_words"]) == (len(w), len(repeated))
        assert row["base_failed"] == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (row["base_failed"] and row["kept"])


def test_fingerprints_and_next(docs):
    rows = sketches.with_next(sketches.with_sketch(docs, "text", "sketch"), ["text", "sketch"])
    rows = rows.withColumn("self", sketches.likeness("sketch", "sketch")).collect()
    order = sorted(documents(), key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is not None, r[1] or ""))
    following = collections.Counter((a[0], a[1], b[1]) for a, b in zip(order, [*order[1:], order[0]]))
    assert collections.Counter((r["doc_id"], r["text"], r["next_text"]) for r in rows) == following
    assert all(r["self"] == 1 for r in rows)


def test_license_notices(spark):
    known = {name: own.split("\n%%\n") for name, own in licenses.known_notices().items()}
    texts = [(i, f"some words before\n{own[0].upper()} and after") for i, own in enumerate(known.values())]
    texts += [(90, None), (91, ""), (92, "Released under the terms of nobody"), (93, "license " * 50)]
    found = licenses.find_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"], r["word"]) for r in found if r["contained"] == 1} >= {(i, name, 3) for i, name in enumerate(known)}
    assert not [r for r in found if r["doc_id"] >= 90]


def test_edited_and_embedded_license_notices(spark):
    # Invented files around real license notices.
    known = {name: own.split("\n%%\n") for name, own in licenses.known_notices().items()}
    mit, bsd2, bsd3 = (known[name][0] for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause"))
    header = """ * This file is part of Frob. Frob is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by the Free Software
 * Foundation; either version {} of the License, or (at your option) any later version."""
    cases = [
        ("All rights reserved.", {"LicenseRef-All-Rights-Reserved"}),
        ("int x; // Copyright Ann. All rights reserved. Do not copy", {"LicenseRef-All-Rights-Reserved"}),
        ("Frob is licensed under the MIT License, see below", {"MIT"}),
        ("# SPDX-License-Identifier: MIT\nimport os", {"MIT"}),
        ("// SPDX-License-Identifier: LGPL-2.1-or-later", {"LGPL-2.1"}),
        ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", {"MIT", "Apache-2.0"}),
        ("word " * 300 + mit.replace("the Software without", "this Program without").replace("AUTHORS", "WRITERS") + " word" * 300, {"MIT"}),
        ("\n".join("# " + line for line in bsd3.replace("the copyright holder nor", "Frob Inc. nor").splitlines()), {"BSD-3-Clause"}),
        (bsd2, {"BSD-2-Clause"}),
        (bsd2 + "\n\n" + "word " * 50 + mit, {"BSD-2-Clause", "MIT"}),
        (header.format(2), {"GPL-2.0"}), (header.format(3), {"GPL-3.0"}),
        (header.format("2.1").replace("General", "Lesser General"), {"LGPL-2.1"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        (known["GPL-2.0"][0], {"GPL-2.0"}),
        ("Permission is hereby granted to enter the garden, all rights are reserved", set())]
    found = licenses.find_notices(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")).collect()
    assert [{r["license"] for r in found if r["doc_id"] == i} for i in range(len(cases))] == [want for _, want in cases]
    assert {r["doc_id"]: r["word"] for r in found}[6] == 300


def test_retrieval_misses_no_notice(spark):
    # Invented notices of 2 to 150 words; documents hold them with words changed, added or cut.
    draw = random.Random(8)
    own = {f"n{i}": [f"w{draw.randrange(10 ** 6)}" for _ in range(2 + i * i // 10)] for i in range(39)}
    texts = []
    for name in [*own] * 3:
        words = list(own[name])
        for _ in range(draw.choice([0, 1, 1, 2, 3])):
            at = draw.choice([0, len(words) - 1, draw.randrange(len(words))])
            words[at:at + draw.randrange(2)] = ["changed"] * draw.randrange(2)
            words = words or ["gone"]
        texts.append(["before"] * draw.randrange(30) + words + ["after"] * draw.randrange(30))

    def shingles(words):
        return [tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))]

    def contained(words, notice):
        size, want = min(len(notice), 5), set(shingles(notice))
        held = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        run = len(shingles(notice))
        return max((len(want & set(held[i:i + run])) for i in range(len(held))), default=0) / len(want)

    want = {(i, name) for i, words in enumerate(texts) for name, notice in own.items() if contained(words, notice) >= 0.8}
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = licenses.find_notices(rows, {name: " ".join(words) for name, words in own.items()})
    assert {(r["doc_id"], r["license"]) for r in found.collect()} == want
    assert 60 < len(want) < len(texts)


def test_classifiers_learn_and_take_odd_rows(spark, docs):
    # Invented texts: shouting stands for poor quality, one made-up insult for toxicity.
    plain = [(1000 + i, r[1], 1, 0) for i, r in enumerate(documents()[:60] * 2)]
    bad = [(2000 + i, text.upper() + "!!", 0, 1) for i, (_, text, *_) in enumerate(plain)]
    rude = [(3000 + i, text + " you grumblesnark " + text, 1, 1) for i, (_, text, *_) in enumerate(plain)]
    known = spark.createDataFrame(plain + bad + rude, "doc_id long, text string, good int, rude int")
    quality = classifier.fit(known, known.select("doc_id", F.col("good").alias("label")))
    scored = classifier.with_score(known, quality).collect()
    assert sum((r["score"] >= 0.3) == r["good"] for r in scored) > 0.97 * len(scored)
    toxic = known.where("good = 1")
    model = toxicity.fit(toxic, toxic.select("doc_id", F.col("rude").alias("label")))
    assert model.score("well grumblesnarrk then") > 0.5 > model.score("bala comer dunox fira")
    assert classifier.with_score(docs, quality).where("score BETWEEN 0 AND 1").count() == len(documents())
    assert toxicity.with_score(docs, model).where("score BETWEEN 0 AND 1").count() == len(documents())
    none = known.select("doc_id", F.lit(None).cast("int").alias("label"))
    assert classifier.fit(known, none).rules == [] and toxicity.fit(known, none).score("x") == 0.5


def test_toxicity_learns_from_short_comments(spark):
    # Made-up comments of at most six words; the insult is invented, too.
    names = [row[1].split()[:5] for row in documents()[:60] if row[1]]
    rows = [(i, " ".join(own[:1 + i % 5] + ["grumblesnark"] * (i % 2)), i % 2) for i, own in enumerate(names * 4)]
    known = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(known, known.select("doc_id", "label"))
    assert sum((model.score(text) > 0.5) == label for _, text, label in rows) > 0.97 * len(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    results = [passages.remove_repeated_passages(none), simhash.keep_one_of_each_group(none), packing.pack(packing.pieces(none, ranks)),
               mixing.mix(none, word_count(F.col("text"))), rules.judge(none), sketches.with_next(none, ["text"]),
               licenses.find_notices(none), language_model.score_texts(none.withColumn("own", F.lit(True)), "own")]
    assert [r.count() for r in results] == [0] * len(results)


def test_packing_hands_texts_to_workers_in_small_batches(spark):
    def sized(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"length": [1] * len(batch), "bytes": [batch.nbytes] * len(batch)})

    texts = spark.range(4000, numPartitions=1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    packed = packing.pack(texts.mapInArrow(sized, "length long, bytes long"))
    assert packed.agg(F.max("bytes")).first()[0] < 8_000_000
