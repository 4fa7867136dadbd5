"""The prefix trie of conversations against a plain restatement. All turns are made up."""

from __future__ import annotations

import collections
import hashlib
import random

from feedloom.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(convs: dict[int, list[tuple[str, str]]]) -> collections.Counter:
    members = collections.defaultdict(list)
    for conv_id, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    return collections.Counter(
        (own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in own if len(convs[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items())


def test_trie_of_short_and_long_conversations(spark, monkeypatch):
    # A few texts only, so that beginnings are shared; parts of two blocks, so that long conversations are split.
    monkeypatch.setattr(conversations, "PART_BLOCKS", 2)
    draw = random.Random(3)
    convs = {i: [(draw.choice("ua"), draw.choice(["", "hé", "so"])) for _ in range(draw.randint(1, 6))] for i in range(90)}
    for i in range(100, 130):
        source = convs[draw.choice(list(convs))]
        convs[i] = source[:draw.randint(1, 9)] + [("u", draw.choice("xyz"))] * draw.randint(0, 45)
    convs |= {200 + i: convs[110] for i in range(12)} | {300: [], 301: []}
    rows = [(c, 10 * t if t else None, role, text or None, 7) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(300,), (301,), (5,), (None,)], "conv_id long")
    got = conversations.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert collections.Counter(map(tuple, got.collect())) == expected(convs)


def test_odd_turns(spark):
    rows = [(None, 1, "user", "lost", 0), (1, None, None, None, 0), (1, 2, "user", "a", 0), (1, 2, "user", "a", 0), (2, 5, "", "", 0)]
    got = conversations.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert collections.Counter(map(tuple, got)) == expected({1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")]})
    tied = [(1, 1, "user", "b", 0), (1, 1, "user", "a", 0), (2, 1, "user", "a", 0), (2, 1, "user", "b", 0)]
    assert conversations.prefix_trie(spark.createDataFrame(tied, SCHEMA)).count() == 3
    assert conversations.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
